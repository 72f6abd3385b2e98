"""Input table readers, format parsers and connectors to external sources."""
