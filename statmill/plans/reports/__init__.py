"""Reports built from the ingested data."""
