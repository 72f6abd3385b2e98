"""Jobs that clean, validate and revise the published observations."""
