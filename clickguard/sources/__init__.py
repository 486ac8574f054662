"""Traffic data sources: archived tables, partner files and the message topic."""
