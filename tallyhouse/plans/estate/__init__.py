"""Jobs across the database estate: extract ingestion, referential integrity and summaries."""
