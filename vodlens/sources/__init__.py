"""Reading and writing tables, raw document ingestion and synthetic data."""
