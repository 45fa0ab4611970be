"""Source ingestion and result storage."""
