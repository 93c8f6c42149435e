"""Smart meter pipeline: JSON and CSV ingestion, data quality checks, and daily usage and cost."""
