"""Ingest CSV files from a landing directory into string-typed data lake or database tables."""
