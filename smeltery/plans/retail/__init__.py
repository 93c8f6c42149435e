"""Retail pipeline: order ingestion from the broker, sales aggregates and reporting views."""
