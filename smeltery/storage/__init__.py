"""Catalog tables, schemas and views at caller-specified locations."""
