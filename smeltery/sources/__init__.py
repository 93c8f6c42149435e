"""Readers and writers for files, message logs and databases."""
