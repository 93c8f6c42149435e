"""Taxi trip pipeline: load monthly CSV files into a star schema for revenue and demand reports."""
