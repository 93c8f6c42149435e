"""ERP database pipelines: extraction to the lake, history tracking and CSV export."""
