"""Retrieval over energy usage and stored embeddings, and prompt context for a chat assistant."""
