"""Checkpointed sinks, event-time windows and progress reports for Structured Streaming."""
