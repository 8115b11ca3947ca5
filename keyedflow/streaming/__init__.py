"""Checkpointed incremental merges on Structured Streaming."""
