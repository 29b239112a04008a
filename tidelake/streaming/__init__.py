"""Checkpointed Structured Streaming jobs over topics and metric feeds."""
