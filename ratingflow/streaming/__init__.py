"""Structured Streaming jobs with checkpoints and exactly-once foreachBatch sinks."""
