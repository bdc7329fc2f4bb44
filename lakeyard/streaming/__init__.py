"""Structured Streaming jobs: change-topic consumption, the change log,
current-state tables, event counts and load batches, with replay-safe
micro-batch sinks."""
