"""Incremental processing: Structured Streaming reads of the raw tables with
idempotent, restartable merges into stored tables."""
