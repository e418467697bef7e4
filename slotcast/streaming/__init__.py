"""Structured Streaming jobs: incremental ingest, the live newest-vintage
table, and hourly fetch outcomes. All are checkpointed and resume after a
stop without repeating or losing input."""
