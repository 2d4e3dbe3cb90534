"""Incremental loads with Structured Streaming: file sources, checkpoints and
idempotent per-batch upserts."""
