"""Structured Streaming jobs: running aggregates, the change-feed upsert and the
incremental wide table. Each keeps its progress in a checkpoint folder and
writes idempotently, so a restart neither loses nor repeats input."""
