"""Structured Streaming jobs: continuous intake, correction upserts and
running summaries, all restartable from a checkpoint."""
