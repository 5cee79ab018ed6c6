"""Streaming loads that ingest files as they arrive and resume from checkpoints."""
