"""Runtime utilities for jobs: shared storage, scratch directories and concurrency."""
