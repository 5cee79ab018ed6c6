"""End-to-end ingestion jobs that load source files into catalog tables."""
