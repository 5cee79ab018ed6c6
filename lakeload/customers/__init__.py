"""Curated customer data: golden records, identity resolution, order summaries and imputation."""
