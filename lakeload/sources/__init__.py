"""Readers for files delivered by source systems."""
