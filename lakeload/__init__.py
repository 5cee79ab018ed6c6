"""Batch and streaming ingestion of file feeds into a Spark warehouse."""

from lakeload.jobs.ingest import ingest
from lakeload.operators.cleaning import Rules, standardize
from lakeload.plans.config import read_plan
from lakeload.plans.load_plan import LoadPlan
from lakeload.sources.source import Source, read
from lakeload.tables.definitions import Database, Table
from lakeload.tables.writer import load

__all__ = [
    "Database",
    "LoadPlan",
    "Rules",
    "Source",
    "Table",
    "ingest",
    "load",
    "read",
    "read_plan",
    "standardize",
]
