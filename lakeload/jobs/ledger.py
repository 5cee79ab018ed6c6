"""Persistent checkpoints that track a job's completed units of work."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lakeload.runtime.frames import create_local_df
from lakeload.tables import catalog
from lakeload.tables.definitions import Table
from lakeload.tables.writer import load

_LEDGER_SCHEMA = "unit string, attempt int"


class CheckpointLedger:
    """Checkpoint state for a job attempt. ``table`` stores one row per completed day or source.

    Units recorded through this instance are tagged with ``attempt``, which defaults to the highest
    recorded attempt number plus one.
    """

    def __init__(
        self, spark: SparkSession, table: Table, attempt: int | None = None
    ) -> None:
        self._spark = spark
        self._table = table
        self._finished = dict(self.entries().collect())
        self.attempt = attempt or max(self._finished.values(), default=0) + 1

    def __contains__(self, unit: str) -> bool:
        return unit in self._finished

    def entries(self) -> DataFrame:
        """Return each completed ``unit`` and the ``attempt`` that completed it."""
        if catalog.attach_table(self._spark, self._table):
            return catalog.read_table(self._spark, self._table)
        return create_local_df(self._spark, [], _LEDGER_SCHEMA)

    def record(self, units: Iterable[str]) -> None:
        """Mark ``units`` as completed, writing a single file so the update is atomic."""
        entries = dict.fromkeys(units, self.attempt)
        load(
            create_local_df(self._spark, entries.items(), _LEDGER_SCHEMA).coalesce(1),
            self._table,
            "append",
        )
        self._finished |= entries
