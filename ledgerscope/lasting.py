"""Tables that last between runs: added to, replaced year by year, or merged by key.

All three are plain Parquet folders that any Spark job can read. A run that is
stopped halfway leaves what was there before readable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.utils import AnalysisException

from ledgerscope.operators.keyed import latest_by_key
from ledgerscope.workspace import file_status, setting

#: The two places of a merged table. While one is written, the other holds the table.
PLACES = ("a", "b")

#: Partitions that one task writes side by side. Only rows of any more are sorted.
OPEN_PARTITIONS = 50


class LastingTables:
    """The lasting tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def read(self, name: str) -> DataFrame | None:
        """A table that is added to or replaced by partitions, or None where no run has written it yet."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def _write(self, name: str, writer: DataFrameWriter, partition_by: list[str]) -> DataFrame:
        """Write to partitions, such as fiscal years, as rows come. By default Spark sorts all rows of a task by partition first."""
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS)):
            writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name)

    def append(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Add rows and return the whole table, its partition columns last."""
        return self._write(name, rows.write.mode("append"), partition_by or [])

    def replace_partitions(self, name: str, rows: DataFrame, partition_by: list[str]) -> DataFrame:
        """Replace the partitions that ``rows`` has rows for. The files of all others stay as they are.

        ``rows`` must not be read from this table; write them elsewhere first.
        """
        return self._write(name, rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), partition_by)

    def _current(self, name: str) -> str | None:
        """The place that was completed last."""
        done = {p: file_status(self.spark, os.path.join(self.path(name), p, "_SUCCESS")) for p in PLACES}
        return max((p for p in PLACES if done[p]), key=lambda p: done[p].getModificationTime(), default=None)

    def merged(self, name: str) -> DataFrame | None:
        """A table that :meth:`merge` keeps, or None where no run has written it yet."""
        place = self._current(name)
        return self.spark.read.parquet(os.path.join(self.path(name), place)) if place else None

    def merge(self, name: str, fresh: DataFrame, keys: list[str]) -> DataFrame:
        """Add ``fresh``, keep the row with the latest ``updated_at`` of each key, and return the whole table.

        The new version is written beside the current one, which counts until
        the new one is complete, and takes the place of the version before.
        So a table never grows by loading the same rows again. What this
        returned stays readable while the next version is written, not longer.
        """
        place = self._current(name)
        stored = self.merged(name)
        rows = fresh if stored is None else stored.unionByName(fresh)
        others = [c for c in fresh.columns if c not in ("updated_at", *keys)]
        target = os.path.join(self.path(name), PLACES[1] if place == PLACES[0] else PLACES[0])
        latest_by_key(rows, keys, ["updated_at", *others]).write.mode("overwrite").parquet(target)
        return self.spark.read.schema(fresh.schema).parquet(target)
