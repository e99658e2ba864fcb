"""Intermediate state for iterative jobs, kept in shared storage to survive executor loss."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickcast.runtime import get_shared_folder
from clickcast.sources.files import FileSystemClient

# Parquet options for tables with large array columns. Small row groups bound reader memory.
LONG_ROW_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(8 << 20),
}


class ScratchTable:
    """A temporary table in the shared scratch directory that is replaced on each iteration.

    Each write truncates the lineage like a checkpoint, but also deletes the previous version.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, options: Mapping[str, str] | None = None
    ):
        self._spark, self._options = spark, options or {}
        self._files = FileSystemClient(spark)
        self._prefix = f"{get_shared_folder(spark)}/{prefix}"
        self.rows: DataFrame | None = None

    def replace(self, rows: DataFrame, cached_tasks: int | None = None) -> DataFrame:
        """Write and return the next version, which may be derived from the current one.

        If `cached_tasks` is set, also cache the result in at most that many partitions.
        """
        folder = self._files.make_folder(self._prefix)
        try:
            rows.write.options(**self._options).mode("append").parquet(folder)
        except BaseException:
            self._files.discard(folder)
            raise
        self.close()
        self._folder, self.rows = folder, self._spark.read.schema(rows.schema).parquet(
            folder
        )
        if cached_tasks:
            self.rows = self.rows.coalesce(cached_tasks).persist()
        return self.rows

    def close(self) -> None:
        if self.rows is not None:
            self.rows.unpersist()
            self._files.discard(self._folder)
            self.rows = None
