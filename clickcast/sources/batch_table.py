"""A Parquet table written in numbered batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from clickcast.runtime import create_local_df
from clickcast.sources.versions import VersionStore

BATCHES_PER_SNAPSHOT = 16


class BatchTable:
    """An append-only table or, given `merge`, a keyed merge-on-read table that supports upserts.

    `merge` reduces rows to one per key, and must give the same result regardless of how its input
    is batched. An upsert writes only the affected keys, and readers merge those with the latest
    snapshot, so write cost scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._batches_per_snapshot = batches_per_snapshot
        self._batches = VersionStore(spark, folder, "batch")
        self._snapshots = VersionStore(spark, folder, "snapshot")

    @property
    def next_batch_no(self) -> int:
        latest = self._batches.latest()
        return latest.number + 1 if latest else 0

    def write(self, batch_no: int, batch_df: DataFrame) -> None:
        """Write a batch idempotently. Batch numbers must increase, and replays are ignored."""
        if batch_no < self.next_batch_no:
            return
        with self._batches.writing(batch_no) as folder:
            (self._merge(batch_df) if self._merge else batch_df).write.mode(
                "append"
            ).parquet(folder)
        if self._merge and len(self._folders()) > self._batches_per_snapshot:
            self._take_snapshot(batch_no)

    def read(self) -> DataFrame:
        folders = self._folders()
        if not folders:
            return create_local_df(self._spark, [], self._schema)
        df = self._spark.read.schema(self._schema).parquet(*folders)
        return self._merge(df) if self._merge and len(folders) > 1 else df

    def _folders(self) -> list[str]:
        snapshot = self._snapshots.latest()
        batches = self._batches.newest_first()
        if snapshot is None:
            return [batch.folder for batch in batches]
        newer_batches = takewhile(lambda batch: batch.number > snapshot.number, batches)
        return [version.folder for version in (snapshot, *newer_batches)]

    def _take_snapshot(self, batch_no: int) -> None:
        previous_snapshot = self._snapshots.latest()
        with self._snapshots.writing(batch_no) as folder:
            self.read().write.mode("append").parquet(folder)
        # Retain the previous snapshot and the batches after it for in-flight readers.
        if previous_snapshot:
            self._batches.discard_before(previous_snapshot.number + 1)
            self._snapshots.discard_before(previous_snapshot.number)
