"""Distributed summation of a fixed-length vector, such as a gradient, over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickcast.functions.vectors import to_blob_row, from_blob
from clickcast.runtime import get_broadcast_limit

Batches = Iterator[pa.RecordBatch]

# Each task emits its own partial sums on every pass, so training favours fewer, larger tasks.
ROWS_PER_TASK = 8_000_000
# Below this row count, task startup overhead exceeds the processing time.
MIN_ROWS_PER_TASK = 5_000
# Bytes transferred per weight: the value sent to the tasks plus the sum returned.
SUM_BYTES = 16
# Arrays are transferred in chunks of this many elements.
CHUNK_SIZE = 1 << 16
CHUNK_SCHEMA = "piece bigint, amounts binary"
# Aggregation runs on every iteration, so cap the total size of partial sums collected directly.
COLLECTED_BYTES = 2 << 20


def training_task_count(spark: SparkSession, n_rows: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK + 1
    )
    return max(parallelism, n_rows // ROWS_PER_TASK)


def sum_vector(
    rows: DataFrame,
    n_tasks: int,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    kind: str = "double",
) -> np.ndarray:
    """Accumulate batches into one array per task with `add_batch`, then sum those arrays.

    Partial sums are merged by chunk on the executors unless they are small enough to collect.
    """
    dtype = {"double": np.float64, "bigint": np.int64}[kind]

    def split_chunks(array: np.ndarray) -> list[np.ndarray]:
        return np.split(array.reshape(-1), range(CHUNK_SIZE, array.size, CHUNK_SIZE))

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(sums, batch)
        return (
            to_blob_row(piece=k, amounts=chunk)
            for k, chunk in enumerate(split_chunks(sums))
            if chunk.any()
        )

    def sum_by_chunk(batches: Batches) -> dict[int, np.ndarray]:
        sums = {}
        for batch in batches:
            for k, blob in zip(batch["piece"].to_pylist(), batch["amounts"]):
                sums[k] = sums.get(k, 0) + from_blob(blob, dtype)
        return sums

    def merge_partials(batches: Batches) -> Batches:
        return (
            to_blob_row(piece=k, amounts=chunk)
            for k, chunk in sum_by_chunk(batches).items()
        )

    total = np.zeros(shape, dtype)
    sums_df = rows.mapInArrow(sum_partition, CHUNK_SCHEMA)
    chunk_views = split_chunks(total)
    if n_tasks * total.nbytes > min(
        COLLECTED_BYTES, get_broadcast_limit(rows.sparkSession)
    ):
        sums_df = sums_df.repartitionById(
            min(len(chunk_views), n_tasks), col("piece").cast("int")
        )
        sums_df = sums_df.mapInArrow(merge_partials, CHUNK_SCHEMA)
    for k, chunk in sum_by_chunk(sums_df.toArrow().to_batches()).items():
        chunk_views[k][:] = chunk
    return total
