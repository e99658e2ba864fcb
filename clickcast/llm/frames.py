"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)

from clickcast.runtime import shuffle_cleanup, get_shared_folder, get_shuffle_partitions
from clickcast.sources.files import FileSystemClient

WHITE_SPACE = " \t\n\x0b\x0c\r"
# On the JVM this excludes exactly WHITE_SPACE and is faster than an explicit character class.
WORD = r"\S+"


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` references it repeatedly or inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def variant() -> Column:
    """Return a text hash that distinguishes rows with the same `doc_id` but different text."""
    return F.hash("text").alias("variant")


def pack_docs(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, variant, row), nesting all columns in `row` to avoid name clashes."""
    return docs.select("doc_id", "text", variant(), struct("*").alias("row"))


def unpack_docs(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append `results`, replacing columns with the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # Compute the results first: inside a lambda, an unpacked column could shadow one they use.
    computed = rows.select(
        "row", *(column.alias(name) for name, column in results.items())
    )
    return computed.select(*(col("row")[name].alias(name) for name in names), *results)


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack the documents and left-join at most one result per (doc_id, variant). Null ids match."""
    results = results.withColumnsRenamed(
        {"doc_id": "found_id", "variant": "found_variant"}
    )
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & (
        col("variant") == col("found_variant")
    )
    return pack_docs(docs).join(results, join_condition, "left")


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row without shuffling all rows of a key to one task.

    Partial aggregation runs map-side. Rows are salted by `salt_by`, and each group's aggregates are
    replicated only to the salts present in that group. Groups that fail `having` are dropped.
    """
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)).cast("int"))
    groups = salted.groupBy(key).agg(*aggregates, collect_set("salt").alias("salt"))
    if having is not None:
        groups = groups.filter(having)
    return salted.join(groups.withColumn("salt", explode("salt")), [key, "salt"]).drop(
        "salt"
    )


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints a DataFrame as Parquet in the shared folder.

    The tables survive executor loss and are deleted when the context exits. Upstream shuffle files
    are cleaned up after each write.
    """
    table_ids = itertools.count()
    with FileSystemClient(spark).scratch_folder(
        f"{get_shared_folder(spark)}/{purpose}"
    ) as folder:

        def checkpoint(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            with shuffle_cleanup(spark):
                # Use small row groups to limit writer buffer memory.
                rows.write.option("parquet.block.size", 16 << 20).parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield checkpoint


def partition_sum(
    rows: DataFrame,
    shape: tuple[int, ...],
    add: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
) -> np.ndarray:
    """Accumulate each partition into a zeroed array with `add` and return the element-wise sum.

    Partial sums are merged in a shuffle, so the driver collects one array regardless of task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        add(batches, partial_sum)
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": indices, "value": partial_sum.ravel()[indices]})

    partial_sums = rows.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
