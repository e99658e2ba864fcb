"""Distributed row numbers and prefix sums for data too large to sort in a single task.

Both range-partition the data, aggregate each partition, and offset its local results by the totals
of the preceding partitions. The partitions are checkpointed so retries cannot change their bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from clickcast.functions.terms import integer_array
from clickcast.runtime import materialize


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start`, ordered by the unique key `order_cols`."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (stats[-1]["_range"] + 1 if stats else 0)
    for partition_id, min_id, n_rows in stats:
        offsets[partition_id] = start - min_id
        start += n_rows
    row_number = col("_place") + integer_array(offsets)[col("_range")]
    return partitioned_df.withColumn(output_col, row_number).drop("_range", "_place")


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows in each group, for groups of any size.

    `group_col` must be non-null, and `order_col` must be unique within each group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [group_col, "_range"]
    offset_window = Window.partitionBy(group_col).orderBy("_range")
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *range_keys,
            (F.sum("_total").over(offset_window) - col("_total")).alias("_offset"),
        )
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_offset") + F.sum(value_col).over(local_window) - col(value_col)
    return (
        partitioned_df.join(offsets, range_keys)
        .withColumn(output_col, prefix_sum)
        .drop("_range", "_offset")
    )
