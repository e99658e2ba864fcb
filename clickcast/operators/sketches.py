"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    posexplode_outer,
    spark_partition_id,
)

from clickcast.functions.terms import lookup_by_index, quoted
from clickcast.functions.tokens import level
from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.hashing import batch_texts
from clickcast.operators.reshaping import name_features

# 2^14 HyperLogLog registers give a distinct count with a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
# This KLL quantile sketch size gives a rank error of about 0.07%.
QUANTILE_SKETCH_SIZE = 4096
# Number of tasks whose sketches are combined in each first-level merge.
MERGE_FAN_IN = 128


def _task_group() -> Column:
    """Return the grouping key for a two-level sketch merge: per task group, then per feature."""
    return floor(spark_partition_id() / MERGE_FAN_IN).alias("_tasks")


def _approx_distinct_counts(
    df: DataFrame, column_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Estimate the number of distinct concatenated values for each column group.

    Returns `place` (the index in `column_groups`) and `estimate`.
    """
    names = sorted(set().union(*column_groups))
    levels_df = df.select(_task_group(), *(level(name).alias(name) for name in names))
    # Hash the values first: the HLL sketch ignores empty strings, which are valid values here.
    sketch_exprs = ", ".join(
        f"hll_sketch_agg(xxhash64(concat({', '.join(map(quoted, names))})), {DISTINCT_SKETCH_BITS})"
        for names in column_groups
    )
    positions_df = df.sparkSession.range(0, len(column_groups), 1, 1).selectExpr(
        "int(id) as place"
    )
    return (
        levels_df.groupBy("_tasks")
        .agg(expr(f"array({sketch_exprs})").alias("sketches"))
        .select(posexplode_outer("sketches").alias("place", "sketch"))
        .unionByName(positions_df, allowMissingColumns=True)
        .groupBy("place")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))
    )


def approx_dictionary_size(df: DataFrame, layout: Layout = CLICK_LOG) -> DataFrame:
    """Estimate each feature's cardinality. The "all" row holds the total (the one-hot width)."""
    feature_names = array(lookup_by_index(layout.features, col("place")), lit("all"))
    return (
        _approx_distinct_counts(df, [(name,) for name in layout.features])
        .withColumn("feature", explode(feature_names))
        .groupBy("feature")
        .agg(F.sum("estimate").alias("approx_levels"))
    )


def approx_cross_cardinality(df: DataFrame, layout: Layout = CLICK_LOG) -> DataFrame:
    """Estimate the cardinality of each categorical feature cross."""
    pairs = list(layout.crosses.values())
    left_features, right_features = zip(*pairs)
    position = col("place")
    return _approx_distinct_counts(df, pairs).select(
        (position + len(layout.features)).alias("feature_id"),
        lookup_by_index(left_features, position).alias("left_feature"),
        lookup_by_index(right_features, position).alias("right_feature"),
        col("estimate").alias("approx_values"),
    )


def approx_split_points(
    df: DataFrame, n_bins: int = 32, layout: Layout = CLICK_LOG
) -> DataFrame:
    """Estimate equal-frequency bin boundaries for each integer column that is not entirely null."""
    numbers = array(*layout.numbers).cast("array<bigint>")
    sketches_df = (
        df.select(_task_group(), numbers.alias("numbers"))
        .select("_tasks", posexplode("numbers").alias("feature_id", "number"))
        .filter(col("number").isNotNull())
        .groupBy("feature_id", "_tasks")
        .agg(
            count("*").alias("n_present"),
            kll_sketch_agg_bigint("number", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("feature_id")
        .agg(
            F.sum("n_present").alias("n_present"),
            kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    probabilities: Column = lit([i / n_bins for i in range(1, n_bins)])
    split_points = posexplode(kll_sketch_get_quantile_bigint("sketch", probabilities))
    return (
        name_features(sketches_df, layout)
        .select("feature", "n_present", split_points.alias("place", "cut_value"))
        .select("feature", (col("place") + 1).alias("cut_no"), "n_present", "cut_value")
    )


def approx_frequent_values(
    df: DataFrame,
    support: float = 0.01,
    error: float = 0.004,
    layout: Layout = CLICK_LOG,
) -> DataFrame:
    """Find categorical values and feature crosses with a relative frequency of at least `support`.

    Each batch emits only values whose relative frequency in that batch exceeds `error`. Counts
    are therefore never overestimated, and are underestimated by at most `error` times the total
    row count. Values with a relative frequency below `support - error` are never returned.
    """
    if not 0 < error < support:
        raise ValueError(
            f"the error must lie between 0 and the share, got {error} and {support}"
        )

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count_batches = []
            for feature_id, encoded in batch_texts(batch.to_struct_array(), layout):
                counts = np.bincount(encoded.indices)
                frequent_indices = np.flatnonzero(counts > error * len(batch))
                columns = {
                    "feature_id": np.full(len(frequent_indices), feature_id, np.int32),
                    "value": encoded.dictionary.take(frequent_indices).cast(
                        pa.string()
                    ),
                    "n_rows": counts[frequent_indices],
                }
                count_batches.append(pa.record_batch(columns))
            yield pa.concat_batches(count_batches)

    n_rows = df.select(count("*")).scalar()
    return (
        df.select(*layout.categories)
        .mapInArrow(
            count_frequent_values, "feature_id int, value string, n_rows bigint"
        )
        .groupBy("feature_id", "value")
        .agg(F.sum("n_rows").alias("approx_rows"))
        .filter(col("approx_rows") >= n_rows * (support - error))
    )
