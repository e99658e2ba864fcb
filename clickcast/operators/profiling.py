"""Exact feature statistics for choosing an encoding and monitoring new traffic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    md5,
    struct,
    try_divide,
    when,
)

from clickcast.functions.digests import digest_buckets, md5_digests
from clickcast.functions.tokens import check_bucket_count, digest_bucket, level, token
from clickcast.functions.vectors import from_blob
from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.hashing import (
    FEATURE_BATCH_SIZE,
    TokenSpec,
    batch_tokens,
    token_specs,
)
from clickcast.operators.reshaping import (
    feature_values,
    name_features,
    union_with_key,
    union_all,
)
from clickcast.operators.vocabulary import FEATURE_VALUE_KEY, count_values
from clickcast.runtime import (
    shuffle_cleanup,
    create_local_df,
    materialize,
    small_arrow_batches,
)

# Target token counts, including duplicates, per shuffle pass and per deduplication shard.
PASS_TOKENS, SHARD_TOKENS = 1 << 26, 1 << 20
# Number of Arrow batches a task combines to deduplicate tokens before the shuffle.
BATCHES_PER_CHUNK = 6
LOADS_SCHEMA = "n_buckets int, bucket int, count bigint"


def pad_with_keys(rows: DataFrame, name: str, keys: Iterable[int]) -> DataFrame:
    """Append an otherwise null row per key so that every key appears in grouped results."""
    return union_all(
        [rows, create_local_df(rows.sparkSession, zip(keys), f"{name} int")]
    )


def feature_counts(rows: DataFrame, layout: Layout = CLICK_LOG) -> DataFrame:
    """Count rows, missing values and levels per feature, and add the total one-hot vector size."""
    counts = count_values(rows, layout.feature_ids)
    feature_stats = (
        pad_with_keys(counts, "feature_id", layout.feature_ids.values())
        .groupBy("feature_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(col("value") == "", col("n_rows"))).alias("n_missing"),
            count("value").alias("n_levels"),
        )
        .fillna(0)
    )
    report = name_features(feature_stats, layout).agg(
        collect_list(struct("*")).alias("features"),
        F.sum("n_levels").alias("vector_size"),
    )
    return report.select(inline("features"), "vector_size")


def level_click_rates(rows: DataFrame, layout: Layout = CLICK_LOG) -> DataFrame:
    """Compute impressions, clicks and click rate for each level of each categorical feature."""
    counts = (
        feature_values(rows, layout.category_ids, ["label"])
        .groupBy("feature_id", col("value").alias("level"))
        .agg(count("*").alias("n_rows"), count_if(col("label") == 1).alias("n_clicks"))
    )
    click_rate = col("n_clicks") / col("n_rows")
    return name_features(counts, layout).withColumn("click_rate", click_rate)


def unseen_level_rates(
    train: DataFrame, new_df: DataFrame, layout: Layout = CLICK_LOG
) -> DataFrame:
    """Report levels unseen in training and their share of new rows, per categorical feature."""
    combined_df = union_with_key({False: train, True: new_df}, "is_new")
    unpivoted_df = feature_values(combined_df, layout.category_ids, ["is_new"])
    value_stats = unpivoted_df.groupBy(*FEATURE_VALUE_KEY).agg(
        bool_or(~col("is_new")).alias("in_train"), count_if("is_new").alias("new_rows")
    )
    has_value = col("value") != ""
    is_unseen = has_value & ~col("in_train")
    n_unseen_rows = F.sum(when(is_unseen, col("new_rows")).otherwise(0))
    report = (
        pad_with_keys(value_stats, "feature_id", layout.category_ids.values())
        .groupBy("feature_id")
        .agg(
            count_if(has_value & col("in_train")).alias("train_levels"),
            count_if(has_value & (col("new_rows") > 0)).alias("new_levels"),
            count_if(is_unseen).alias("unseen_levels"),
            n_unseen_rows.alias("unseen_rows"),
            try_divide(n_unseen_rows, F.sum("new_rows")).alias("unseen_share"),
        )
    )
    return name_features(report, layout)


def level_buckets(
    rows: DataFrame, bucket_counts: Sequence[int], layout: Layout = CLICK_LOG
) -> DataFrame:
    """Return each distinct categorical value's token and its hash bucket for each bucket count."""
    bucket_cols = {
        f"bucket_{n}": digest_bucket(col("_digest"), n) for n in bucket_counts
    }
    return (
        feature_values(rows, layout.category_ids)
        .distinct()
        .withColumn("token", token(col("value"), col("feature_id")))
        .withColumn("_digest", md5("token"))
        .withColumns(bucket_cols)
        .drop("_digest")
    )


def _bucket_loads(
    levels_df: DataFrame,
    n_rows: int,
    specs: Sequence[TokenSpec],
    bucket_counts: Sequence[int],
) -> DataFrame:
    """Count the distinct tokens generated by `specs` per (n_buckets, bucket).

    Tokens are packed into one binary value per shard for the shuffle. Shards are assigned by the
    low bits of the digest, so with a power-of-two bucket count each maps to only a few buckets.
    """
    n_shards = 1 << (n_rows * len(specs) // SHARD_TOKENS).bit_length()

    def split_buffer(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets), data]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def pack_by_shard(tokens: pa.Array) -> pa.RecordBatch:
        shards = digest_buckets(md5_digests(tokens), n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        _, offsets, data = tokens.take(np.argsort(shards, kind="stable")).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(tokens) + 1)
        sizes = np.bincount(shards)
        starts = np.r_[0, np.cumsum(sizes[sizes > 0])]
        lengths = np.diff(offsets).astype(np.int32)
        packed = split_buffer(data, offsets[starts]), split_buffer(
            pa.py_buffer(lengths), lengths.itemsize * starts
        )
        columns = [np.flatnonzero(sizes), *(arr.cast(pa.binary()) for arr in packed)]
        return pa.record_batch(columns, ["shard", "tokens", "lengths"])

    def shard_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            feature_tokens = batch_tokens(
                pa.concat_batches(chunk).to_struct_array(), specs
            )
            for feature_batch in batched(feature_tokens, FEATURE_BATCH_SIZE):
                yield pack_by_shard(
                    pa.concat_arrays([tokens for tokens, _ in feature_batch])
                )

    def count_distinct_tokens(shard: pa.Table) -> pa.Table:
        data = pa.py_buffer(b"".join(shard["tokens"].to_pylist()))
        lengths = np.concatenate(
            [from_blob(blob, np.int32) for blob in shard["lengths"]]
        )
        digests = md5_digests(split_buffer(data, np.r_[0, np.cumsum(lengths)]).unique())
        loads = []
        for n in bucket_counts:
            buckets, counts = np.unique(digest_buckets(digests, n), return_counts=True)
            loads.append(
                [np.full(len(buckets), n, np.int32), buckets.astype(np.int32), counts]
            )
        return pa.concat_tables(
            pa.table(cols, ["n_buckets", "bucket", "count"]) for cols in loads
        )

    return (
        levels_df.mapInArrow(
            shard_tokens, "shard bigint, tokens binary, lengths binary"
        )
        .groupBy("shard")
        .applyInArrow(count_distinct_tokens, LOADS_SCHEMA)
        .groupBy("n_buckets", "bucket")
        .agg(F.sum("count").alias("count"))
    )


def collision_report(
    rows: DataFrame, bucket_counts: Sequence[int], layout: Layout = CLICK_LOG
) -> DataFrame:
    """Report hash collisions among distinct categorical and cross tokens for each bucket count.

    Tokens are compared as strings. Equal tokens share the last digit of their feature ids, so
    large tables are processed in passes split by that digit to reduce peak shuffle storage.
    """
    for n in bucket_counts:
        check_bucket_count(n)
    spark = rows.sparkSession
    n_rows = rows.count()
    specs = token_specs(layout)
    levels_df = rows.select(*(level(name).alias(name) for name in layout.categories))
    n_passes = (
        min(math.ceil(n_rows * len(specs) / PASS_TOKENS), 10) if bucket_counts else 0
    )
    load_dfs = [create_local_df(spark, [], LOADS_SCHEMA)]
    with shuffle_cleanup(spark), small_arrow_batches(spark):
        for pass_index in range(n_passes):
            if pass_specs := [
                (k, names) for k, names in specs if k % 10 % n_passes == pass_index
            ]:
                load_dfs.append(
                    materialize(
                        _bucket_loads(levels_df, n_rows, pass_specs, bucket_counts)
                    )
                )
    loads = (
        union_all(load_dfs)
        .groupBy("n_buckets", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    load = col("count")
    return (
        pad_with_keys(loads, "n_buckets", bucket_counts)
        .groupBy("n_buckets")
        .agg(
            F.sum(load).alias("n_tokens"),
            count(load).alias("used_buckets"),
            F.sum(when(load > 1, load)).alias("colliding_tokens"),
            F.max(load).alias("max_load"),
        )
        .fillna(0)
    )
