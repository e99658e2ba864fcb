"""Salted join for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from clickcast.runtime import get_shuffle_partitions

# Fraction of rows at which a key is considered hot. This caps the number of hot keys at 500.
HOT_KEY_FRACTION = 0.002


def salted_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join `df` to a lookup table with unique join keys, salting the hot keys.

    A frequent-items sketch detects the hot keys in `df`. Their rows are spread across salt values,
    and the matching lookup rows are replicated for each salt. All other keys join as usual.
    """
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).cast(dtypes[name]) for name in on))
    df, lookup_df = (side.withColumn("_key", key_hash) for side in (df, lookup_df))
    hot_keys = df.freqItems(["_key"], HOT_KEY_FRACTION).first()[0]
    is_hot = expr(f"_key in ({','.join(f'{key}L' for key in hot_keys) or 'null'})")

    n_salts = get_shuffle_partitions(df.sparkSession)
    # Salt by input partition so that exact duplicates also spread out, unlike with a row hash.
    salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    replicated_df = lookup_df.withColumn("_salt", exploded_salts).drop("_key")
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*on, "_salt"])
        .drop("_key", "_salt")
    )
