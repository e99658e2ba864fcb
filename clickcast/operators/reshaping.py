"""Reshape impressions between wide format and long (feature, value) format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, when

from clickcast.functions.terms import integer_array, lookup_by_index
from clickcast.functions.tokens import levels
from clickcast.layout import CLICK_LOG, Layout


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_key(dfs_by_key: Mapping[object, DataFrame], key_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the first column."""
    return union_all(
        df.select(lit(key).alias(key_col), "*") for key, df in dfs_by_key.items()
    )


def project_roles(
    df: DataFrame, keep_cols: Sequence[str], layout: Layout = CLICK_LOG
) -> DataFrame:
    """Pack the numeric and categorical features into the `numbers` and `categories` arrays."""
    numbers = array(*layout.numbers).cast("array<double>").alias("numbers")
    categories = array(*layout.categories).cast("array<string>").alias("categories")
    return df.select(*keep_cols, numbers, categories)


def feature_values(
    df: DataFrame, feature_ids: Mapping[str, int], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into (feature_id, value) rows with string values, using '' if missing."""
    unpivoted_df = df.select(
        *keep_cols, posexplode(levels(feature_ids)).alias("_place", "value")
    )
    feature_id = integer_array(feature_ids.values())[col("_place")].cast("int")
    return unpivoted_df.select(*keep_cols, feature_id.alias("feature_id"), "value")


def unpivot_features(
    df: DataFrame, keep_cols: Sequence[str], layout: Layout = CLICK_LOG
) -> DataFrame:
    """Unpivot all features, also casting non-missing numeric values to double as `number`."""
    is_number = (col("feature_id") < len(layout.numbers)) & (col("value") != "")
    number = when(is_number, col("value").cast("double"))
    return feature_values(df, layout.feature_ids, keep_cols).withColumn(
        "number", number
    )


def number_values(
    df: DataFrame, keep_cols: Sequence[str] = (), layout: Layout = CLICK_LOG
) -> DataFrame:
    """Unpivot numeric features into (feature_id, number) rows, preserving nulls."""
    numbers = array(*layout.numbers).cast("array<double>")
    return df.select(*keep_cols, posexplode(numbers).alias("feature_id", "number"))


def present_numbers(
    df: DataFrame, keep_cols: Sequence[str], layout: Layout = CLICK_LOG
) -> DataFrame:
    return number_values(df, keep_cols, layout).filter(col("number").isNotNull())


def name_features(df: DataFrame, layout: Layout = CLICK_LOG) -> DataFrame:
    """Replace `feature_id` with `feature`, the corresponding column name."""
    named_df = df.withColumn(
        "feature_id", lookup_by_index(layout.features, col("feature_id"))
    )
    return named_df.withColumnRenamed("feature_id", "feature")
