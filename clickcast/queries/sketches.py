"""Approximate statistics for sizing dictionaries and hash spaces and choosing tree thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import sketches
from clickcast.sources.tables import Tables


def approx_dictionary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the one-hot dictionary size, per feature and in total."""
    return sketches.approx_dictionary_size(
        Tables(spark, sf_dir).read_spread("impressions")
    )


def approx_cross_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical feature cross."""
    return sketches.approx_cross_cardinality(
        Tables(spark, sf_dir).read_spread("impressions")
    )


def approx_split_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 31 quantiles that split each numeric feature into equal-frequency bins."""
    return sketches.approx_split_points(
        Tables(spark, sf_dir).read_spread("impressions")
    )


def approx_frequent_crosses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which categorical values and crosses occur in at least 1% of impressions."""
    return sketches.approx_frequent_values(
        Tables(spark, sf_dir).read_spread("impressions")
    )
