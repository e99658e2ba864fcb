"""Summary statistics and scaling queries for numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions.terms import quadratic_terms
from clickcast.operators.reshaping import union_with_key, union_all
from clickcast.operators.sampling import random_split, stratified_split
from clickcast.operators.scaling import MISSING_SENTINEL, Scaler, fill_missing, moments
from clickcast.plans.ingest import filter_split
from clickcast.plans.maintenance import update_file_moments
from clickcast.queries.sql_parts import (
    ALL_IMPRESSIONS,
    NUMBERS,
    NUMERIC_TERMS,
    TYPED_FEATURES,
    validated_lines_sql,
    format_columns,
    unpivot_numeric_sql,
    standardize_sql,
)
from clickcast.runtime import new_scratch_path
from clickcast.sources.tables import IMPRESSION_TABLES, Tables


def _read_numeric_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, sf_dir)
    return {
        name: tables.read(name).select("row_id", *NUMBERS) for name in IMPRESSION_TABLES
    }


def numeric_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count, mean, and population and sample stddev per table and numeric feature."""
    # An all-null row keeps an empty table's features in the output without affecting statistics.
    null_row = spark.range(0, 1, 1, 1).select()
    tables = _read_numeric_tables(spark, sf_dir)
    combined_df = union_with_key(
        {name: union_all([df, null_row]) for name, df in tables.items()}, "source"
    )
    return moments(combined_df, ["source"]).drop("n_missing")


TABLE_MOMENTS_SQL = f"""
SELECT source, feature, count(number) AS n, avg(number) AS mean,
    stddev_pop(number) AS sd_population, stddev_samp(number) AS sd_sample
FROM {unpivot_numeric_sql(ALL_IMPRESSIONS, "source")} GROUP BY ALL
"""


def moments_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute scaling statistics for linear models on each subset of the random split."""
    split_df = random_split(Tables(spark, sf_dir).read("impressions"), "row_id")
    return moments(split_df, ["split"]).select(
        "split", "feature", "n", "mean", "sd_population"
    )


def moments_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute scaling statistics for tree models on the stratified training split only."""
    split_df = stratified_split(Tables(spark, sf_dir).read("impressions"), "row_id")
    return moments(filter_split(split_df, "train")).select(
        "feature", "n", "mean", "sd_sample"
    )


def standardize_zero_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise each table's numeric features with its own statistics, filling nulls with 0."""
    tables = _read_numeric_tables(spark, sf_dir)
    scaled_tables = {
        name: Scaler.fit(df).transform(df, missing=0.0) for name, df in tables.items()
    }
    return union_with_key(scaled_tables, "source")


SELF_SCALED_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, row_id, {format_columns('{0}', NUMBERS)} FROM {standardize_sql(name, name)}"
    for name in IMPRESSION_TABLES
)


def standardize_from_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise both tables with the training statistics, filling nulls with -666."""
    tables = _read_numeric_tables(spark, sf_dir)
    scaler = Scaler.fit(tables["impressions"], sample=True)
    return scaler.transform(union_with_key(tables, "source"), missing=MISSING_SENTINEL)


TRAIN_SCALED_NUMBERS_SQL = f"""
SELECT source, row_id, {format_columns("{0}", NUMBERS)}
FROM {standardize_sql(ALL_IMPRESSIONS, "impressions", "stddev_samp", missing=-666)}
"""


def fill_sentinel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both tables' unscaled numeric features, filling nulls with -666."""
    return fill_missing(union_with_key(_read_numeric_tables(spark, sf_dir), "source"))


SENTINEL_NUMBERS_SQL = f"""
SELECT source, row_id, {format_columns("coalesce({0}, -666)::DOUBLE AS {0}", NUMBERS)} FROM {ALL_IMPRESSIONS}
"""


def numeric_quadratics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each impression's standardised numeric features followed by all pairwise products."""
    impressions_df = Tables(spark, sf_dir).read("impressions")
    scaled_df = Scaler.fit(impressions_df).transform(impressions_df, missing=0.0)
    return scaled_df.select("row_id", quadratic_terms(NUMBERS).alias("terms"))


QUADRATIC_TERMS_SQL = f"""
SELECT row_id, {NUMERIC_TERMS} AS terms FROM {standardize_sql("impressions", "impressions")}
"""


def moments_merge_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative scaling statistics after each daily file, from a persisted table."""
    lines_df = Tables(spark, sf_dir).read_spread("train_lines")
    cumulative_df = update_file_moments(lines_df, new_scratch_path(spark, "moments"))
    return cumulative_df.select("file_name", "feature", "n", "mean", "sd_population")


_FILE_ROWS = (
    f"(SELECT file_name, {TYPED_FEATURES} FROM {validated_lines_sql('train_lines')})"
)
RUNNING_MOMENTS_SQL = f"""
WITH cells AS MATERIALIZED {unpivot_numeric_sql(_FILE_ROWS, "file_name")}
SELECT files.file_name, feature, count(number) AS n, avg(number) AS mean,
    stddev_pop(number) AS sd_population
FROM (SELECT DISTINCT file_name FROM cells) files JOIN cells ON cells.file_name <= files.file_name
GROUP BY ALL
"""
