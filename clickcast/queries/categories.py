"""Queries for categorical levels, dictionaries and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickcast.operators import onehot, profiling
from clickcast.operators.reshaping import union_with_key
from clickcast.operators.scaling import fill_missing
from clickcast.operators.vocabulary import fit_levels, get_distinct_levels, mask_unseen
from clickcast.plans.maintenance import merge_into_dictionary
from clickcast.queries.sql_parts import (
    ALL_IMPRESSIONS,
    CATEGORIES,
    FEATURES,
    format_columns,
    unpivot_sql,
    unpivot_numeric_sql,
    mask_unseen_sql,
)
from clickcast.runtime import new_scratch_path
from clickcast.sources.tables import IMPRESSION_TABLES, Tables


def dataset_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows, missing values and levels per table and feature to size the one-hot vector."""
    dfs = {name: Tables(spark, sf_dir).read_spread(name) for name in IMPRESSION_TABLES}
    return union_with_key(
        {name: profiling.feature_counts(df) for name, df in dfs.items()}, "source"
    )


FEATURE_COUNTS_SQL = f"""
SELECT source, feature, count(*) AS n_rows, count(*) FILTER (value = '') AS n_missing,
    count(DISTINCT value) AS n_levels,
    (sum(count(DISTINCT value)) OVER (PARTITION BY source))::BIGINT AS vector_size
FROM {unpivot_sql(ALL_IMPRESSIONS, FEATURES, "source")} GROUP BY source, feature
"""


def train_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training levels of each categorical column, always including ''."""
    return get_distinct_levels(Tables(spark, sf_dir).read_spread("impressions"))


TRAINING_LEVELS_SQL = f"""
SELECT feature, value AS level FROM {unpivot_sql("impressions", CATEGORIES)}
UNION SELECT unnest([{format_columns("'{0}'", CATEGORIES)}]), ''
"""


def mask_unseen_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new impressions' categorical columns, with levels unseen in training set to ''."""
    tables = Tables(spark, sf_dir)
    new_df = tables.read_spread("new_impressions").select("row_id", *CATEGORIES)
    return mask_unseen(
        new_df, ["row_id"], fit_levels(tables.read_spread("impressions"))
    )


MASKED_CATEGORIES_SQL = f"""
SELECT row_id, {format_columns("{0}", CATEGORIES)}, n_masked FROM {mask_unseen_sql("new_impressions")}
"""


def onehot_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a dense index to each distinct (feature, value) pair in the training data."""
    dictionary = onehot.fit_dictionary(Tables(spark, sf_dir).read_spread("impressions"))
    return dictionary.entries.select("feature_id", "value", "idx")


DICTIONARY_SQL = f"""
SELECT feature_id, value, row_number() OVER (ORDER BY feature_id, value) - 1 AS idx
FROM {unpivot_sql("impressions", FEATURES)} GROUP BY feature_id, value
"""


def onehot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode both impression tables using the training dictionary."""
    dfs = {name: Tables(spark, sf_dir).read_spread(name) for name in IMPRESSION_TABLES}
    dictionary = onehot.fit_dictionary(dfs["impressions"])
    encoded_dfs = {
        name: onehot.onehot_encode(df, ["row_id"], dictionary)
        for name, df in dfs.items()
    }
    return union_with_key(encoded_dfs, "source").select(
        "source", "row_id", "label", "vector_size", "known_features", "indices"
    )


ONEHOT_VECTORS_SQL = f"""
WITH dictionary AS MATERIALIZED ({DICTIONARY_SQL})
SELECT source, row_id, label, (SELECT count(*) FROM dictionary) AS vector_size,
    coalesce(list(feature_id ORDER BY feature_id) FILTER (idx >= 0), []) AS known_features,
    coalesce(list(idx ORDER BY idx) FILTER (idx >= 0), []) AS indices
FROM {unpivot_sql(ALL_IMPRESSIONS, FEATURES, "source, row_id, label")}
LEFT JOIN dictionary USING (feature_id, value)
GROUP BY source, row_id, label
"""


def dictionary_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the training dictionary, then merge in new impressions, preserving existing indices."""
    tables = Tables(spark, sf_dir)
    path = new_scratch_path(spark, "dictionary")
    n_existing = merge_into_dictionary(tables.read_spread("impressions"), path).size
    merged = merge_into_dictionary(tables.read_spread("new_impressions"), path)
    is_new = (col("idx") >= n_existing).alias("is_new")
    return merged.entries.select("feature_id", "value", is_new, "idx")


EXTENDED_DICTIONARY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY is_new, feature_id, value) - 1 AS idx
FROM (
    SELECT feature_id, value, bool_and(source = 'new_impressions') AS is_new
    FROM {unpivot_sql(ALL_IMPRESSIONS, FEATURES, "source")} GROUP BY ALL
)
"""


def dummy_design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dummy-encode the new impressions using the training levels, with and without an intercept."""
    tables = Tables(spark, sf_dir)
    encoder = onehot.DummyCoder.fit(tables.read_spread("impressions"))
    new_df = fill_missing(tables.read_spread("new_impressions"))
    return encoder.transform(new_df, ["row_id"], intercepts=[False, True]).select(
        "row_id",
        "with_intercept",
        lit(encoder.width).cast("bigint").alias("width"),
        col("slots").alias("indices"),
        col("slot_values").alias("entries"),
    )


DUMMY_MATRIX_SQL = f"""
WITH levels AS (
    SELECT feature, level, substr(feature, 2)::INTEGER AS column_no FROM ({TRAINING_LEVELS_SQL})
), dummies AS (
    SELECT *, 12 + with_intercept::INTEGER
        + row_number() OVER (PARTITION BY with_intercept ORDER BY column_no, level) AS idx
    FROM (SELECT *, unnest([false, true]) AS with_intercept FROM levels)
    WHERE level <> '' OR (column_no = 1 AND NOT with_intercept)
), forms AS (
    SELECT *, unnest([false, true]) AS with_intercept FROM {mask_unseen_sql("new_impressions")}
), cells AS (
    SELECT row_id, with_intercept, 0 AS idx, 1::DOUBLE AS entry FROM forms WHERE with_intercept
    UNION ALL
    SELECT row_id, with_intercept, feature_id + with_intercept::INTEGER, coalesce(number, -666)
    FROM {unpivot_numeric_sql("forms", "row_id, with_intercept")}
    UNION ALL
    SELECT row_id, with_intercept, idx, 1
    FROM (SELECT *, value AS level FROM {unpivot_sql("forms", CATEGORIES, "row_id, with_intercept")})
    JOIN dummies USING (with_intercept, feature, level)
)
SELECT row_id, with_intercept, (SELECT max(idx) + 1 FROM dummies) AS width,
    list(idx ORDER BY idx) AS indices, list(entry ORDER BY idx) AS entries
FROM cells WHERE entry <> 0 GROUP BY row_id, with_intercept
"""


def unseen_level_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of new impressions with a level unseen in training, per feature."""
    tables = Tables(spark, sf_dir)
    return profiling.unseen_level_rates(*map(tables.read_spread, IMPRESSION_TABLES))


UNSEEN_RATES_SQL = f"""
WITH levels AS (
    SELECT feature, value, count(*) FILTER (source = 'impressions') AS old_rows,
        count(*) - old_rows AS new_rows
    FROM {unpivot_sql(ALL_IMPRESSIONS, CATEGORIES, "source")} GROUP BY feature, value
)
SELECT feature,
    count(*) FILTER (value <> '' AND old_rows > 0) AS train_levels,
    count(*) FILTER (value <> '' AND new_rows > 0) AS new_levels,
    count(*) FILTER (value <> '' AND old_rows = 0) AS unseen_levels,
    sum(if(value <> '' AND old_rows = 0, new_rows, 0))::BIGINT AS unseen_rows,
    unseen_rows / (SELECT count(*) FROM new_impressions) AS unseen_share
FROM levels GROUP BY feature
"""


def level_click_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the click-through rate for each level of each categorical feature."""
    return profiling.level_click_rates(Tables(spark, sf_dir).read_spread("impressions"))


CLICK_RATES_SQL = f"""
SELECT feature, value AS level, count(*) AS n_rows, sum(label)::BIGINT AS n_clicks,
    avg(label) AS click_rate
FROM {unpivot_sql("impressions", CATEGORIES, "label")} GROUP BY ALL
"""
