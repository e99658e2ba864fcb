"""Queries for reading, validating and reshaping logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import parsing, reshaping
from clickcast.operators.parsing import LABELLED, UNLABELLED, with_submission_ids
from clickcast.plans.ingest import ingest_job, quarantine_job, read_with_inferred_schema
from clickcast.queries.sql_parts import (
    CATEGORIES,
    FEATURES,
    NUMBERS,
    NUMBER_PATTERN,
    TRAIN_ROWS,
    TYPED_FEATURES,
    validated_lines_sql,
    format_columns,
    unpivot_sql,
    unpivot_numeric_sql,
)
from clickcast.runtime import new_scratch_path
from clickcast.sources.lines import read_lines
from clickcast.sources.tables import Tables


def scan_labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load well-formed training lines into a typed table and quarantine the rest."""
    return ingest_job(
        spark,
        Tables(spark, sf_dir).path("train_lines"),
        new_scratch_path(spark, "ingest"),
    )


TYPED_TRAINING_LINES_SQL = f"SELECT * EXCLUDE (file_name) FROM {TRAIN_ROWS}"


def scan_unlabelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all test lines using the training column names, and add submission ids."""
    lines_df = read_lines(spark, Tables(spark, sf_dir).path("test_lines"))
    return UNLABELLED.parse_all(with_submission_ids(lines_df), ["id", "line_pos"])


TYPED_TEST_LINES_SQL = f"""
SELECT id, line_pos, reason IS NULL AS well_formed, {TYPED_FEATURES}
FROM {validated_lines_sql("test_lines")}
"""


def sequential_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each test line's submission id, for tracing a prediction back to its source file."""
    positions_df = (
        Tables(spark, sf_dir).read("test_lines").select("file_name", "line_pos")
    )
    return with_submission_ids(positions_df)


SUBMISSION_IDS_SQL = (
    f"SELECT file_name, line_pos, id FROM {validated_lines_sql('test_lines')}"
)


def infer_field_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values by type for each field in the training lines, and infer its data type."""
    lines_df = Tables(spark, sf_dir).read_spread("train_lines")
    return parsing.infer_field_types(lines_df, len(LABELLED.names))


FIELD_TYPES_SQL = f"""
WITH cells AS (
    SELECT unnest(fields) AS text, generate_subscripts(fields, 1) AS place
    FROM {validated_lines_sql("train_lines")} WHERE len(fields) = 40
), kinds AS (
    SELECT *, regexp_full_match(text, '{NUMBER_PATTERN}') AS is_number FROM cells
)
SELECT 'X' || place AS field_name,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (is_number AND NOT contains(text, '.')) AS n_integer,
    count(*) FILTER (is_number AND contains(text, '.')) AS n_decimal,
    count(*) FILTER (text <> '' AND NOT is_number) AS n_text,
    CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
        WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM kinds GROUP BY place
"""


def scan_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the training lines with an inferred schema, for initial exploration of a new log."""
    path = Tables(spark, sf_dir).path("train_lines")
    return read_with_inferred_schema(spark, path, new_scratch_path(spark, "unfamiliar"))


def quarantine_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed lines from both logs and return them with their rejection reasons."""
    tables = Tables(spark, sf_dir)
    paths = tables.path("train_lines"), tables.path("test_lines")
    return quarantine_job(spark, *paths, new_scratch_path(spark, "quarantine"))


MALFORMED_LINES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source, line_pos, file_name, line_text, len(fields)::INTEGER AS n_fields,
    reason, bad_field
FROM {validated_lines_sql(table)} WHERE reason IS NOT NULL
""" for table in ("train_lines", "test_lines"))


def project_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each impression to its label and arrays of numeric and categorical features."""
    return reshaping.project_roles(
        Tables(spark, sf_dir).read("impressions"), ["row_id", "label"]
    )


ROLE_ARRAYS_SQL = f"""
SELECT row_id, label, [{format_columns("{0}::DOUBLE", NUMBERS)}] AS numbers,
    [{format_columns("{0}", CATEGORIES)}] AS categories
FROM impressions
"""


def unpivot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the impressions to long format, with one row per impression and feature."""
    return reshaping.unpivot_features(
        Tables(spark, sf_dir).read_spread("impressions"), ["row_id"]
    )


LONG_FEATURES_SQL = f"""
SELECT row_id, feature_id, value, if(feature_id < 13, nullif(value, ''), NULL)::DOUBLE AS number
FROM {unpivot_sql("impressions", FEATURES, "row_id")}
"""


def present_numerics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-null numeric feature values in long format."""
    return reshaping.present_numbers(
        Tables(spark, sf_dir).read("impressions"), ["row_id"]
    )


PRESENT_NUMBERS_SQL = f"""
SELECT row_id, feature_id, number FROM {unpivot_numeric_sql("impressions", "row_id")}
WHERE number IS NOT NULL
"""
