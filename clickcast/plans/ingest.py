"""Ingestion step for every job: read raw lines, quarantine malformed ones and parse the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.parsing import (
    LineFormat,
    field_count,
    infer_width,
    parse_inferred,
    with_submission_ids,
)
from clickcast.operators.reshaping import union_with_key
from clickcast.runtime import session_setting
from clickcast.sources.files import FileSystemClient
from clickcast.sources.lines import read_lines

TRAIN_SOURCE = "train_lines"
TEST_SOURCE = "test_lines"

# `id` is the line position for training data and the submission id for test data.
KEYS = ["source", "id"]
ROW_COLUMNS = [*KEYS, "split", "label"]


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col("split") == split_name)


def _validate_and_write_lines(
    lines_df: DataFrame,
    line_format: LineFormat,
    keep_cols: Sequence[str],
    number_type: str,
    valid_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Validate lines in one pass, quarantine malformed ones, and write and reload the valid rows.

    Valid and malformed rows come from a single partitioned write, so the files of valid rows
    contain an all-null `_raw` column.
    """
    spark = lines_df.sparkSession
    fs = FileSystemClient(spark)
    schema = line_format.parse(lines_df, keep_cols, number_type).schema
    if fs.exists(valid_path):
        raise FileExistsError(f"{valid_path} already exists")
    raw_col = when(~col("well_formed"), struct(*lines_df.columns)).alias("_raw")
    parsed_df = line_format.parse_all(lines_df, lines_df.columns, number_type)
    parsed_df = parsed_df.select(*schema.names, raw_col, "well_formed")
    with fs.scratch_folder(f"{valid_path}.parts") as staging_path:
        # One concurrent writer per output partition lets tasks skip the sort before writing.
        with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
            parsed_df.write.mode("append").partitionBy("well_formed").parquet(
                staging_path
            )
        rejected_df = (
            spark.read.schema(parsed_df.schema)
            .parquet(staging_path)
            .filter(~col("well_formed"))
        )
        line_format.malformed(rejected_df.select("_raw.*")).write.parquet(
            quarantine_path
        )
        if not fs.exists(f"{staging_path}/well_formed=true"):
            return write_and_reload(spark.createDataFrame([], schema), valid_path)
        fs.rename(f"{staging_path}/well_formed=true", valid_path)
    return spark.read.schema(schema).parquet(valid_path)


def read_labelled(
    spark: SparkSession,
    path: str,
    output: str,
    layout: Layout = CLICK_LOG,
    number_type: str = "double",
    keep_cols: Sequence[str] = ("line_pos",),
) -> DataFrame:
    """Parse valid lines into (`keep_cols`, label, features). Quarantine the rest under `output`."""
    output_paths = (
        f"{output}/rows/{TRAIN_SOURCE}",
        f"{output}/quarantine/{TRAIN_SOURCE}",
    )
    return _validate_and_write_lines(
        read_lines(spark, path),
        LineFormat(True, layout),
        keep_cols,
        number_type,
        *output_paths,
    )


def read_unlabelled(
    spark: SparkSession,
    path: str,
    output: str,
    layout: Layout = CLICK_LOG,
    number_type: str = "double",
) -> DataFrame:
    """Parse valid lines into (id, features). Quarantine the rest with their ids."""
    lines_df = with_submission_ids(read_lines(spark, path))
    output_paths = f"{output}/rows/{TEST_SOURCE}", f"{output}/quarantine/{TEST_SOURCE}"
    return _validate_and_write_lines(
        lines_df, LineFormat(False, layout), ["id"], number_type, *output_paths
    )


def read_splits(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    split_fn: Callable[[DataFrame, str], DataFrame],
    layout: Layout = CLICK_LOG,
    number_type: str = "double",
) -> DataFrame:
    """Read the training and test logs into one table of (source, id, split, label, features).

    Parsed rows are written before splitting so that downstream steps do not reparse the text.
    """
    labelled_df = read_labelled(spark, train_path, output, layout, number_type)
    unlabelled_df = read_unlabelled(spark, test_path, output, layout, number_type)
    source_dfs = {
        TRAIN_SOURCE: split_fn(labelled_df.withColumnRenamed("line_pos", "id"), "id"),
        TEST_SOURCE: unlabelled_df.withColumn("split", lit("test")),
    }
    return union_with_key(source_dfs, "source").select(*ROW_COLUMNS, *layout.features)


def ingest_job(
    spark: SparkSession, train_path: str, output: str, layout: Layout = CLICK_LOG
) -> DataFrame:
    """Load a labelled log into the typed table `rows`, writing malformed lines to `quarantine`."""
    lines_df = read_lines(spark, train_path)
    line_format = LineFormat(True, layout)
    output_paths = f"{output}/rows", f"{output}/quarantine/{TRAIN_SOURCE}"
    return _validate_and_write_lines(
        lines_df, line_format, ["line_pos"], "double", *output_paths
    )


def read_with_inferred_schema(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Parse a log with an unknown layout by inferring its schema.

    Lines whose field count differs from the most common one are written to `quarantine`.
    """
    lines_df = read_lines(spark, path)
    n_fields = infer_width(lines_df)
    malformed_df = lines_df.select("*", field_count()).filter(
        col("n_fields") != n_fields
    )
    malformed_df.write.parquet(f"{output}/quarantine")
    return parse_inferred(lines_df, n_fields)


def quarantine_job(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    layout: Layout = CLICK_LOG,
) -> DataFrame:
    """Validate both logs and write only the malformed lines, with reasons, to `quarantine`."""
    malformed_dfs = {
        TRAIN_SOURCE: LineFormat(True, layout).malformed(read_lines(spark, train_path)),
        TEST_SOURCE: LineFormat(False, layout).malformed(read_lines(spark, test_path)),
    }
    return write_and_reload(
        union_with_key(malformed_dfs, "source"), f"{output}/quarantine"
    )
