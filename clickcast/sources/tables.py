"""Schemas and readers for the Parquet tables in the click-prediction warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from clickcast.layout import CLICK_LOG
from clickcast.sources.files import FileSystemClient

_FEATURES = ", ".join(
    [f"{name} bigint" for name in CLICK_LOG.numbers]
    + [f"{name} string" for name in CLICK_LOG.categories]
)
IMPRESSION_TABLES = ("impressions", "new_impressions")
LINES_SCHEMA = "line_pos bigint, file_name string, line_text string"
TREE_NODES_SCHEMA = (
    "round_no int, node_no int, feature string, threshold double, category string, "
    "missing_left boolean, leaf_value double"
)
SCHEMAS = {
    "impressions": f"row_id bigint, label int, {_FEATURES}",
    "new_impressions": f"row_id bigint, served_at timestamp_ntz, {_FEATURES}",
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "prediction_log": (
        "row_id bigint, model_name string, scored_at timestamp_ntz, probability double"
    ),
    "score_matrices": (
        "entry_id bigint, matrix_name string, actual array<double>, predicted array<double>"
    ),
    "cv_trials": (
        "trial_id bigint, search_id bigint, max_depth int, gamma double, min_child_weight double, "
        "n_rounds int, subsample double, colsample double, n_folds int"
    ),
    "cv_losses": "trial_id bigint, fold_no int, round_no int, loss double",
    "linear_models": (
        "model_name string, try_no int, reg_param double, corrections int, intercept double"
    ),
    "linear_weights": "model_name string, slot int, weight double",
    "tree_nodes": TREE_NODES_SCHEMA,
}


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan that would use at most half the cores. Return larger scans unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_cores / 2 < n_partitions <= 2 * n_cores:
        # Count non-empty partitions: Spark splits files by size, so some get no Parquet row group.
        n_partitions = len(df.groupBy(spark_partition_id()).count().collect())
    return df.repartition(n_cores, partition_key) if n_partitions <= n_cores / 2 else df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Create a streaming DataFrame from a directory of incoming files or from a single file."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystemClient(spark).is_file(path):
        # The file source requires a directory or glob, so use a glob matching only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.load(path)


class Tables:
    """Reader for a warehouse with one `<table>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning by its first column if small."""
        df = self.read(name)
        return spread(df, df.columns[0])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_files(
            self.spark, self.path(name), SCHEMAS[name], files_per_batch=files_per_batch
        )
