"""Queries for splitting, shuffling and sampling the labelled impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import sampling
from clickcast.sources.tables import Tables

# Sample sizes for a quick trial and for a full tree-training run.
TRIAL_ROWS = 500
BUDGET_ROWS = 1_000_000


def _read_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).read("impressions").select("row_id", "label")


def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each impression to "train" with probability 0.97, and otherwise to "valid"."""
    return sampling.random_split(_read_labels(spark, sf_dir), "row_id")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign exactly 97% of each class to "train", preserving the click rate in both splits."""
    return sampling.stratified_split(_read_labels(spark, sf_dir), "row_id")


def shuffle_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each impression a position in a reproducible random order."""
    return sampling.shuffle_rows(_read_labels(spark, sf_dir), "row_id")


def sample_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw nested samples, where the trial sample is a subset of the full training sample."""
    return sampling.nested_samples(
        _read_labels(spark, sf_dir), "row_id", [TRIAL_ROWS, BUDGET_ROWS]
    )


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first million impressions in shuffled order, with all columns, for training."""
    return sampling.sample_rows(
        Tables(spark, sf_dir).read("impressions"), "row_id", BUDGET_ROWS
    )
