"""Queries that run the streaming jobs over the files currently in the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.models.saved_linear import SavedModels
from clickcast.models.trees.ensemble import Ensemble
from clickcast.operators.scaling import Scaler
from clickcast.operators.vocabulary import fit_levels
from clickcast.queries.sql_parts import (
    CATEGORIES,
    LABELLED_PREDICTIONS,
    TEST_ROWS,
    validated_lines_sql,
    linear_scores_sql,
    unpivot_sql,
    unpivot_numeric_sql,
    mask_unseen_sql,
    tree_paths_sql,
)
from clickcast.runtime import new_scratch_path
from clickcast.sources.tables import Tables
from clickcast.streaming import ingest, learning, monitors, scoring


def stream_ingest_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest streaming training lines and count accepted and quarantined records per file."""
    lines_df = Tables(spark, sf_dir).stream("train_lines")
    return ingest.ingest_lines(
        lines_df, new_scratch_path(spark, "stream-ingest")
    ).result()


FILE_COUNTS_SQL = f"""
SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_quarantined,
    count(*) FILTER (reason IS NULL AND fields[1] = '1') AS n_clicks,
    sum(if(reason IS NULL, len(list_filter(fields, lambda f: f = '')), 0))::BIGINT AS n_missing
FROM {validated_lines_sql("train_lines")} GROUP BY file_name
"""


def stream_linear_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score streaming impressions with the saved linear models, scaling by training statistics."""
    tables = Tables(spark, sf_dir)
    output_path = new_scratch_path(spark, "stream-linear")
    models = SavedModels.load(spark, sf_dir)
    scaler = Scaler.fit(tables.read("impressions"))
    stream_df = tables.stream("new_impressions")
    return scoring.score_with_linear_models(
        stream_df, models, scaler, output_path
    ).result()


TRAIN_SCALED_SCORES_SQL = f"""
SELECT row_id, model_name, probability
FROM {linear_scores_sql("new_impressions", "impressions", "row_id")}
"""


def stream_tree_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score streaming test lines with the saved ensemble, treating unseen levels as missing."""
    tables = Tables(spark, sf_dir)
    output_path = new_scratch_path(spark, "stream-trees")
    ensemble = Ensemble.from_table(tables.read("tree_nodes"))
    levels = fit_levels(tables.read_spread("impressions"))
    job = scoring.score_lines_with_trees(
        tables.stream("test_lines"), ensemble, levels, output_path
    )
    return job.result().drop("file_name")


MASKED_TREE_SCORES_SQL = f"""
WITH aligned AS MATERIALIZED {mask_unseen_sql(TEST_ROWS)}
SELECT line_pos, n_masked, 1 / (1 + exp(-sum(leaf_value))) AS probability
FROM {tree_paths_sql("aligned", "line_pos")} JOIN aligned USING (line_pos) GROUP BY line_pos, n_masked
"""


def stream_hourly_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly mean, stddev and null count of each numeric feature in the stream."""
    stream_df = Tables(spark, sf_dir).stream("new_impressions")
    return monitors.start_hourly_moments(
        stream_df, new_scratch_path(spark, "stream-moments")
    ).result()


HOURLY_MOMENTS_SQL = f"""
SELECT date_trunc('hour', served_at) AS hour_start, feature, count(number) AS n_present,
    count(*) - count(number) AS n_missing, avg(number) AS mean, stddev_pop(number) AS sd_population
FROM {unpivot_numeric_sql("new_impressions", "served_at")} WHERE served_at IS NOT NULL GROUP BY ALL
"""


def stream_unseen_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track categorical levels that appear in the stream but not in the training data."""
    tables = Tables(spark, sf_dir)
    output_path = new_scratch_path(spark, "stream-unseen")
    levels = fit_levels(tables.read_spread("impressions"))
    return monitors.unseen_levels(
        tables.stream("new_impressions"), levels, output_path
    ).result()


UNSEEN_LEVELS_SQL = f"""
SELECT feature, value AS level, count(*) AS n_rows, min(served_at) AS first_seen,
    max(served_at) AS last_seen
FROM {unpivot_sql("new_impressions", CATEGORIES, "served_at")}
ANTI JOIN {unpivot_sql("impressions", CATEGORIES)} USING (feature, value)
WHERE value <> '' GROUP BY ALL
"""


def stream_hourly_logloss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly log loss per model from a stream with late and duplicate predictions."""
    tables = Tables(spark, sf_dir)
    output_path = new_scratch_path(spark, "stream-logloss")
    predictions_df = tables.stream("prediction_log")
    impressions_df = tables.read("impressions")
    return monitors.start_hourly_logloss(
        predictions_df, impressions_df, output_path
    ).result()


HOURLY_LOSSES_SQL = f"""
SELECT model_name, date_trunc('hour', scored_at) AS hour_start, count(*) AS n_rows,
    sum(label)::BIGINT AS n_clicks, avg(loss) AS logloss
FROM (SELECT DISTINCT * FROM {LABELLED_PREDICTIONS}) WHERE is_valid AND scored_at IS NOT NULL GROUP BY ALL
"""


def stream_predictions_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest prediction per impression and model as rows are rescored."""
    predictions_df = Tables(spark, sf_dir).stream("prediction_log")
    return scoring.upsert_latest_predictions(
        predictions_df, new_scratch_path(spark, "stream-latest")
    ).result()


LATEST_PREDICTIONS_SQL = """
SELECT row_id, model_name, scored_at, probability FROM prediction_log
WHERE probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY row_id, model_name ORDER BY scored_at DESC NULLS LAST, probability DESC
) = 1
"""


def stream_logreg_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a one-hot model with each daily file, measuring its loss on that file first."""
    lines_df = Tables(spark, sf_dir).stream("train_lines")
    return learning.learn_from_files(
        lines_df, new_scratch_path(spark, "stream-learning")
    ).result()
