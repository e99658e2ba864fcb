"""Streaming inference with saved models, and upserts of the latest prediction for each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from clickcast.functions.losses import sigmoid
from clickcast.layout import CLICK_LOG, Layout
from clickcast.models.saved_linear import SavedModels
from clickcast.models.trees.ensemble import Ensemble
from clickcast.operators.evaluation import valid_predictions
from clickcast.operators.parsing import LineFormat
from clickcast.operators.scaling import Scaler
from clickcast.operators.vocabulary import Vocabulary, mask_unseen
from clickcast.runtime import get_shuffle_partitions
from clickcast.sources.tables import SCHEMAS, spread
from clickcast.streaming.ingest import LINE_KEYS
from clickcast.streaming.runner import StreamJob, append_to_files, write_to_table


def score_with_linear_models(
    impressions: DataFrame,
    models: SavedModels,
    scaler: Scaler,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Append each model's predicted probability to `predictions`.

    The scaler is already fitted, so a row's score does not depend on the rest of its micro-batch.
    """
    # A micro-batch may be a single file, and feature hashing costs far more than the shuffle.
    repartitioned_df = impressions.repartition(
        get_shuffle_partitions(impressions.sparkSession), "row_id"
    )
    folder = f"{output_dir}/predictions"

    def score(df: DataFrame) -> DataFrame:
        return models.score(df, scaler, ["row_id"]).drop("margin")

    if models.fits_broadcast:
        return append_to_files(score(repartitioned_df), folder, interval)
    schema = "row_id bigint, model_name string, probability double"
    return write_to_table(repartitioned_df, folder, schema, interval, score)


def score_lines_with_trees(
    lines: DataFrame,
    ensemble: Ensemble,
    vocabulary: Vocabulary,
    output_dir: str,
    layout: Layout = CLICK_LOG,
    interval: str | None = None,
) -> StreamJob:
    """Score unlabelled lines into `predictions` and append malformed lines to `quarantine`.

    Out-of-vocabulary categories are treated as missing.
    """
    line_format = LineFormat(False, layout)
    probability = sigmoid(ensemble.margin()).alias("probability")

    def score(batch_df: DataFrame) -> DataFrame:
        masked_df = mask_unseen(spread(batch_df, "line_pos"), LINE_KEYS, vocabulary)
        return masked_df.select(*LINE_KEYS, "n_masked", probability)

    schema = "file_name string, line_pos bigint, n_masked int, probability double"
    parsed_df = line_format.parse(lines, LINE_KEYS)
    scoring_job = write_to_table(
        parsed_df, f"{output_dir}/predictions", schema, interval, prepare=score
    )
    quarantine_job = append_to_files(
        line_format.malformed(lines), f"{output_dir}/quarantine", interval
    )
    return StreamJob([*scoring_job.queries, *quarantine_job.queries], scoring_job.read)


def upsert_latest_predictions(
    prediction_log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Upsert the latest valid prediction per (row_id, model_name) into `latest`.

    Null timestamps rank as oldest and ties go to the higher probability, so the result does not
    depend on arrival order.
    """

    def get_latest_predictions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("row_id", "model_name")
            .agg(F.max(struct("scored_at", "probability")).alias("newest"))
            .select("row_id", "model_name", "newest.*")
        )

    valid_df = valid_predictions(prediction_log)
    schema = SCHEMAS["prediction_log"]
    return write_to_table(
        valid_df, f"{output_dir}/latest", schema, interval, merge=get_latest_predictions
    )
