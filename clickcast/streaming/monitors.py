"""Streaming metrics for incoming impressions and predictions.

Rows can arrive arbitrarily late, so no watermark is set: a late row updates its existing aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    struct,
    year,
)

from clickcast.functions.losses import log_loss
from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.evaluation import valid_predictions
from clickcast.operators.reshaping import feature_values, name_features
from clickcast.operators.scaling import moments
from clickcast.operators.vocabulary import FEATURE_VALUE_KEY, Vocabulary
from clickcast.runtime import materialize_bucketed, session_setting
from clickcast.streaming.runner import StreamJob, write_to_table

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def hour_start(col_name: str) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would apply the session time zone."""
    ts = col(col_name)
    date_and_hour = [year(ts), month(ts), day(ts), hour(ts)]
    return make_timestamp_ntz(*date_and_hour, lit(0), lit(0)).alias("hour_start")


def start_hourly_moments(
    impressions: DataFrame,
    output_dir: str,
    layout: Layout = CLICK_LOG,
    interval: str | None = None,
) -> StreamJob:
    """Upsert each numeric feature's count, mean and stddev per `served_at` hour into `moments`."""
    hourly_df = impressions.filter(col("served_at").isNotNull()).select(
        "*", hour_start("served_at")
    )
    moments_df = moments(hourly_df, ["hour_start"], layout).withColumnRenamed(
        "n", "n_present"
    )

    def get_latest_moments(df: DataFrame) -> DataFrame:
        """Return the latest row per hour and feature. Counts only increase, so take the max."""
        version = struct("n_present", "n_missing", "mean", "sd_population")
        return (
            df.groupBy("hour_start", "feature")
            .agg(F.max(version).alias("fullest"))
            .select("hour_start", "feature", "fullest.*")
        )

    schema = (
        "hour_start timestamp_ntz, feature string, n_present bigint, n_missing bigint, "
        "mean double, sd_population double"
    )
    return write_to_table(
        moments_df, f"{output_dir}/moments", schema, interval, merge=get_latest_moments
    )


def unseen_levels(
    impressions: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    layout: Layout = CLICK_LOG,
    interval: str | None = None,
) -> StreamJob:
    """Track out-of-vocabulary levels in `unseen`, with row counts and first and last seen times."""

    def aggregate_occurrences(
        df: DataFrame, keys: tuple[str, ...] = ("feature", "level")
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def find_unseen(batch_df: DataFrame) -> DataFrame:
        served_at = col("served_at")
        occurrences_df = (
            feature_values(batch_df, layout.category_ids, ["served_at"])
            .filter(col("value") != "")
            .withColumns(
                {"n_rows": lit(1), "first_seen": served_at, "last_seen": served_at}
            )
        )
        # Pre-aggregate to one row per level so that frequent levels cannot skew the join.
        unseen_df = aggregate_occurrences(
            occurrences_df, tuple(FEATURE_VALUE_KEY)
        ).join(vocabulary.entries, FEATURE_VALUE_KEY, "left_anti")
        return name_features(unseen_df, layout).withColumnRenamed("value", "level")

    schema = (
        "feature string, level string, n_rows bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz"
    )
    categories_df = impressions.select("served_at", *layout.categories)
    return write_to_table(
        categories_df,
        f"{output_dir}/unseen",
        schema,
        interval,
        find_unseen,
        aggregate_occurrences,
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Unlike the batch version, streaming `dropDuplicates` shuffles every duplicate of a row to one
    task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
    df = df.withColumn("probability", col("probability") + 0.0)
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def aggregate_batch_losses(batch_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the row count, click count and total loss per labelled impression, model and hour.

    Losses are pre-aggregated for both labels so that a frequently scored row cannot skew the join.
    """
    losses = (F.sum(log_loss(col("probability"), lit(label))) for label in (0, 1))
    per_impression_df = batch_df.groupBy(
        "row_id", "model_name", hour_start("scored_at")
    ).agg(count("*").alias("n_rows"), array(*losses).alias("losses"))
    return per_impression_df.join(labels_df, "row_id").selectExpr(
        "model_name",
        "hour_start",
        "n_rows",
        "n_rows * label as n_clicks",
        "losses[label] as loss",
    )


def start_hourly_logloss(
    prediction_log: DataFrame,
    impressions: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Track each model's log loss per `scored_at` hour in `losses`, deduplicating redelivered rows.

    Duplicates can arrive at any time, so every distinct row is kept in a disk-backed state store.
    Labels are materialized once, bucketed by `row_id`, so a micro-batch shuffles only its own rows.
    """
    labels_df = materialize_bucketed(impressions.select("row_id", "label"), "row_id")

    def compute_losses(batch_df: DataFrame) -> DataFrame:
        return aggregate_batch_losses(batch_df, labels_df)

    def sum_losses(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_clicks", "loss")]
        return df.groupBy("model_name", "hour_start").agg(*sum_exprs)

    predictions_df = _deduplicate_stream(
        valid_predictions(prediction_log).filter(col("scored_at").isNotNull())
    )
    schema = "model_name string, hour_start timestamp_ntz, n_rows bigint, n_clicks bigint, loss double"
    with session_setting(
        prediction_log.sparkSession, STATE_STORE_SETTING, ROCKSDB_STATE_STORE
    ):
        job = write_to_table(
            predictions_df,
            f"{output_dir}/losses",
            schema,
            interval,
            compute_losses,
            sum_losses,
        )
    logloss = col("loss") / col("n_rows")
    return StreamJob(
        job.queries, lambda: job.read().withColumn("logloss", logloss).drop("loss")
    )
