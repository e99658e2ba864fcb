"""Evaluate logged predictions against observed click labels.

A prediction log has columns (row_id, model_name, probability) and may contain multiple
predictions per row_id. The impressions table has one label per row_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from clickcast.functions.losses import is_probability, log_loss, matrix_row_loss
from clickcast.functions.tokens import level
from clickcast.operators.joins import salted_join
from clickcast.operators.ordering import with_exclusive_prefix_sum


def with_outcomes(
    predictions: DataFrame, impressions: DataFrame, keep_cols: Sequence[Column] = ()
) -> DataFrame:
    """Inner-join predictions to impressions, adding `label` and the per-prediction `loss`."""
    labelled_df = salted_join(
        predictions, impressions.select("row_id", "label", *keep_cols), ["row_id"]
    )
    return labelled_df.withColumn("loss", log_loss(col("probability"), col("label")))


def valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(is_probability(col("probability")))


def _n_clicks() -> Column:
    return count_if(col("label") == 1).alias("n_clicks")


def mean_logloss(predictions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute each model's mean log loss over its valid predictions."""
    return (
        with_outcomes(valid_predictions(predictions), impressions)
        .groupBy("model_name")
        .agg(count("*").alias("n_rows"), avg("loss").alias("logloss"))
    )


def logloss_by_site(
    predictions: DataFrame, impressions: DataFrame, site_col: str = "c1"
) -> DataFrame:
    """Compute click rate, mean prediction and mean log loss per model and `site_col` level."""
    return (
        with_outcomes(
            valid_predictions(predictions), impressions, [level(site_col).alias("site")]
        )
        .groupBy("model_name", "site")
        .agg(
            count("*").alias("n_rows"),
            avg("label").alias("click_rate"),
            avg("probability").alias("mean_predicted"),
            avg("loss").alias("logloss"),
        )
    )


def calibration_bins(
    predictions: DataFrame, impressions: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compare each model's mean prediction with the click rate in equal-width probability bins."""
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1)).cast("int")
    return (
        with_outcomes(valid_predictions(predictions), impressions)
        .groupBy("model_name", bin_index.alias("bin_no"))
        .agg(
            count("*").alias("n_rows"),
            _n_clicks(),
            avg("probability").alias("mean_predicted"),
        )
        .withColumn("click_rate", col("n_clicks") / col("n_rows"))
    )


def model_auc(predictions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute exact ROC AUC per model, counting tied (click, non-click) pairs as half.

    Avoids a cross join by weighting the clicks at each probability by the cumulative count of
    non-clicks with a lower probability.
    """
    label_counts = (
        with_outcomes(valid_predictions(predictions), impressions)
        .groupBy("model_name", "probability")
        .agg(_n_clicks(), count_if(col("label") == 0).alias("n_others"))
    )
    u_statistic = F.sum(col("n_clicks") * (col("others_below") + col("n_others") / 2))
    n_clicks = F.sum("n_clicks")
    n_non_clicks = F.sum("n_others")
    auc = try_divide(u_statistic, n_clicks.cast("double") * n_non_clicks)
    return (
        with_exclusive_prefix_sum(
            label_counts, "model_name", "probability", "n_others", "others_below"
        )
        .groupBy("model_name")
        .agg(
            n_clicks.alias("n_clicks"), n_non_clicks.alias("n_others"), auc.alias("auc")
        )
    )


def audit_predictions(predictions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count invalid values, unknown ids, and duplicate, conflicting and unscored rows per model."""
    valid_probability = when(is_probability(col("probability")), col("probability"))
    row_stats = predictions.groupBy("model_name", "row_id").agg(
        count("*").alias("entries"),
        count(valid_probability).alias("valid"),
        (F.min(valid_probability) < F.max(valid_probability)).alias("conflicting"),
    )
    known_ids = impressions.select("row_id", lit(True).alias("known"))
    n_entries = col("entries")
    is_known = col("known").isNotNull()
    n_impressions = impressions.select(count("*")).scalar()
    return (
        row_stats.join(known_ids, "row_id", "left")
        .groupBy("model_name")
        .agg(
            F.sum(n_entries).alias("n_entries"),
            F.sum(n_entries - col("valid")).alias("n_invalid"),
            F.sum(when(is_known, 0).otherwise(n_entries)).alias("n_unknown"),
            count_if(n_entries > 1).alias("n_repeated"),
            count_if("conflicting").alias("n_conflicting"),
            count_if(is_known & (col("valid") > 0)).alias("n_scored"),
        )
        .withColumn("n_unscored", n_impressions - col("n_scored"))
        .drop("n_scored")
    )


def matrix_logloss(matrices: DataFrame) -> DataFrame:
    """Compute log loss per forecast matrix, summed over cells and averaged over valid rows."""
    loss = matrix_row_loss(col("actual"), col("predicted")).alias("loss")
    return (
        matrices.select("matrix_name", loss)
        .groupBy("matrix_name")
        .agg(
            count("loss").alias("n_used"),
            count_if(col("loss").isNull()).alias("n_skipped"),
            avg("loss").alias("logloss"),
        )
    )
