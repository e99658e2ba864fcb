"""Evaluation metrics for served models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.operators import evaluation
from clickcast.queries.sql_parts import LABELLED_PREDICTIONS
from clickcast.sources.tables import Tables


def _read_predictions_and_impressions(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, sf_dir)
    return tables.read("prediction_log"), tables.read("impressions")


def row_logloss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the label and log loss for each logged prediction."""
    return evaluation.with_outcomes(
        *_read_predictions_and_impressions(spark, sf_dir)
    ).drop("probability")


ROW_LOSSES_SQL = (
    f"SELECT row_id, model_name, scored_at, label, loss FROM {LABELLED_PREDICTIONS}"
)


def mean_logloss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean log loss for each served model."""
    return evaluation.mean_logloss(*_read_predictions_and_impressions(spark, sf_dir))


MEAN_LOSSES_SQL = f"""
SELECT model_name, count(*) AS n_rows, avg(loss) AS logloss
FROM {LABELLED_PREDICTIONS} WHERE is_valid GROUP BY ALL
"""


def logloss_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute log loss per served model and site to identify where a model underperforms."""
    return evaluation.logloss_by_site(*_read_predictions_and_impressions(spark, sf_dir))


SITE_LOSSES_SQL = f"""
SELECT model_name, site, count(*) AS n_rows, avg(label) AS click_rate,
    avg(probability) AS mean_predicted, avg(loss) AS logloss
FROM {LABELLED_PREDICTIONS} WHERE is_valid GROUP BY ALL
"""


def calibration_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and actual click rates across ten equal-width probability bins."""
    return evaluation.calibration_bins(
        *_read_predictions_and_impressions(spark, sf_dir)
    )


CALIBRATION_SQL = f"""
SELECT model_name, least(floor(10 * probability), 9)::INTEGER AS bin_no, count(*) AS n_rows,
    sum(label)::BIGINT AS n_clicks, avg(probability) AS mean_predicted, avg(label) AS click_rate
FROM {LABELLED_PREDICTIONS} WHERE is_valid GROUP BY ALL
"""


def model_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each served model."""
    return evaluation.model_auc(*_read_predictions_and_impressions(spark, sf_dir))


RANK_SUM_AUC_SQL = f"""
WITH ranked AS (
    SELECT model_name, label, rank() OVER (PARTITION BY model_name ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS midrank
    FROM {LABELLED_PREDICTIONS} WHERE is_valid
)
SELECT model_name, sum(label)::BIGINT AS n_clicks, count(*) - n_clicks AS n_others,
    (sum(midrank * label) - n_clicks * (n_clicks + 1) / 2) / nullif(n_clicks * n_others, 0) AS auc
FROM ranked GROUP BY model_name
"""


def prediction_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid, unmatched, duplicate, conflicting and missing predictions for each model."""
    return evaluation.audit_predictions(
        *_read_predictions_and_impressions(spark, sf_dir)
    )


AUDIT_SQL = """
WITH entries AS (
    SELECT *, if(probability BETWEEN 0 AND 1, probability, NULL) AS valid,
        row_id IN (SELECT row_id FROM impressions) AS is_known,
        count(*) OVER same_row AS n_copies, count(DISTINCT valid) OVER same_row AS n_values
    FROM prediction_log WINDOW same_row AS (PARTITION BY model_name, row_id)
)
SELECT model_name, count(*) AS n_entries, count(*) - count(valid) AS n_invalid,
    count(*) FILTER (NOT is_known) AS n_unknown,
    count(DISTINCT row_id) FILTER (n_copies > 1) AS n_repeated,
    count(DISTINCT row_id) FILTER (n_values > 1) AS n_conflicting,
    (SELECT count(*) FROM impressions)
        - count(DISTINCT row_id) FILTER (is_known AND valid IS NOT NULL) AS n_unscored
FROM entries GROUP BY model_name
"""


def matrix_logloss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the clipped cross-entropy for each score matrix."""
    return evaluation.matrix_logloss(Tables(spark, sf_dir).read("score_matrices"))


MATRIX_LOSSES_SQL = """
WITH usable AS (
    SELECT * FROM score_matrices
    WHERE len(actual) > 0 AND len(actual) = len(predicted)
        AND len(list_filter(actual || predicted, lambda cell: isfinite(cell))) = 2 * len(actual)
), costs AS (
    SELECT entry_id, -sum(a * ln(p) + (1 - a) * ln(1 - p)) AS cost
    FROM (
        SELECT entry_id, unnest(actual) AS a,
            greatest(1e-15, least(1 - 1e-15, unnest(predicted))) AS p
        FROM usable
    ) GROUP BY entry_id
)
SELECT matrix_name, count(cost) AS n_used, count(*) - n_used AS n_skipped, avg(cost) AS logloss
FROM score_matrices LEFT JOIN costs USING (entry_id) GROUP BY matrix_name
"""
