from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickcast.layout import CLICK_LOG
from clickcast.models.logistic import fit_logistic, sweep_hash_sizes
from clickcast.operators.parsing import LABELLED
from clickcast.operators.scaling import Scaler
from tests import brute_force
from tests.brute_force import get_labels, mean_log_loss, parse_lines, read_rows, sigmoid


def encode(rows, slots=None, **options):
    scaled = brute_force.standardize(rows, rows)
    vectors = [brute_force.quadratic_vector(row, **options) for row in scaled]
    slots = slots or sorted(set().union(*vectors))
    return slots, brute_force.to_matrix(vectors, slots)


def exact_valid_loss(folder, penalty, **options):
    train_rows = read_rows(folder, "impressions")
    valid_rows = parse_lines(folder, "train_lines")
    slots, matrix = encode(train_rows, **options)
    weights = brute_force.fit_newton(matrix, get_labels(train_rows), penalty)
    margins = np.clip(encode(valid_rows, slots, **options)[1] @ weights, -20, 20)
    return slots, mean_log_loss(sigmoid(margins), get_labels(valid_rows))


def test_sweep_reports_used_buckets_and_log_loss_per_encoding(odd):
    datasets = odd.read("impressions"), LABELLED.parse(odd.read("train_lines"))
    train_df, valid_df = (Scaler.fit(df).transform(df) for df in datasets)
    results = sweep_hash_sizes(train_df, valid_df, [5000]).collect()
    assert [row[:2] for row in results] == [(5000, True), (5000, False)]
    for row in results:
        slots, loss = exact_valid_loss(
            odd.folder, 1e-3, n_buckets=5000, with_crosses=row[1]
        )
        assert row.used_buckets == sum(
            slot >= CLICK_LOG.n_numeric_terms for slot in slots
        )
        assert row.valid_logloss == pytest.approx(loss, rel=0.1)


def test_fit_rejects_non_binary_labels(odd):
    df = odd.read("impressions").withColumn("label", col("label") * 2)
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        fit_logistic(df)


def collect_weights(weights_df):
    return {(row.feature_id, row.value): row.weight for row in weights_df.collect()}
