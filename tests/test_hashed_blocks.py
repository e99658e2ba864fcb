"""Tests that compact, partition-local hashed training rows match explicit feature vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from clickcast.layout import CLICK_LOG, Layout
from clickcast.models import linear_products, logistic
from clickcast.models.token_tables import TokenTables
from clickcast.operators.hashing import QuadraticHasher
from clickcast.runtime import session_setting

NARROW_LAYOUT = Layout(CLICK_LOG.numbers[:1], CLICK_LOG.categories[:3])


def impressions(n_rows: int) -> pa.Table:
    """Generate skewed rows whose tokens can collide, e.g. "1" for feature id 39 and "" for 139."""
    rng = np.random.default_rng(8)
    columns = {name: rng.zipf(1.4, n_rows) % 1000 for name in CLICK_LOG.features}
    for name in CLICK_LOG.categories:
        columns[name] = pa.array(
            columns[name].astype(str), mask=rng.random(n_rows) < 0.2
        )
    return pa.table({"label": rng.integers(2, size=n_rows), **columns})


def token_counts(table: pa.Table, hasher: QuadraticHasher) -> tuple[np.ndarray, ...]:
    """Return the row index, bucket and count of each hashed entry in the explicit vectors."""
    buckets, is_new = hasher.row_buckets(table.to_struct_array().combine_chunks())
    flat_indices = np.nonzero(is_new)[0] * hasher.n_buckets + buckets[is_new]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return *np.divmod(flat_indices, hasher.n_buckets), counts


@pytest.mark.parametrize("n_buckets", [3, 2048])
def test_moments_are_exact_without_large_token_sorts(n_buckets, monkeypatch):
    table = impressions(600)
    hasher = QuadraticHasher(n_buckets=n_buckets)
    _, buckets, counts = token_counts(table, hasher)
    tokens = TokenTables.of(table.to_struct_array().combine_chunks(), hasher)
    moments = np.zeros((2, n_buckets))
    sort_sizes = []
    sort = np.sort
    monkeypatch.setattr(
        np, "sort", lambda a, **kwargs: sort_sizes.append(a.size) or sort(a, **kwargs)
    )
    tokens.add_moments(moments)
    expected = [np.bincount(buckets, counts**power, n_buckets) for power in (1, 2)]
    np.testing.assert_array_equal(moments, expected)
    assert tokens.repeats.size and max(sort_sizes) <= tokens.repeats.shape[1]


def test_predictions_match_reference_without_materializing_vectors(spark, monkeypatch):
    table = impressions(700)
    hasher = QuadraticHasher()
    n_terms = CLICK_LOG.n_numeric_terms
    row_indices, buckets, counts = token_counts(table, hasher)
    weights = np.sin(np.arange(hasher.size)) / np.where(
        np.arange(hasher.size) < n_terms, 1e7, 20
    )
    margins = np.bincount(row_indices, counts * weights[n_terms + buckets])
    margins += (
        hasher.numeric_terms(table.to_struct_array().combine_chunks())
        @ weights[:n_terms]
    )
    monkeypatch.delattr(QuadraticHasher, "vector")
    monkeypatch.setattr(linear_products, "SCORED_TOGETHER", 250)
    scored_df = logistic.HashedModel(hasher, weights).predict(
        spark.createDataFrame(table).coalesce(1)
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        predictions = scored_df.toArrow()["predicted"]
    np.testing.assert_allclose(predictions, 1 / (1 + np.exp(-margins)), rtol=1e-12)
