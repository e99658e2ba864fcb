"""Tests that storage, shuffle and compute optimizations preserve training and report results."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from clickcast.layout import CLICK_LOG, Layout
from clickcast.models import logistic, sums
from clickcast.operators import hashing, profiling
from clickcast.operators.hashing import QuadraticHasher
from clickcast.operators.scaling import Scaler
from clickcast.runtime import create_local_df
from clickcast.sources.scratch import ScratchTable

NARROW_LAYOUT = Layout(("i1", "i2", "i5"), ("c1", "c2", "c9"))


@pytest.fixture
def scaled(odd):
    df = odd.read("impressions")
    return Scaler.fit(df).transform(df)


def test_distributed_fit_matches_single_task_fit(scaled, monkeypatch):
    hasher = QuadraticHasher(NARROW_LAYOUT)
    single_task_model = logistic.fit_logistic(scaled, hasher, penalty=10.0)
    monkeypatch.setattr(sums, "MIN_ROWS_PER_TASK", 150)
    monkeypatch.setattr(sums, "COLLECTED_BYTES", 0)
    distributed_model = logistic.fit_logistic(
        scaled.repartition(5), hasher, penalty=10.0
    )
    assert single_task_model.weights.any()
    np.testing.assert_allclose(
        distributed_model.weights, single_task_model.weights, atol=1e-10
    )


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of each scratch table version."""
    counts = []
    original_replace = ScratchTable.replace

    def replace_and_count(*args, **kwargs):
        df = original_replace(*args, **kwargs)
        counts.append(df.count())
        return df

    monkeypatch.setattr(ScratchTable, "replace", replace_and_count)
    return counts


def test_vectorized_md5_matches_hashlib():
    rng = np.random.default_rng(7)
    # Synthetic tokens covering every length around the first MD5 block boundary.
    tokens = [
        rng.bytes(length) for length in [*range(130), *rng.integers(24, size=40_000)]
    ]
    for start, end in [(0, None), (0, 1), (9, 17), (56, 130)]:
        high, low = hashing.md5_digests(
            pa.array(tokens, pa.large_binary())[start:end]
        ).tolist()
        expected = [hashlib.md5(token).hexdigest() for token in tokens[start:end]]
        assert [f"{a:016x}{b:016x}" for a, b in zip(high, low)] == expected


def test_collision_counts_are_exact_across_passes_and_shards(spark, monkeypatch):
    # Synthetic category values that produce identical tokens across features and feature crosses.
    records = (
        np.random.default_rng(4).choice(["", "1", "11", "2", "é"], (40, 26)).tolist()
    )
    df = create_local_df(
        spark, records, ", ".join(f"{c} string" for c in CLICK_LOG.categories)
    )
    tokens = set()
    for row in (dict(zip(CLICK_LOG.categories, record)) for record in records):
        tokens |= {f"{row[name]}{k}" for name, k in CLICK_LOG.category_ids.items()}
        tokens |= {f"{row[a]}{row[b]}{k}" for k, (a, b) in CLICK_LOG.crosses.items()}
    expected = []
    for n in (2048, 5003):
        counts = np.bincount(
            [int(hashlib.md5(t.encode()).hexdigest(), 16) % n for t in tokens]
        )
        expected.append(
            (n, len(tokens), (counts > 0).sum(), counts[counts > 1].sum(), counts.max())
        )
    monkeypatch.setattr(profiling, "PASS_TOKENS", 6000)
    monkeypatch.setattr(profiling, "SHARD_TOKENS", 500)
    report_df = profiling.collision_report(df.repartition(3), [2048, 5003])
    assert sorted(report_df.collect()) == expected
