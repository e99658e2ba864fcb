from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.sketches import approx_frequent_values, approx_split_points
from clickcast.queries import sketches
from clickcast.runtime import create_local_df
from tests.brute_force import onehot_vector, read_rows, get_categorical_features


@pytest.fixture(params=["odd_folder", "medium_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates: dict, counts: dict) -> None:
    assert estimates.keys() == counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in counts.items()
    )


def test_dictionary_size(spark, folder):
    pairs = set().union(*map(onehot_vector, read_rows(folder, "impressions"))) - {
        (-1, "")
    }
    counts = Counter(CLICK_LOG.features[feature_id] for feature_id, _ in pairs)
    estimates = dict(sketches.approx_dictionary_size(spark, folder).collect())
    assert_close(estimates, {**counts, "all": len(pairs)})


def test_cross_cardinalities_and_frequent_values(spark, folder):
    rows = read_rows(folder, "impressions")
    counts = Counter(pair for row in rows for pair in get_categorical_features(row))

    crosses = sketches.approx_cross_cardinality(spark, folder).collect()
    assert {row.feature_id: row[1:3] for row in crosses} == CLICK_LOG.crosses
    cardinalities = Counter(feature_id for feature_id, _ in counts if feature_id >= 39)
    assert_close({row.feature_id: row.approx_values for row in crosses}, cardinalities)

    frequent_rows = sketches.approx_frequent_crosses(spark, folder).collect()
    estimates = {row[:2]: row[2] for row in frequent_rows}
    assert {
        pair for pair, count in counts.items() if count >= 0.01 * len(rows)
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert counts[pair] >= 0.005 * len(rows)
        assert 0 <= counts[pair] - estimate <= 0.004 * len(rows)


def test_detects_frequent_cross_of_rare_values(spark):
    text = "x" * 199
    df = create_local_df(
        spark, [(text[:k], text[k:]) for k in range(200)], "a string, b string"
    )
    frequent_rows = approx_frequent_values(
        df, 0.5, 0.1, Layout((), ("a", "b"))
    ).collect()
    assert frequent_rows == [(3, text, 200)]


def test_split_points(spark, folder):
    rows = read_rows(folder, "impressions")
    all_cuts = sorted(sketches.approx_split_points(spark, folder).collect())
    for feature in CLICK_LOG.numbers:
        values = np.array([row[feature] for row in rows if row[feature] is not None])
        cuts = [cut for cut in all_cuts if cut.feature == feature]
        assert [cut.cut_no for cut in cuts] == (
            list(range(1, 32)) if len(values) else []
        )
        assert [cut.cut_value for cut in cuts] == sorted(cut.cut_value for cut in cuts)
        for _, cut_no, n_non_null, cut in cuts:
            assert n_non_null == len(values) and cut in values
            assert (
                (values < cut).mean() - 0.005
                <= cut_no / 32
                <= (values <= cut).mean() + 0.005
            )


def test_split_points_preserve_bigint_precision(spark):
    df = create_local_df(spark, [(2**60 + 1,)], "x bigint")
    assert approx_split_points(df, 2, Layout(("x",), ())).first().cut_value == 2**60 + 1
