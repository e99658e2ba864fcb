from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from clickcast.operators import sampling
from clickcast.queries import sampling as queries
from clickcast.queries import scaling
from tests.brute_force import read_rows


def labelled(spark, n_non_clicks, n_clicks):
    ids = spark.range(n_non_clicks + n_clicks, numPartitions=5)
    label = (col("id") < n_clicks).cast("int")
    return ids.select((col("id") * 7 - 99).alias("row_id"), label.alias("label"))


def to_sorted_pandas(df):
    return df.toArrow().sort_by("row_id").to_pandas()


def test_random_split_holds_out_three_percent_of_each_subset(spark, medium_folder):
    pdf = to_sorted_pandas(queries.random_split(spark, medium_folder))
    half = len(pdf) // 2
    for subset in (
        pdf,
        pdf[pdf.label == 1],
        pdf[pdf.label == 0],
        pdf[:half],
        pdf[half:],
    ):
        n_valid = (subset.split == "valid").sum()
        assert (
            abs(n_valid - 0.03 * len(subset)) <= 5 * math.sqrt(0.0291 * len(subset)) + 1
        )


def test_random_split_accepts_custom_weights(spark):
    df = sampling.random_split(
        labelled(spark, 6000, 0), "row_id", {"a": 1, "b": 0, "c": 2}
    )
    counts = dict(df.groupBy("split").count().collect())
    assert counts == pytest.approx({"a": 2000, "c": 4000}, abs=180)


@pytest.mark.parametrize(
    ("sizes", "share", "expected"),
    [
        ((100, 50), 0.97, (97, 48)),
        ((150, 1), 0.97, (146, 1)),
        ((30_000, 0), 0.8, (24_000, 0)),
        ((3, 1), 0.0, (0, 0)),
        ((0, 0), 0.5, (0, 0)),
    ],
)
def test_stratified_split_sizes_are_exact_and_round_half_to_even(
    spark, sizes, share, expected
):
    rows = sampling.stratified_split(labelled(spark, *sizes), "row_id", share).collect()
    train_counts = Counter(row.label for row in rows if row.split == "train")
    assert len(rows) == sum(sizes) and (train_counts[0], train_counts[1]) == expected


def test_stratified_split_ignores_id_order(spark, medium_folder):
    pdf = to_sorted_pandas(queries.stratified_split(spark, medium_folder))
    held_out = (pdf.split == "valid").to_numpy()
    assert (
        abs(held_out[: len(pdf) // 2].sum() - held_out.sum() / 2)
        <= 2.5 * held_out.sum() ** 0.5
    )


def test_stratified_split_rejects_duplicate_ids(spark):
    df = labelled(spark, 10, 0).withColumn("row_id", lit(1))
    with pytest.raises(ValueError, match="unique"):
        sampling.stratified_split(df, "row_id", 0.5)


def test_shuffle_is_permutation_uncorrelated_with_ids_and_labels(
    spark, medium_folder, either_size
):
    pdf = to_sorted_pandas(queries.shuffle_rows(spark, medium_folder))
    assert sorted(pdf.shuffle_pos) == list(range(len(pdf)))
    for values in (np.arange(len(pdf)), pdf.label):
        assert abs(np.corrcoef(pdf.shuffle_pos, values)[0, 1]) <= 5 / math.sqrt(
            len(pdf)
        )


def test_samples_are_the_first_rows_of_the_shuffle(spark, small_folder):
    shuffled = to_sorted_pandas(queries.shuffle_rows(spark, small_folder))
    samples = to_sorted_pandas(queries.sample_training_rows(spark, small_folder))
    for size in (500, 1_000_000):
        expected = shuffled.row_id[shuffled.shuffle_pos < size].tolist()
        assert samples.row_id[samples.sample_size == size].tolist() == expected
    assert queries.head_rows(spark, small_folder).count() == len(shuffled)


@pytest.mark.parametrize(("n_rows", "size"), [(0, 5), (9, 0), (9, 1), (5000, 4999)])
def test_sample_size_edge_cases(spark, n_rows, size):
    sample_df = sampling.sample_rows(labelled(spark, n_rows, 0), "row_id", size)
    assert sample_df.count() == min(n_rows, size)


def test_fold_sizes_differ_by_at_most_one(spark):
    folds_df = sampling.assign_folds(labelled(spark, 1003, 0), "row_id", 5)
    sizes = dict(folds_df.groupBy("fold").count().collect())
    assert sorted(sizes) == list(range(5)) and sorted(sizes.values()) == [
        200,
        200,
        201,
        201,
        201,
    ]


@pytest.mark.parametrize(
    "draw", [sampling.random_split, sampling.stratified_split, sampling.shuffle_rows]
)
def test_sampling_depends_on_seed_not_row_order(spark, draw):
    df = labelled(spark, 700, 300)
    reordered_df = df.repartition(3).sortWithinPartitions(desc("row_id"))
    baseline = sorted(draw(df, "row_id").collect())
    assert sorted(draw(reordered_df, "row_id").collect()) == baseline
    assert sorted(draw(df, "row_id", seed=5).collect()) != baseline


def test_moments_are_computed_per_split(spark, odd_folder):
    def get_non_null_values(split_query, split):
        splits = {
            row.row_id: row.split for row in split_query(spark, odd_folder).collect()
        }
        rows = read_rows(odd_folder, "impressions")
        return [
            r["i1"]
            for r in rows
            if splits[r["row_id"]] == split and r["i1"] is not None
        ]

    for row in (
        scaling.moments_population(spark, odd_folder).where("feature = 'i1'").collect()
    ):
        values = get_non_null_values(queries.random_split, row.split)
        assert row[2:] == pytest.approx((len(values), np.mean(values), np.std(values)))
    values = get_non_null_values(queries.stratified_split, "train")
    row = scaling.moments_sample(spark, odd_folder).where("feature = 'i1'").first()
    assert row[1:] == pytest.approx(
        (len(values), np.mean(values), np.std(values, ddof=1))
    )
