"""Tests that queries avoid partition skew, unpartitioned windows and unnecessary reads."""

from __future__ import annotations

import re
from contextlib import closing
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickcast.models.sums import sum_vector
from clickcast.operators.joins import salted_join
from clickcast.operators.ordering import number_rows, with_exclusive_prefix_sum
from clickcast.queries import (
    categories,
    evaluation,
    ingest,
    sampling,
    sketches,
)
from clickcast.runtime import materialize_bucketed, session_setting, get_shared_folder
from clickcast.sources.scratch import ScratchTable
from clickcast.sources.tables import spread
from clickcast.streaming.monitors import aggregate_batch_losses


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_distributes_skewed_key_across_partitions(spark, cluster_sized):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).cast("int").alias("key")
    df = spark.range(40_000, numPartitions=16).select(key)
    lookup_df = spark.range(30_000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    joined_df = salted_join(df, lookup_df, ["key"])
    assert sorted(joined_df.collect()) == sorted(df.join(lookup_df, "key").collect())
    assert (
        max_partition_fraction(joined_df)
        < 0.3
        < max_partition_fraction(df.join(lookup_df, "key"))
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, cluster_sized):
    df = spark.range(5000).select((col("id") ** 3).alias("key")).repartition(6)
    numbered_df = number_rows(df, ["key"], "number", start=10)
    assert sorted(numbered_df.collect()) == [(k**3, k + 10) for k in range(5000)]
    assert max_partition_fraction(numbered_df) < 0.25
    assert number_rows(df.limit(0), ["key"], "number").collect() == []


def test_prefix_sum_splits_skewed_group_across_partitions(spark, cluster_sized):
    df = spark.range(4000).select(
        (col("id") < 10).alias("group"), "id", lit(2).alias("n")
    )
    totals_df = with_exclusive_prefix_sum(df, "group", "id", "n", "before")
    expected = {k: 2 * (k if k < 10 else k - 10) for k in range(4000)}
    assert dict(totals_df.select("id", "before").collect()) == expected
    assert max_partition_fraction(totals_df.filter("before >= 0")) < 0.5


def test_vector_sums_are_exact_before_and_after_cache_eviction(spark, either_size):
    def add_batch(sums, batch):
        np.add.at(sums, batch["id"].to_numpy() % 3, batch["amount"].to_numpy())

    df = spark.range(1000, numPartitions=7).withColumn("amount", col("id") + 2**50)
    with closing(ScratchTable(spark, "amounts")) as table:
        for n_updates in range(1, 4):
            df = table.replace(
                df.withColumn("amount", col("amount") * 2), cached_tasks=5
            )
            expected = [
                sum(k + 2**50 for k in range(j, 1000, 3)) << n_updates for j in range(3)
            ]
            assert sum_vector(df, 5, add_batch, (3,), "bigint").tolist() == expected
            spark.catalog.clearCache()
            assert sum_vector(df, 5, add_batch, (3,), "bigint").tolist() == expected


@pytest.mark.parametrize(
    "query",
    [
        ingest.scan_unlabelled,
        sampling.stratified_split,
        categories.onehot_encode,
        evaluation.model_auc,
        evaluation.row_logloss,
    ],
)
def test_plan_has_no_single_partition_shuffle_or_cross_join(
    spark, odd_folder, cluster_sized, query
):
    plan = physical_plan(query(spark, odd_folder))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(("n_row_groups", "is_dealt_out"), [(1, True), (200, False)])
def test_repartitions_scan_only_if_cores_would_idle(
    spark, tmp_path, n_row_groups, is_dealt_out
):
    path = tmp_path / "ids.parquet"
    pq.write_table(pa.table({"id": range(200_000)}), path, 200_000 // n_row_groups)
    with session_setting(spark, "spark.sql.files.openCostInBytes", "1"):
        df = spread(spark.read.parquet(str(path)), "id")
        assert ("Exchange" in physical_plan(df)) == is_dealt_out
        assert max_partition_fraction(df) < 2 / spark.sparkContext.defaultParallelism


def test_evaluation_prunes_impression_columns_to_id_and_label(spark, odd_folder):
    plan = physical_plan(evaluation.calibration_bins(spark, odd_folder))
    assert "ReadSchema: struct<row_id:bigint,label:int>" in plan


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query",
    [
        sketches.approx_dictionary_size,
        sketches.approx_cross_cardinality,
        sketches.approx_split_points,
    ],
)
def test_sketches_merge_by_task_group_then_by_feature(spark, odd_folder, query):
    plan = physical_plan(query(spark, odd_folder))
    feature_shuffle = re.search(
        r"hashpartitioning\((place|feature_id)#\d+, \d+\)", plan
    )
    assert re.search(r"hashpartitioning\([^)]*_tasks", plan[feature_shuffle.end() :])
    assert "SinglePartition" not in plan


def test_batch_join_does_not_shuffle_or_sort_bucketed_labels(odd, cluster_sized):
    labels_df = materialize_bucketed(
        odd.read("impressions").select("row_id", "label"), "row_id"
    )
    plan = physical_plan(aggregate_batch_losses(odd.read("prediction_log"), labels_df))
    labels_plan = plan[plan.index("FileScan") :]
    assert "ExistingRDD" in labels_plan and not re.search("Exchange|Sort", labels_plan)
