from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickcast.layout import Layout
from clickcast.operators.parsing import LineFormat, parse_inferred
from clickcast.plans.maintenance import update_file_moments, merge_into_dictionary
from clickcast.queries.scaling import RUNNING_MOMENTS_SQL
from clickcast.runtime import create_local_df
from clickcast.sources.batch_table import BatchTable
from clickcast.sources.files import FileSystemClient
from clickcast.sources.versions import VersionStore
from tests.comparison import assert_same_table, run_sql


def create_lines_df(spark, lines):
    return create_local_df(spark, enumerate(lines), "line_pos bigint, line_text string")


def test_categorical_values_are_parsed_verbatim(spark):
    df = create_lines_df(spark, ['1\t007\t"q\ta,b\t00001234\t1e5\t', "1\t7\ttoo\tfew"])
    line_format = LineFormat(True, Layout.numbered(1, 5))
    assert line_format.parse(df).collect() == [
        (0, 1, 7.0, '"q', "a,b", "00001234", "1e5", None)
    ]
    assert line_format.malformed(df).first()[-3:] == (4, "field_count", None)


def test_schema_inference_picks_narrowest_types(spark):
    df = parse_inferred(
        create_lines_df(spark, ["1\t2\tx\t", "-07\t2.5\t3\t", "short"]), 4
    )
    expected = [("X1", "bigint"), ("X2", "double"), ("X3", "string"), ("X4", "string")]
    assert df.dtypes[1:] == expected
    assert df.collect() == [(0, 1, 2.0, "x", None), (1, -7, 2.5, "3", None)]


@pytest.fixture(params=["streamed", "linked"])
def either_file_system(request, spark):
    """Run the test on file systems with and without native concat support.

    Hadoop's RawLocalFileSystem supports concat, like HDFS; the default local file system does not.
    """
    hadoop_conf = spark._jsc.hadoopConfiguration()
    settings = {}
    if request.param == "linked":
        settings["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
        settings["fs.file.impl.disable.cache"] = "true"
    for key, value in settings.items():
        hadoop_conf.set(key, value)
    yield
    for key in settings:
        hadoop_conf.unset(key)


def test_discard_only_deletes_directories_created_by_same_client(spark, tmp_path):
    fs = FileSystemClient(spark)
    scratch_dir = fs.make_folder(f"{tmp_path}/scratch")
    fs.discard(str(tmp_path))
    FileSystemClient(spark).discard(scratch_dir)
    assert Path(scratch_dir).exists()
    fs.discard(scratch_dir)
    assert not Path(scratch_dir).exists()


def test_failed_write_does_not_commit_new_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path), "round")
    for version_number in (9, 10):
        with store.writing(version_number):
            pass
    with pytest.raises(ConnectionError), store.writing(11):
        raise ConnectionError
    assert [version.number for version in store.newest_first()] == [10, 9]


def test_upserts_are_idempotent_across_snapshots_and_restarts(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key int, n bigint"
    for batch_ids in ([0, 1], [1, 2, 3, 3, 4, 5, 6, 0]):
        table = BatchTable(
            spark, str(tmp_path), schema, sum_by_key, batches_per_snapshot=2
        )
        for batch_id in batch_ids:
            table.write(
                batch_id,
                create_local_df(spark, [(batch_id % 2, 1), (9, batch_id)], schema),
            )
    assert dict(table.read().collect()) == {0: 4, 1: 3, 9: 21}
    retained = sorted(path.name.rsplit("-", 1)[0] for path in tmp_path.iterdir())
    assert retained == [
        "batch-0",
        "batch-1",
        "batch-5",
        "batch-6",
        "snapshot-4",
        "snapshot-6",
    ]


def test_dictionary_merge_is_idempotent(odd, tmp_path):
    def merge(table):
        return set(
            merge_into_dictionary(odd.read(table), str(tmp_path)).entries.collect()
        )

    initial_entries = merge("impressions")
    merged_entries = merge("new_impressions")
    paths_before = sorted(tmp_path.rglob("*"))
    assert (
        initial_entries
        < merged_entries
        == merge("new_impressions")
        == merge("impressions")
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_file_moments_count_late_and_duplicate_files_once(odd, tmp_path):
    batches = (
        ["day_2.txt"],
        ["day_4.txt", "day_2.txt"],
        ["day_1.txt", "day_3.txt"],
        ["day_4.txt"],
    )
    for file_names in batches:
        batch_df = odd.read("train_lines").filter(col("file_name").isin(file_names))
        moments = update_file_moments(batch_df, str(tmp_path))
    assert_same_table(
        moments.drop("sd_sample").toArrow(), run_sql(RUNNING_MOMENTS_SQL, odd.folder)
    )
