"""Incremental, idempotent updates to persisted encoder state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.onehot import new_entries
from clickcast.operators.parsing import LABELLED, LineFormat
from clickcast.operators.scaling import (
    finish_moments,
    running_summaries,
    summarize_numbers,
)
from clickcast.operators.vocabulary import Vocabulary
from clickcast.runtime import cached
from clickcast.sources.batch_table import BatchTable

DICTIONARY_SCHEMA = (
    "feature_id int, value string, n_rows bigint, idx bigint, version int"
)
SUMMARY_SCHEMA = (
    "file_name string, feature string, n bigint, mean double, squares double, low double, "
    "high double"
)


def merge_into_dictionary(
    df: DataFrame, path: str, layout: Layout = CLICK_LOG
) -> Vocabulary:
    """Append unseen values from `df` to a stored one-hot dictionary and return the full dictionary.

    Existing entries are never rewritten, so indices are stable. `version` starts at 0 and
    increments with each merge that adds entries.
    """
    table = BatchTable(df.sparkSession, path, DICTIONARY_SCHEMA)
    new_entries_df = new_entries(df, Vocabulary(table.read(), layout.feature_ids))
    if not new_entries_df.isEmpty():
        version = table.next_batch_no
        table.write(version, new_entries_df.withColumn("version", lit(version)))
    return Vocabulary(table.read(), layout.feature_ids)


def update_file_moments(
    lines_df: DataFrame, path: str, line_format: LineFormat = LABELLED
) -> DataFrame:
    """Store a summary of each new file and return the cumulative statistics as of each file.

    Files are ordered by name, and statistics are computed only from the stored summaries.
    """
    table = BatchTable(lines_df.sparkSession, path, SUMMARY_SCHEMA)
    new_df = lines_df.join(
        table.read().select("file_name").distinct(), "file_name", "left_anti"
    )
    # Keep malformed lines as nulls so that files with no valid lines are still recorded.
    parsed_df = line_format.parse_all(new_df, ["file_name"])
    summary_df = summarize_numbers(parsed_df, ["file_name"], line_format.layout).drop(
        "n_missing"
    )
    with cached(summary_df):
        if not summary_df.isEmpty():
            table.write(table.next_batch_no, summary_df)
    return finish_moments(running_summaries(table.read(), "file_name"))
