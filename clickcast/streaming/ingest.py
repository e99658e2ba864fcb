"""Streaming ingestion of labelled log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from clickcast.functions.terms import count_true
from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.parsing import LineFormat
from clickcast.operators.reshaping import union_all
from clickcast.streaming.runner import StreamJob, append_to_files

LINE_KEYS = ["file_name", "line_pos"]


def ingest_lines(
    lines: DataFrame,
    output: str,
    layout: Layout = CLICK_LOG,
    interval: str | None = None,
) -> StreamJob:
    """Append valid lines to `<output>/rows` and malformed lines to `<output>/quarantine`.

    The returned job's `read()` gives counts per file.
    """
    line_format = LineFormat(True, layout)
    valid_job = append_to_files(
        line_format.parse(lines, LINE_KEYS), f"{output}/rows", interval
    )
    quarantine_job = append_to_files(
        line_format.malformed(lines), f"{output}/quarantine", interval
    )

    def count_by_file() -> DataFrame:
        n_missing = count_true(isnull(name) for name in layout.features).alias(
            "n_missing"
        )
        valid_df = valid_job.read().select("file_name", "label", n_missing)
        return (
            union_all([valid_df, quarantine_job.read().select("file_name", "reason")])
            .groupBy("file_name")
            .agg(
                count("label").alias("n_accepted"),
                count("reason").alias("n_quarantined"),
                F.sum("label").alias("n_clicks"),
                F.sum("n_missing").alias("n_missing"),
            )
            .fillna(0)
        )

    return StreamJob([*valid_job.queries, *quarantine_job.queries], count_by_file)
