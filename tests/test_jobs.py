from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from hashlib import md5
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from clickcast.plans.ingest import read_with_inferred_schema
from clickcast.queries import ingest
from tests.brute_force import get_labels, mean_log_loss, parse_lines, read_rows


@pytest.fixture
def logs(odd):
    return odd.path("train_lines"), odd.path("test_lines")


def collect_by_split(result_df, folder, as_text=False) -> dict[str, list[dict]]:
    """Join job output to the parsed lines, assert a 1:1 match and group by split in id order."""
    lines = parse_lines(folder, "train_lines", as_text) + parse_lines(
        folder, "test_lines", as_text
    )
    rows = result_df.collect()
    rows_by_key = {(row.source, row.id): row.asDict() for row in rows}
    assert len(rows) == len(lines)
    splits = {"train": [], "valid": [], "test": []}
    for line in lines:
        row = rows_by_key[line["source"], line["id"]]
        assert row["label"] == line["label"]
        assert (row["split"] == "test") == (line["source"] == "test_lines")
        splits[row["split"]].append(line | row)
    return splits


def parse_submission(lines: list[str]) -> list[tuple[int, float]]:
    return [(int(line.split(",")[0]), float(line.split(",")[1])) for line in lines]


def get_predictions(
    rows: list[dict], prediction_col: str = "predicted"
) -> list[tuple[int, float]]:
    return [(row["id"], row[prediction_col]) for row in rows]


def compute_loss(rows: list[dict], prediction_col: str = "predicted") -> float:
    return mean_log_loss([row[prediction_col] for row in rows], get_labels(rows))


def compute_baseline_loss(rows: list[dict]) -> float:
    return mean_log_loss(get_labels(rows).mean(), get_labels(rows))


def assert_stratified(splits: dict, train_fraction: float) -> None:
    label_counts = Counter(row["label"] for row in splits["train"] + splits["valid"])
    expected = {label: round(train_fraction * n) for label, n in label_counts.items()}
    assert Counter(row["label"] for row in splits["train"]) == expected


def snapshot(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_schema_inference_keeps_rows_with_most_common_field_count(spark, odd, tmp_path):
    lines = read_rows(odd.folder, "train_lines")
    valid_positions = {
        line["line_pos"] for line in lines if line["line_text"].count("\t") == 39
    }
    assert {
        row.line_pos for row in ingest.scan_inferred(spark, odd.folder).collect()
    } == valid_positions
    assert (
        len(
            read_with_inferred_schema(
                spark, odd.path("train_lines"), str(tmp_path)
            ).columns
        )
        == 41
    )
    assert pq.read_table(tmp_path / "quarantine").num_rows == len(lines) - len(
        valid_positions
    )
