"""Test that streaming matches batch regardless of arrival order, batch size, restarts or replays."""

from __future__ import annotations

import math
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from clickcast.models.trees.ensemble import Ensemble
from clickcast.operators.vocabulary import fit_levels
from clickcast.queries import streams
from clickcast.runtime import session_setting
from clickcast.sources.tables import Tables
from clickcast.streaming import ingest, monitors, scoring
from tests import brute_force
from tests.brute_force import get_labels, mean_log_loss, parse_lines, read_rows, sigmoid
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import START_TIME, to_arrow


def ingest_lines(stream, tables, output):
    return ingest.ingest_lines(stream, output)


def tree_scores(stream, tables, output):
    ensemble = Ensemble.from_table(tables.read("tree_nodes"))
    levels = fit_levels(tables.read("impressions"))
    return scoring.score_lines_with_trees(stream, ensemble, levels, output)


def hourly_moments(stream, tables, output):
    return monitors.start_hourly_moments(stream, output)


def unseen_levels(stream, tables, output):
    return monitors.unseen_levels(
        stream, fit_levels(tables.read("impressions")), output
    )


def hourly_logloss(stream, tables, output):
    return monitors.start_hourly_logloss(stream, tables.read("impressions"), output)


def latest_predictions(stream, tables, output):
    return scoring.upsert_latest_predictions(stream, output)


def delete_last_commit(output: Path) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    for commits_dir in output.glob("*-progress/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("start", "table", "sql"),
    [
        pytest.param(start, table, sql, id=start.__name__)
        for start, table, sql in [
            (ingest_lines, "train_lines", streams.FILE_COUNTS_SQL),
            (tree_scores, "test_lines", streams.MASKED_TREE_SCORES_SQL),
            (hourly_moments, "new_impressions", streams.HOURLY_MOMENTS_SQL),
            (unseen_levels, "new_impressions", streams.UNSEEN_LEVELS_SQL),
            (hourly_logloss, "prediction_log", streams.HOURLY_LOSSES_SQL),
            (latest_predictions, "prediction_log", streams.LATEST_PREDICTIONS_SQL),
        ]
    ],
)
def test_exactly_once_across_restarts_and_replays(
    spark, odd, tmp_path, start, table, sql
):
    rows = read_rows(odd.folder, table)
    random.Random(1).shuffle(rows)
    input_dir = tmp_path / f"{table}.parquet"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        for parts in ([0], [1, 2]):
            for part in parts:
                pq.write_table(
                    to_arrow(table, rows[part::3]), input_dir / f"{part}.parquet"
                )
            delete_last_commit(output_dir)
            stream = Tables(spark, tmp_path).stream(table, files_per_batch=1)
            result_df = start(stream, odd, str(output_dir)).result()
    expected = run_sql(sql, odd.folder)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def test_predictions_are_deduplicated_before_shuffle(spark, odd, tmp_path):
    row_id = read_rows(odd.folder, "impressions")[0]["row_id"]
    row = {"row_id": row_id, "model_name": "m", "scored_at": START_TIME}
    duplicates = [row | {"probability": zero} for zero in (0.0, -0.0)] * 2000
    pq.write_table(
        to_arrow("prediction_log", duplicates), tmp_path / "prediction_log.parquet"
    )
    stream = Tables(spark, tmp_path).stream("prediction_log")
    job = hourly_logloss(stream, odd, str(tmp_path / "output"))
    assert [row.n_rows for row in job.result().collect()] == [1]
    (state_operator,) = job.queries[0].recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 0


def expected_steps(folder: str) -> list[tuple]:
    lines, weights, steps = parse_lines(folder, "train_lines", as_text=True), {}, []
    for t, file_name in enumerate(
        sorted({line["file_name"] for line in lines}), start=1
    ):
        rows = [line for line in lines if line["file_name"] == file_name]
        vectors = [brute_force.onehot_vector(row) for row in rows]
        features = sorted(set(weights).union(*vectors))
        matrix = brute_force.to_matrix(vectors, features)
        labels = get_labels(rows)
        w_prev = np.array([weights.get(key, 0.0) for key in features])
        p, lr = sigmoid(matrix @ w_prev), 1 / math.sqrt(t)
        w = w_prev * (1 - 1e-6 * lr) - lr * matrix.T @ (p - labels) / len(rows)
        weights = dict(zip(features, w))
        stats = len(features) - 1, np.linalg.norm(w[1:])
        steps.append(
            pytest.approx(
                (file_name, len(rows), mean_log_loss(p, labels), w[0], *stats)
            )
        )
    return steps


def test_online_model_updates_once_per_file_with_valid_lines(
    spark, odd_folder, either_size
):
    steps = streams.stream_logreg_updates(spark, odd_folder).collect()
    assert [tuple(step) for step in steps] == expected_steps(odd_folder)
