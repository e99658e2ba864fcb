"""Tests for running CLI jobs on plain-text logs with a non-default column count."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from clickcast.cli import main


@pytest.fixture
def run(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.randrange(9), rng.choice("ab"), rng.choice("xyz")) for _ in range(200)]
    train_text = "".join(
        f"{int(site == 'a')}\t{n}\t{site}\t{ad}\n" for n, site, ad in rows
    )
    (tmp_path / "train").write_text(train_text + "not a log line\n")
    (tmp_path / "test").write_text("3\ta\tx\nbroken\n\tb\tnew\n")

    def run_job(job: str, paths: str, options: str = "") -> None:
        absolute_paths = [str(tmp_path / path) for path in paths.split()]
        main([job, *absolute_paths, "--layout", "1", "2", *options.split()])

    return run_job


def assert_site_a_scores_higher(files) -> None:
    lines = [
        line
        for file in files
        for line in file.read_text().splitlines()
        if line[0] != "I"
    ]
    predictions = {int(line.split(",")[0]): float(line.split(",")[1]) for line in lines}
    assert sorted(predictions) == [60_000_000, 60_000_002]
    assert predictions[60_000_000] > 0.5 > predictions[60_000_002]


def test_fits_linear_models_and_scores_with_saved_models(run, tmp_path):
    run(
        "hashed-logreg",
        "train test fit",
        "--n-buckets 512 --penalties 0.01 1 --scale-by-train",
    )
    assert_site_a_scores_higher(tmp_path.glob("fit/predictions/part-*"))
    run("score-linear", "train test fit/models scored", "--n-buckets 512")
    assert_site_a_scores_higher(tmp_path.glob("scored/predictions/part-*"))


def test_boosting_accepts_custom_stages_and_hyperparameters(run, tmp_path):
    run(
        "hashed-boosting",
        "train test boosted",
        "--stages 2 --max-depth 2 --eta 0.5 --n-slots 256",
    )
    main(["resume-boosting", str(tmp_path / "boosted")])
    assert_site_a_scores_higher(tmp_path.glob("boosted/round-2-*/predictions_2.csv"))


def test_reuses_encoded_features_for_tuning_and_boosting(run, tmp_path):
    run("encode", "train test encoded", "--n-slots 256")
    features_path = str(tmp_path / "encoded/features")
    slot_args = ["--n-slots", "256"]
    grid = (
        "--max-depths 2 --gammas 1 --min-child-weights 1 --round-counts 2 --n-folds 2"
    )
    main(
        [
            "tune-encoded",
            features_path,
            str(tmp_path / "tuned"),
            *slot_args,
            *grid.split(),
        ]
    )
    (result,) = pq.read_table(tmp_path / "tuned/results").to_pylist()
    assert result["best_round"] == 2 and result["logloss"] < 0.4

    boost_args = [
        "boost-encoded",
        features_path,
        str(tmp_path / "boosted"),
        "--stages",
        "2",
        "--eta",
        "0.5",
    ]
    with pytest.raises(ValueError, match="256 slots, not 65536"):
        main(boost_args)
    main([*boost_args, *slot_args])
    assert_site_a_scores_higher(tmp_path.glob("boosted/round-2-*/predictions_2.csv"))
    assert not list(tmp_path.glob("boosted/*/features"))


def test_ingest_and_tune(run, tmp_path):
    run("follow", "train typed")
    grid = "--max-depths 2 --gammas 1 --min-child-weights 1 --round-counts 2 600 --n-folds 2"
    run("tune-boosting", "typed/rows tuned", f"{grid} --id-column line_pos")
    results = pq.read_table(tmp_path / "tuned/results").sort_by("config_no")
    assert results["status"].to_pylist() == ["done", "rejected"]


def test_runs_warehouse_query_by_name(spark, odd_folder, tmp_path):
    main(["query", odd_folder, str(tmp_path / "rates"), "--name", "unseen_level_rates"])
    assert pq.read_table(tmp_path / "rates").num_rows == 26
