"""Run a job from the command line: `python -m clickcast <job> ...`, or through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from clickcast.layout import CLICK_LOG, Layout
from clickcast.models.trees.growth import BoostParams
from clickcast.plans import ingest, linear_jobs, scorers, table_jobs, tree_jobs
from clickcast.plans.boosting_run import Schedule
from clickcast.queries import catalog
from clickcast.runtime import build_session
from clickcast.sources.lines import stream_lines
from clickcast.streaming.ingest import ingest_lines
from clickcast.streaming.learning import learn_from_files
from clickcast.streaming.runner import StreamJob

PATHS = {
    "train_path": "labelled log: text files, or a table of lines whose path ends in .parquet",
    "test_path": "unlabelled log, in either form",
    "rows_path": "Parquet table of typed, labelled rows",
    "features_path": "the folder of features that the encode job wrote",
    "models_path": "folder with linear_models.parquet and linear_weights.parquet",
    "valid_path": "labelled log to validate on, in either form",
    "log_path": "log to score, in either form",
    "run_path": "the output folder of a training job",
    "trees_path": "Parquet table of tree nodes",
    "warehouse_path": "folder with one <table>.parquet per table",
    "output": "folder to write to",
}


def _make_streaming_job(start_stream: Callable[..., StreamJob]) -> Callable:
    """Create a CLI job that runs a streaming query over the files arriving in a directory."""

    def run_stream(
        spark: SparkSession, train_path: str, output: str, **options
    ) -> None:
        start_stream(stream_lines(spark, train_path), output, **options).result()

    run_stream.__doc__ = start_stream.__doc__
    return run_stream


def _run_query(
    spark: SparkSession, name: str, warehouse_path: str, output: str
) -> None:
    """Run a predefined report or model query on a warehouse and write the result as Parquet."""
    catalog()[name](spark, warehouse_path).write.parquet(output)


def _boost_with_early_stopping(
    spark: SparkSession,
    rows_path: str,
    output: str,
    id_column: str = "row_id",
    **options,
) -> None:
    """Train boosted trees on a typed table, with early stopping on a labelled validation log."""
    train_df = spark.read.parquet(rows_path).withColumnRenamed(id_column, "row_id")
    table_jobs.watched_boosting_job(train_df, output=output, **options).write.parquet(
        f"{output}/nodes"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickcast", description="Click-through-rate jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Callable, *paths: str) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        sub = subparsers.add_parser(
            name,
            help=summary.replace("%", "%%"),
            description=summary,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(job=job)
        for path in (*paths, "output"):
            sub.add_argument(path, help=PATHS[path])
        if set(paths) & {"train_path", "test_path", "rows_path"}:
            counts = f"{len(CLICK_LOG.numbers)} {len(CLICK_LOG.categories)}"
            names = ("NUMBERS", "CATEGORIES")
            sub.add_argument(
                "--layout", nargs=2, type=int, metavar=names, help=f"default {counts}"
            )
        return sub

    def add_schedule_args(sub: argparse.ArgumentParser, schedule: Schedule) -> None:
        sub.set_defaults(schedule=schedule)
        sub.add_argument(
            "--stages", nargs="+", type=int, help="rounds to save and export at"
        )
        for name in ("max-bins", "max-train-rows"):
            sub.add_argument(f"--{name}", type=int)
        sub.add_argument(
            "--missing", type=float, help="a stored value that means missing"
        )
        for field in fields(BoostParams):
            default = getattr(schedule.params, field.name)
            flag = f"--{field.name.replace('_', '-')}"
            sub.add_argument(flag, type=type(default), help=f"default {default}")

    def add_grid_search_args(sub: argparse.ArgumentParser) -> None:
        for name, arg_type in [
            ("max-depths", int),
            ("gammas", float),
            ("min-child-weights", float),
        ]:
            sub.add_argument(f"--{name}", nargs="+", type=arg_type, required=True)
        sub.add_argument("--round-counts", nargs="+", type=int, required=True)
        for name in ("subsamples", "colsamples"):
            sub.add_argument(f"--{name}", nargs="+", type=float)
        for name in ("n-folds", "max-bins"):
            sub.add_argument(f"--{name}", type=int)
        for name in ("max-step", "positive-weight", "missing"):
            sub.add_argument(f"--{name}", type=float)

    log_paths = ("train_path", "test_path")
    add_command("ingest", ingest.ingest_job, "train_path")
    add_command("validate", ingest.quarantine_job, *log_paths)

    sub = add_command("hashed-logreg", linear_jobs.hashed_logreg_job, *log_paths)
    sub.add_argument("--penalties", nargs="+", type=float)
    sub.add_argument("--tolerances", nargs="+", type=float)
    sub.add_argument("--n-buckets", type=int)
    sub.add_argument("--scale-by-train", action="store_true")
    add_command("onehot-logreg", linear_jobs.onehot_logreg_job, *log_paths)
    sub = add_command(
        "score-linear", linear_jobs.linear_scoring_job, *log_paths, "models_path"
    )
    sub.add_argument("--n-buckets", type=int)

    sub = add_command("backtest", linear_jobs.daily_backtest_job, "train_path")
    sub.add_argument("--penalty", type=float)
    sub.add_argument("--n-buckets", type=int)
    sub = add_command("score-run", scorers.score_run_job, "run_path", "log_path")
    sub.add_argument(
        "--labelled", action="store_true", help="the lines begin with a label"
    )

    add_command("encode", tree_jobs.encode_and_save_job, *log_paths).add_argument(
        "--n-slots", type=int
    )
    sub = add_command("hashed-boosting", tree_jobs.hashed_boosting_job, *log_paths)
    sub.add_argument("--n-slots", type=int)
    add_schedule_args(sub, Schedule())
    sub = add_command("boost-encoded", tree_jobs.encoded_boosting_job, "features_path")
    sub.add_argument("--n-slots", type=int)
    add_schedule_args(sub, Schedule())
    sub = add_command("dummy-boosting", tree_jobs.dummy_boosting_job, *log_paths)
    add_schedule_args(sub, tree_jobs.DUMMY_SCHEDULE)
    add_command("resume-boosting", tree_jobs.resume_boosting_job)
    sub = add_command(
        "watched-boosting", _boost_with_early_stopping, "rows_path", "valid_path"
    )
    for name, arg_type in [("id-column", str), ("max-rounds", int), ("patience", int)]:
        sub.add_argument(f"--{name}", type=arg_type)
    sub.add_argument("--missing", type=float)
    sub = add_command(
        "score-trees", tree_jobs.tree_submission_job, "test_path", "trees_path"
    )
    sub.add_argument("--rounds", nargs="+", type=int)

    sub = add_command("tune-boosting", tree_jobs.grid_search_job, "rows_path")
    sub.add_argument("--id-column")
    add_grid_search_args(sub)
    sub = add_command(
        "tune-encoded", tree_jobs.encoded_grid_search_job, "features_path"
    )
    sub.add_argument("--n-slots", type=int)
    sub.add_argument("--split", choices=["train", "valid"])
    add_grid_search_args(sub)

    for name, start_stream in [
        ("follow", ingest_lines),
        ("learn-online", learn_from_files),
    ]:
        sub = add_command(name, _make_streaming_job(start_stream), "train_path")
        sub.add_argument(
            "--interval", help='such as "1 minute"; without it, stop when caught up'
        )

    sub = add_command("query", _run_query, "warehouse_path")
    sub.add_argument(
        "--name", required=True, choices=catalog(), metavar="NAME", help="see below"
    )
    descriptions = (f"{name}\n    {query.__doc__}" for name, query in catalog().items())
    sub.epilog = "\n".join(descriptions)
    return parser


def _build_schedule(options: dict) -> Schedule:
    """Pop the boosting options from `options` and apply them to the job's default schedule."""

    def pop_overrides(config_cls: type) -> dict:
        return {
            f.name: options.pop(f.name) for f in fields(config_cls) if f.name in options
        }

    schedule = options.pop("schedule")
    if "stages" in options:
        options["stage_ends"] = options["exports"] = tuple(options.pop("stages"))
    return replace(
        schedule,
        params=replace(schedule.params, **pop_overrides(BoostParams)),
        **pop_overrides(Schedule),
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    if "layout" in options:
        options["layout"] = Layout.numbered(*options["layout"])
    if "schedule" in options:
        options["schedule"] = _build_schedule(options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickcast").setLevel(logging.INFO)
    job(build_session(), **options)
