"""Online logistic regression on one-hot features, with one gradient step per incoming log file."""

from __future__ import annotations

import logging
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from clickcast.layout import CLICK_LOG, Layout
from clickcast.models.descent import DescentParams, OneHotModel
from clickcast.operators.parsing import LineFormat
from clickcast.operators.vocabulary import Vocabulary
from clickcast.runtime import cached, create_local_df
from clickcast.sources.files import FileSystemClient
from clickcast.sources.scratch import ScratchTable
from clickcast.sources.tables import spread
from clickcast.sources.versions import VersionStore
from clickcast.streaming.ingest import LINE_KEYS
from clickcast.streaming.runner import StreamJob, start

log = logging.getLogger(__name__)

ONLINE_PARAMS = DescentParams(step_size=1.0, first_intercept=0.0)
WEIGHTS_SCHEMA = "feature_id int, value string, n_rows bigint, weight double"
STEPS_SCHEMA = (
    "file_name string, n_rows bigint, logloss_before double, intercept double, n_inputs bigint, "
    "weight_norm double"
)


class TrainingStep(NamedTuple):
    """Metrics for one file: log loss before the update and model statistics after it."""

    file_name: str
    n_rows: int
    logloss_before: float
    intercept: float
    n_inputs: int
    weight_norm: float


class OnlineModel:
    """An online model that atomically commits its weights and training history after each file.

    Each commit deletes the earlier versions written by the same run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        params: DescentParams = ONLINE_PARAMS,
        layout: Layout = CLICK_LOG,
    ):
        self._spark = spark
        self._params = params
        self._layout = layout
        self._versions = VersionStore(spark, folder, "step")

    def _history(self) -> dict:
        """Load the completed `steps` and the `batches` mapping of file name to batch number."""
        latest_version = self._versions.latest()
        if latest_version is None:
            return {"steps": [], "batches": {}}
        return FileSystemClient(self._spark).read_json(
            f"{latest_version.folder}/steps.json"
        )

    def steps(self) -> list[TrainingStep]:
        return [TrainingStep(**record) for record in self._history()["steps"]]

    def model(self) -> OneHotModel:
        latest_version = self._versions.latest()
        if latest_version is None:
            weights_df = create_local_df(self._spark, [], WEIGHTS_SCHEMA)
            intercept = self._params.first_intercept
        else:
            weights_df = self._spark.read.schema(WEIGHTS_SCHEMA).parquet(
                f"{latest_version.folder}/weights"
            )
            intercept = self.steps()[-1].intercept
        return OneHotModel(Vocabulary(weights_df, self._layout.feature_ids), intercept)

    def learn(self, lines: DataFrame, batch_no: int) -> None:
        """Train on each file in a micro-batch in name order, skipping processed files on replay.

        Files must be complete. Valid lines from a file processed in another batch raise ValueError.
        """
        line_format = LineFormat(True, self._layout)
        parsed_df = line_format.parse(
            spread(lines, "line_pos"), LINE_KEYS, number_type="string"
        )
        with closing(ScratchTable(self._spark, "arrivals")) as staging_table:
            # Sort by file name so predicate pushdown can skip other files' rows at each step.
            valid_df = staging_table.replace(
                parsed_df.sortWithinPartitions("file_name")
            )
            file_names = {
                row.file_name
                for row in valid_df.select("file_name").distinct().collect()
            }
            batch_by_file = self._history()["batches"]
            if late_files := sorted(
                name
                for name in file_names
                if batch_by_file.get(name, batch_no) != batch_no
            ):
                raise ValueError(
                    f"more lines of {late_files} arrived after the model learned from them"
                )
            for name in sorted(file_names - batch_by_file.keys()):
                self._step(name, valid_df.filter(col("file_name") == name), batch_no)

    def _step(self, file_name: str, file_df: DataFrame, batch_no: int) -> None:
        steps, model = self.steps(), self.model()
        batch_by_file = self._history()["batches"] | {file_name: batch_no}
        step_no = len(steps) + 1
        with (
            cached(model.with_margin(file_df, ["line_pos"])) as scored_df,
            self._versions.writing(step_no) as folder,
        ):
            model, n_rows, loss = model.stepped(
                scored_df, *self._params.rate_and_decay(step_no)
            )
            model.weights.entries.write.parquet(f"{folder}/weights")
            weights_df = self._spark.read.schema(WEIGHTS_SCHEMA).parquet(
                f"{folder}/weights"
            )
            weight_stats = weights_df.agg(
                count("*"), sqrt(F.sum(col("weight") ** 2))
            ).first()
            steps.append(
                TrainingStep(file_name, n_rows, loss, model.intercept, *weight_stats)
            )
            history = {
                "steps": [step._asdict() for step in steps],
                "batches": batch_by_file,
            }
            FileSystemClient(self._spark).write_json(f"{folder}/steps.json", history)
        self._versions.discard_before(step_no)
        log.info("%s", steps[-1])


def learn_from_files(
    lines: DataFrame,
    output: str,
    params: DescentParams = ONLINE_PARAMS,
    layout: Layout = CLICK_LOG,
    interval: str | None = None,
) -> StreamJob:
    """Train the `OnlineModel` at `<output>/model` on a stream of labelled files.

    The returned job's `read()` gives one row per file. All lines of a file must arrive in the same
    micro-batch, as they do with a text file source. Late-arriving lines fail the stream.
    """
    spark = lines.sparkSession
    model_path = f"{output}/model"
    model = OnlineModel(spark, model_path, params, layout)
    writer = lines.writeStream.foreachBatch(model.learn)
    query = start(writer, model_path, interval)
    return StreamJob(
        [query], lambda: create_local_df(spark, model.steps(), STEPS_SCHEMA)
    )
