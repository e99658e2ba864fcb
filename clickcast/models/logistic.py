"""L2-regularised logistic regression on hashed vectors, fitted by L-BFGS on summed gradients."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from clickcast.functions.losses import clamped_probability, log_loss
from clickcast.functions.tokens import check_bucket_count
from clickcast.layout import CLICK_LOG, Layout
from clickcast.models.examples import Examples, Solver, hashed_blocks
from clickcast.models.lbfgs import Objective, minimise
from clickcast.models.linear_products import (
    HashedVectors,
    models_per_broadcast,
    with_products,
)
from clickcast.models.sums import training_task_count
from clickcast.operators.hashing import QuadraticHasher
from clickcast.operators.scaling import Scaler
from clickcast.runtime import create_local_df

log = logging.getLogger(__name__)

# The default L2 penalty, convergence tolerance and iteration limit.
PENALTY = 1e-3
TOLERANCE = 1e-4
MAX_ITERATIONS = 100

# Executors idle while a fit updates its weights, so run a few concurrently on the same cached data.
PARALLEL_FITS = 3
# Maximum number of models trained per data pass, provided their weights fit in one broadcast.
FITS_PER_PASS = 4


@dataclass(frozen=True)
class HashedModel:
    """A logistic regression model with one weight per hashed vector slot and no intercept."""

    hasher: QuadraticHasher
    weights: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the click probability column `predicted`. Numeric features must be standardised."""
        weights_df = self.to_table(df.sparkSession, zeros=False).withColumn(
            "model", lit(0)
        )
        vectors = {"predicted": HashedVectors(self.hasher)}
        df = with_products(df, vectors, weights_df, 1, self.hasher.size)
        return df.withColumn("predicted", clamped_probability(col("predicted")[0]))

    def evaluate(self, df: DataFrame) -> tuple[int, float | None]:
        """Return the row count and mean log loss for a labelled DataFrame."""
        loss = log_loss(col("predicted"), col("label"))
        return tuple(self.predict(df).agg(count("*"), avg(loss)).first())

    def to_table(self, spark: SparkSession, zeros: bool = True) -> DataFrame:
        slots = np.flatnonzero(zeros | (self.weights != 0)).astype(np.int32)
        return spark.createDataFrame(
            pa.table({"slot": slots, "weight": self.weights[slots]})
        )


def _build_solver(examples: Examples, penalty: float, tolerance: float) -> Solver:
    """Build an L-BFGS solver that optimises with features scaled to unit standard deviation."""
    if not (penalty >= 0 and tolerance >= 0):
        raise ValueError(
            f"penalty {penalty} and tolerance {tolerance} must not be negative"
        )
    stddevs = examples.deviations
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)

    def solver(loss_fn: Objective) -> np.ndarray:
        def objective(scaled: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = loss_fn(scaled * scales)
            return (
                loss + penalty / 2 * (scaled @ scaled),
                gradient * scales + penalty * scaled,
            )

        return minimise(objective, len(scales), tolerance, MAX_ITERATIONS) * scales

    return solver


def _fit(examples: Examples, penalty: float, tolerance: float) -> HashedModel:
    return HashedModel(
        examples.hasher, examples.solve(_build_solver(examples, penalty, tolerance))
    )


def _parallel_map(spark: SparkSession, func: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(func), items))


def fit_logistic(
    df: DataFrame,
    hasher: QuadraticHasher = QuadraticHasher(),
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
) -> HashedModel:
    """Fit a logistic regression model on labelled rows with standardised numeric features.

    The objective is the mean log loss plus `penalty` / 2 times the squared L2 norm of the weights,
    each multiplied by its slot's standard deviation. Constant slots get a weight of 0.
    """
    with hashed_blocks(df, hasher) as blocks_df:
        return _fit(Examples(blocks_df, hasher), penalty, tolerance)


class Candidate(NamedTuple):
    penalty: float
    tolerance: float
    model: HashedModel
    n_valid: int
    valid_logloss: float | None


class GridSearchResult(NamedTuple):
    """The candidate models from a grid search, in evaluation order."""

    n_train: int
    candidates: list[Candidate]

    @property
    def best(self) -> Candidate:
        """The candidate with the lowest validation loss. Ties go to the earliest candidate."""
        return min(
            self.candidates, key=lambda candidate: candidate.valid_logloss or 0.0
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        records = [
            (
                config_no,
                cand.penalty,
                cand.tolerance,
                self.n_train,
                *cand[-2:],
                cand is self.best,
            )
            for config_no, cand in enumerate(self.candidates, start=1)
        ]
        schema = (
            "config_no int, reg_param double, tolerance double, n_train bigint, n_valid bigint, "
            "valid_logloss double, is_best boolean"
        )
        return create_local_df(spark, records, schema)


def _mean_losses(
    df: DataFrame, hasher: QuadraticHasher, weights: np.ndarray
) -> Sequence:
    """Return the row count followed by each model's mean log loss (one model per `weights` row)."""
    model_ids, slots = np.array(np.nonzero(weights), np.int32)
    arrow_table = pa.table(
        {"model": model_ids, "slot": slots, "weight": weights[model_ids, slots]}
    )
    weights_df = df.sparkSession.createDataFrame(arrow_table)
    df = with_products(
        df, {"_margins": HashedVectors(hasher)}, weights_df, len(weights), hasher.size
    )
    predicted = (clamped_probability(col("_margins")[k]) for k in range(len(weights)))
    return df.agg(
        count("*"), *(avg(log_loss(p, col("label"))) for p in predicted)
    ).first()


def _evaluate_candidates(
    examples: Examples,
    configs: Iterable[tuple[Examples, float, float]],
    valid_df: DataFrame,
) -> Iterator[Candidate]:
    """Fit and evaluate each (examples view, penalty, tolerance), batched to share data passes."""
    max_models = models_per_broadcast(valid_df.sparkSession, examples.hasher.size)
    for batch in batched(configs, min(FITS_PER_PASS, max(max_models, 1))):
        solutions = examples.solve_together(
            [(config[0], _build_solver(*config)) for config in batch]
        )
        weights = np.array(
            [view.as_stored(coefs) for (view, *_), coefs in zip(batch, solutions)]
        )
        n_valid, *losses = _mean_losses(valid_df, examples.hasher, weights)
        for (view, *config), coefs, loss in zip(batch, solutions, losses):
            log.info("penalty %g, tolerance %g: validation log loss %s", *config, loss)
            yield Candidate(*config, HashedModel(view.hasher, coefs), n_valid, loss)


def search_penalties(
    train_df: DataFrame,
    valid_df: DataFrame,
    penalties: Sequence[float] = (PENALTY,),
    tolerances: Sequence[float] = (TOLERANCE,),
    hasher: QuadraticHasher = QuadraticHasher(),
) -> GridSearchResult:
    """Grid-search penalty and tolerance, encoding `train_df` once and evaluating on `valid_df`."""
    with hashed_blocks(train_df, hasher) as blocks_df:
        examples = Examples(blocks_df, hasher)
        configs = product([examples], penalties, tolerances)
        return GridSearchResult(
            examples.n_rows, list(_evaluate_candidates(examples, configs, valid_df))
        )


def sweep_hash_sizes(
    train_df: DataFrame,
    valid_df: DataFrame,
    bucket_counts: Sequence[int],
    penalty: float = PENALTY,
    layout: Layout = CLICK_LOG,
) -> DataFrame:
    """Report bucket usage and validation loss per hash size, with and without feature crosses.

    Only one encoding is cached at a time. It is reused for every hash size that divides its own.
    """
    size_groups: dict[int, list[int]] = {}
    for n_buckets in bucket_counts:
        check_bucket_count(n_buckets)
        base_size = max(n for n in bucket_counts if n % n_buckets == 0)
        size_groups.setdefault(base_size, []).append(n_buckets)

    metrics = {}
    for base_size, with_crosses in product(size_groups, (True, False)):
        hashers = {
            n: QuadraticHasher(layout, n, with_crosses) for n in size_groups[base_size]
        }
        with hashed_blocks(train_df, hashers[base_size]) as blocks_df:
            views = {n: Examples(blocks_df, hasher) for n, hasher in hashers.items()}
            configs = product(views.values(), [penalty], [TOLERANCE])
            for n, candidate in zip(
                views, _evaluate_candidates(views[base_size], configs, valid_df)
            ):
                metrics[n, with_crosses] = (
                    views[n].used_buckets,
                    candidate.valid_logloss,
                )
    results = [
        config + metrics[config] for config in product(bucket_counts, (True, False))
    ]
    schema = (
        "n_buckets int, with_crosses boolean, used_buckets bigint, valid_logloss double"
    )
    return create_local_df(train_df.sparkSession, results, schema)


def backtest(
    df: DataFrame,
    day_col: str,
    hasher: QuadraticHasher = QuadraticHasher(),
    penalty: float = PENALTY,
) -> DataFrame:
    """Evaluate each day after the first with a model trained on all earlier days.

    `day_col` is a string column that sorts chronologically. The scaling statistics, the weights and
    the click rate for `baseline_logloss` use earlier days only. Rows are hashed once for all fits.
    """
    daily_counts = sorted(df.groupBy(day_col).agg(count("*"), F.sum("label")).collect())

    def evaluate_day(blocks_df: DataFrame, index: int) -> tuple:
        (day, n_rows, n_clicks), (_, counts, clicks) = daily_counts[index], zip(
            *daily_counts[:index]
        )
        history_df = df.filter(col(day_col) < day)
        test_df = df.filter(col(day_col) == day)
        scaler = Scaler.fit(history_df, hasher.layout)
        examples = Examples(blocks_df.filter(col("part") < day), hasher, scaler)
        _, loss = _fit(examples, penalty, TOLERANCE).evaluate(scaler.transform(test_df))
        log.info("%s: log loss %s", day, loss)
        return day, sum(counts), n_rows, n_clicks, loss, sum(clicks) / sum(counts)

    results = []
    if len(daily_counts) > 1:
        # Spread each day across all partitions so that the early fits also use every task.
        n_tasks = training_task_count(
            df.sparkSession, sum(n_rows for _, n_rows, _ in daily_counts)
        )
        train_df = (
            df.filter(col(day_col) < daily_counts[-1][0])
            .repartition(n_tasks)
            .sortWithinPartitions(day_col)
        )
        with hashed_blocks(train_df, hasher, day_col) as blocks_df:
            day_indices = range(1, len(daily_counts))
            results = _parallel_map(
                df.sparkSession, partial(evaluate_day, blocks_df), day_indices
            )
    schema = (
        "n_train bigint, n_rows bigint, n_clicks bigint, logloss double, rate double"
    )
    test_ctr = col("n_clicks") / col("n_rows")
    train_ctr = col("rate")
    baseline = test_ctr * log_loss(train_ctr, lit(1)) + (1 - test_ctr) * log_loss(
        train_ctr, lit(0)
    )
    results_df = create_local_df(
        df.sparkSession, results, f"{day_col} string, {schema}"
    )
    return results_df.withColumn("baseline_logloss", baseline).drop("rate")
