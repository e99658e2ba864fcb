"""Quality scoring with kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are summed per partition, and isotonic regression calibrates the ridge scores into probabilities.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, stddev_pop

from clickcast.llm.batches import (
    Words,
    map_characters,
    run_starts,
    run_sums,
    slice_batches,
)
from clickcast.llm.frames import partition_sum, scratch_tables, sanitized_text

CHARACTER_KINDS = "lower upper digit space line_feed stop shout mark symbol".split()
STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "log_words",
    "log_word_length",
    "repeated_word_share",
    "repeated_trigram_share",
    "stutter_share",
)
# Ridge scores are binned on this grid for calibration.
SCORE_GRID = np.linspace(-1, 2, 3001)
ROWS_PER_TASK = 50_000
ROWS_PER_BLOCK = 2048


def _character_kind(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        kind = "line_feed" if character == "\n" else "space"
    elif category[0] in "LM":
        kind = "upper" if category == "Lu" else "lower"
    elif category[0] == "N":
        kind = "digit"
    elif category[0] != "P" or character in "#*%&@\\":
        kind = "symbol"
    else:
        kind = (
            "stop" if character in ".。" else "shout" if character in "!?" else "mark"
        )
    return CHARACTER_KINDS.index(kind)


def _repeated_share(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier one."""
    row_bits = np.uint64(len(counts).bit_length())
    row_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort(row_ids << (np.uint64(64) - row_bits) | hashes >> row_bits)
    n_distinct = np.bincount(
        row_ids[run_starts(keys)].view(np.int64), minlength=len(counts)
    )
    return (counts - n_distinct) / np.maximum(counts, 1)


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    kinds, lengths = map_characters(texts, _character_kind)
    bins = np.repeat(np.arange(len(texts)) * len(CHARACTER_KINDS), lengths) + kinds
    counts = np.bincount(bins, minlength=len(texts) * len(CHARACTER_KINDS)).reshape(
        len(texts), -1
    )
    words = Words(texts)
    n_words = np.maximum(words.counts, 1)
    row_ids = np.repeat(np.arange(len(texts)), words.counts)
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    return [
        *(counts.T / lengths),
        np.log1p(words.counts),
        np.log1p(run_sums(words.ends - words.starts, words.counts) / n_words),
        _repeated_share(words.hashes, words.counts),
        _repeated_share(*words.windows(3)),
        np.bincount(row_ids[1:][is_adjacent_repeat], minlength=len(texts)) / n_words,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the STATISTICS columns, computed over each document's full text.

    Returns one row per input row, including duplicates and rows with null ids. A null text is
    treated as empty, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = [batch["doc_id"], *_compute_statistics(batch["text"])]
            yield pa.record_batch(columns, ["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return docs.select(col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        extract, schema
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        """Sample random features for the kernel exp(-sum(((x - y) / scales) ** 2) / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), n_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )

    def blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield small blocks of statistics rows, each paired with its feature matrix."""
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BLOCK):
                block = batch.slice(start, ROWS_PER_BLOCK)
                yield block, self(np.column_stack([block[name] for name in STATISTICS]))


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive class prior as intercept, and its calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return (doc_id, ridge_score, score) per row. `score` is the probability of label 1."""

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, features in self.features.blocks(batches):
                ridge_score = self.prior + features @ self.weights
                score = np.interp(ridge_score, self.knots, self.probabilities)
                columns = {
                    "doc_id": block["doc_id"],
                    "ridge_score": ridge_score,
                    "score": score,
                }
                yield pa.record_batch(columns)

        inputs = statistics.select("doc_id", *STATISTICS)
        return inputs.mapInArrow(
            predict, "doc_id long, ridge_score double, score double"
        )


def isotonic_knots(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, scores * counts])[counts > 0]:
        while pools and pools[-1][1] * pool[0] > pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positive_counts, score_sums = np.transpose(pools)
    return score_sums / sizes, positive_counts / sizes


def _fit_ridge(
    examples: DataFrame, features: FourierFeatures, prior: float, penalty: float
) -> QualityModel:
    dim = len(features.phases)

    def accumulate_equations(
        batches: Iterator[pa.RecordBatch], sums: np.ndarray
    ) -> None:
        for block, x in features.blocks(batches):
            sums += x.T @ np.column_stack([x, block["label"].to_numpy() - prior])

    equations = partition_sum(examples, (dim, dim + 1), accumulate_equations)
    # Avoid `inv`: multithreaded LU in some OpenBLAS builds hangs after the process has forked.
    inverse = np.linalg.pinv(equations[:, :dim] + penalty * np.eye(dim), hermitian=True)
    weights = inverse @ equations[:, dim]

    def accumulate_scores(
        batches: Iterator[pa.RecordBatch], counts: np.ndarray
    ) -> None:
        """Accumulate a histogram of leave-one-out scores for each label."""
        for block, x in features.blocks(batches):
            labels = block["label"].to_numpy()
            leverage = ((x @ inverse) * x).sum(axis=1)
            loo_scores = labels - (labels - prior - x @ weights) / (1 - leverage)
            np.add.at(counts, (labels, np.searchsorted(SCORE_GRID[:-1], loo_scores)), 1)

    counts = partition_sum(examples, (2, len(SCORE_GRID)), accumulate_scores)
    calibration = isotonic_knots(SCORE_GRID, counts.sum(axis=0), counts[1])
    return QualityModel(features, prior, weights, *calibration)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on all documents labeled 0 or 1 in `labels` (doc_id, quality).

    The kernel length scale is `bandwidth` standard deviations of each statistic. Calibration uses
    exact leave-one-out scores, so no holdout set is needed.

    Other or null labels and null ids are ignored. Labels are deduplicated, and a document with
    both labels counts toward both classes. With a single class every score equals that label, and
    with no labels every score is 0.5.
    """
    targets = labels.filter(col("quality").isin(0, 1))
    targets = targets.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).distinct()
    with scratch_tables(statistics.sparkSession, "quality") as store:
        examples = store(
            statistics.select("doc_id", *STATISTICS).join(targets, "doc_id")
        )
        moments = [count("*"), avg("label"), *map(stddev_pop, STATISTICS)]
        n_rows, prior, *stddevs = examples.agg(*moments).first()
        scales = bandwidth * np.array([max(stddev or 0, 0.01) for stddev in stddevs])
        features = FourierFeatures.draw(scales, n_features, seed)
        if not n_rows:
            return QualityModel(
                features, 0.5, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
            )
        examples = examples.repartition(math.ceil(n_rows / ROWS_PER_TASK))
        return _fit_ridge(examples, features, prior, penalty)
