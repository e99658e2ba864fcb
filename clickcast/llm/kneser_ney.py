"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Spark writes the n-gram counts to sorted hash arrays that workers memory-map, so scoring needs no
shuffle and workers on the same host share one copy of the model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickcast.llm.batches import run_starts, run_sums, slice_batches
from clickcast.llm.hash_arrays import Shard
from clickcast.llm.ngram_counts import count_bucket_tokens, count_ngrams
from clickcast.llm.ngram_layout import (
    CONTEXTS,
    GRAMS,
    TEXT_START,
    Layout,
    word_buckets,
    padded_tokens,
    shard_name,
)
from clickcast.llm.task_files import is_mounted
from clickcast.runtime import broadcast_object
from clickcast.sources.files import FileSystemClient

MANIFEST = "model.json"
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
SHARD_TOKENS = 1 << 20
SCORING_BYTES = 4 << 20
# Per-worker cache limits for memory-mapped shards and for shards read into memory.
MAX_MAPPED_SHARDS, MAX_READ_SHARDS = 16384, 32
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


def estimate_discounts(histogram: Sequence[float]) -> list[float]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams seen 1 to 4 times.

    Falls back to fixed values if the corpus is too small or atypical to yield positive discounts.
    """
    if not all(histogram[:3]):
        return FALLBACK_DISCOUNTS
    ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = [
        k - (k + 1) * ratio * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNeyModel:
    """A saved model. `tallies` has one row per n-gram order, and `empty` lists unwritten shards."""

    folder: str
    bucket_tokens: list[int]
    shard_tokens: int
    tallies: list[list[int]]
    empty: list[str]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        fs = FileSystemClient(spark)
        return cls(
            **fs.read_json(f"{folder}/{MANIFEST}") | {"folder": fs.qualified(folder)}
        )

    @property
    def n_types(self) -> int:
        return self.tallies[0][0]

    @property
    def n_tokens(self) -> int:
        return self.tallies[0][2]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, unigram_score, score, perplexity) for each document.

        `score` is the log10 probability of the full text, and `unigram_score` is a baseline from an
        add-one smoothed unigram model. Out-of-vocabulary words share one extra vocabulary entry.

        Each input row produces one output row, including duplicates and rows with a null id. Null
        or empty text is scored as just the end token. Other columns are ignored.
        """
        layout = Layout(self.bucket_tokens, self.shard_tokens)
        order = len(self.tallies)
        # Workers cache broadcast objects, so the memory-mapped shards are reused across tasks.
        tables = broadcast_object(docs.sparkSession, _MappedTables(self, layout))

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pa.default_memory_pool().release_unused()
            for batch in slice_batches(batches, SCORING_BYTES):
                chunks = (
                    padded_tokens(chunk["text"], order)
                    for chunk in slice_batches([batch])
                )
                tokens, n_tokens = map(np.concatenate, zip(*chunks))
                probabilities, counts = tables.value.probabilities(tokens)
                unigram_probs = (counts + 1) / (self.n_tokens + self.n_types + 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": n_tokens,
                        "n_known": run_sums(counts > 0, n_tokens),
                        "unigram_score": run_sums(np.log10(unigram_probs), n_tokens),
                        "score": run_sums(np.log10(probabilities), n_tokens),
                    }
                )

        scores = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            score_texts, SCORES_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


class _MappedTables:
    """A worker-side view of a model that memory-maps shards lazily.

    At each order, P = norm * discounted + backoff * P of the next lower order. The n-gram supplies
    the discounted count, and its context supplies the normalization factor and backoff weight.
    """

    def __init__(self, model: KneserNeyModel, layout: Layout):
        self._model = model
        self._layout = layout
        self._empty = set(model.empty)
        self._discounts = [
            np.array([0, *estimate_discounts(row[3:])]) for row in model.tallies
        ]
        self._capacity = (
            MAX_MAPPED_SHARDS if is_mounted(model.folder) else MAX_READ_SHARDS
        )
        self._shards: dict[str, tuple[Shard, list[np.ndarray]]] = {}

    def probabilities(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability and training count of each token, excluding start tokens.

        Tokens are processed in bucket order so shards are read sequentially. Each position holds
        the token's unigram counts and the higher-order terms for the next token.
        """
        order = len(self._model.tallies)
        padded = np.append(tokens, TEXT_START)
        key_words = tokens[order - 2 :]
        buckets = word_buckets(key_words).astype(np.uint16)
        by_bucket = np.argsort(buckets, kind="stable")
        offsets = run_starts(
            self._layout.first_buckets.take(np.sort(buckets, kind="stable"))
        )
        terms = np.empty((4, len(key_words)))
        for positions in np.split(by_bucket, offsets[1:]):
            words = [padded[k:].take(positions) for k in range(order)]
            for term, values in zip(terms, self._terms(words)):
                term[positions] = values

        n_types, total, _, n1, n2, *_ = self._model.tallies[0]
        norm, backoff = self._weights(1, np.array([[total, n1, n2, n_types - n1 - n2]]))
        discounted, raw_counts, higher_order, weight = terms
        probabilities = higher_order[:-1] + weight[:-1] * (
            norm * discounted[1:] + backoff / (n_types + 1)
        )
        is_token = tokens[order - 1 :] != TEXT_START
        return probabilities[is_token], raw_counts[1:][is_token]

    def _terms(self, words: list[np.ndarray]) -> list[np.ndarray]:
        """Return (discounted count, raw count, higher_order, weight) for each window.

        The counts belong to the second-to-last word. The last word's probability is `higher_order`
        plus `weight` times its unigram probability.
        """
        encoded = pa.array(words[-2]).dictionary_encode()
        key_words = [encoded.dictionary.to_numpy()]
        codes = encoded.indices.to_numpy()
        unigrams = self._look_up(GRAMS, key_words, unseen=(0.0, 0.0))
        context_weights = self._look_up(CONTEXTS, key_words, unseen=(0.0, 1.0))
        *unigrams, norm, backoff = (
            column.take(codes) for column in unigrams + context_weights
        )

        higher_order, weight = 0.0, 1.0
        for length in range(2, len(words) + 1):
            if length > 2:
                norm, backoff = self._look_up(
                    CONTEXTS, words[-length:-1], unseen=(0.0, 1.0)
                )
            (discounted,) = self._look_up(GRAMS, words[-length:], unseen=(0.0,))
            higher_order = norm * discounted + backoff * higher_order
            weight = backoff * weight
        return [*unigrams, higher_order, weight]

    def _look_up(
        self, kind: str, words: list[np.ndarray], unseen: tuple
    ) -> list[np.ndarray]:
        keys = self._layout.keys(kind, words)
        results = [np.full(len(keys), value) for value in unseen]
        for shard_id, positions in self._layout.group(keys):
            if (name := shard_name(kind, len(words), shard_id)) not in self._empty:
                if name not in self._shards:
                    if len(self._shards) == self._capacity:
                        self._shards.popitem()
                    self._shards[name] = self._open(kind, len(words), name)
                shard, columns = self._shards[name]
                row_indices = shard.look_up(keys[positions])
                for result, column in zip(results, columns):
                    result[positions] = column.take(row_indices)
        return results

    def _open(
        self, kind: str, length: int, name: str
    ) -> tuple[Shard, list[np.ndarray]]:
        """Open a shard and precompute the scoring terms for each distinct count row."""
        shard = Shard(f"{self._model.folder}/{name}")
        if kind == CONTEXTS:
            return shard, self._weights(length + 1, shard.rows)
        adjusted = shard.rows[:, 0]
        discounts = self._discounts[length - 1]
        return shard, [
            adjusted - discounts[np.minimum(adjusted, 3)],
            shard.rows[:, -1] * 1.0,
        ]

    def _weights(self, length: int, contexts: np.ndarray) -> list[np.ndarray]:
        """Return normalization factors and backoff weights. Unseen contexts back off entirely."""
        totals = contexts[:, 0]
        norm = 1 / np.maximum(contexts[:, 0], 1)
        discount_mass = contexts[:, 1:] @ self._discounts[length - 1][1:]
        return [norm, np.where(totals > 0, discount_mass * norm, 1)]


def train_kneser_ney(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    n_passes: int = 2,
    shard_tokens: int = SHARD_TOKENS,
) -> KneserNeyModel:
    """Train an unpruned n-gram model on full texts and save it to a new or empty shared folder.

    Tokens are ASCII-lowercased words plus one end token per text. More passes trade extra corpus
    scans for less shuffle space, and `shard_tokens` bounds task memory. Neither affects the model.
    The manifest is written last as a commit marker, so a folder without one is not a valid model.

    Only `text` is read, and null is treated as empty. Duplicate rows are counted each time. Empty
    input produces a model with an empty vocabulary that assigns probability 1 to every text.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2")
    fs = FileSystemClient(docs.sparkSession)
    if fs.names(folder):
        raise FileExistsError(folder)
    texts = docs.select("text")
    uri = fs.qualified(folder)
    bucket_tokens = count_bucket_tokens(texts)
    ngram_stats = count_ngrams(texts, uri, order, bucket_tokens, shard_tokens, n_passes)

    shard_ids = range(Layout(bucket_tokens, shard_tokens).n_shards)
    tables = [(GRAMS, order), *product([GRAMS, CONTEXTS], range(1, order))]
    shard_names = {
        shard_name(*table, shard_id) for table in tables for shard_id in shard_ids
    }
    empty_shards = sorted(shard_names - set(fs.names(folder)))
    model = KneserNeyModel(uri, bucket_tokens, shard_tokens, ngram_stats, empty_shards)
    fs.write_json(f"{folder}/{MANIFEST}", asdict(model))
    return model
