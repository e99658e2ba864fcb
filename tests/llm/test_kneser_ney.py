from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickcast.llm import ngram_counts
from clickcast.llm.batches import sort_hashes
from clickcast.llm.hash_arrays import Shard, write_shard
from clickcast.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from clickcast.runtime import BATCH_BYTES_SETTING, SMALL_BATCH_BYTES
from tests.llm.corpora import EDGE_CASE_ROWS, table, split_words

START, END = object(), object()


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *split_words(text), END]
        return list(zip(*(tokens[k:] for k in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def scores(self, text) -> tuple:
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(math.log10((count + 1) / smoothed_total) for count in counts),
            sum(math.log10(self.probability(ngram)) for ngram in self.grams(text)),
        )


def generate_zipf_texts(n_texts: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"Word{'s' * (k % 9)}{k}" for k in range(3000)]
    weights = [1 / (k + 1) ** 1.2 for k in range(len(words))]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 90)))
        for _ in range(n_texts)
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(generate_zipf_texts(300, 1), 3)
    for context in [
        (START, START),
        ("word0", "word0"),
        ("new", "words1"),
        ("new", "new"),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "n_passes", "shard_tokens"), [(2, 1, 10**6), (3, 3, 900), (4, 2, 2000)]
)
def test_scores_match_reference_model(spark, tmp_path, order, n_passes, shard_tokens):
    train_texts = [
        *generate_zipf_texts(300, 1),
        *(text for _, text in EDGE_CASE_ROWS[:6]),
    ]
    docs = table(spark, [(None, text) for text in train_texts])
    folder = str(tmp_path / "a model")
    train_kneser_ney(docs, folder, order, n_passes, shard_tokens)
    texts = dict(
        [
            *enumerate(train_texts[:20] + generate_zipf_texts(30, 2)),
            *EDGE_CASE_ROWS,
            (None, "word0"),
        ]
    )
    actual = (
        KneserNeyModel.load(spark, folder)
        .score(table(spark, [*texts.items()] * 2))
        .collect()
    )
    reference = ReferenceModel(train_texts, order)
    assert len(actual) == 2 * len(texts)
    for row in actual:
        assert row[1:5] == pytest.approx(reference.scores(texts[row.doc_id]), rel=1e-10)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_handles_empty_and_tiny_corpora(spark, tmp_path):
    docs = table(spark, [(1, "a b")])
    empty_model = train_kneser_ney(
        table(spark, []), str(tmp_path / "blank"), n_passes=1
    )
    assert empty_model.score(docs).first() == (1, 3, 0, 0.0, 0.0, 1.0)
    tiny_model = train_kneser_ney(
        docs, str(tmp_path / "tiny"), n_passes=2, shard_tokens=1
    )
    seen_row, unseen_row = sorted(
        tiny_model.score(table(spark, [(1, "a b"), (2, "c d")])).collect()
    )
    assert -math.inf < unseen_row.score < seen_row.score < 0
    assert tiny_model.score(table(spark, [])).collect() == []
    with pytest.raises(FileExistsError):
        train_kneser_ney(docs, str(tmp_path / "tiny"))


@pytest.mark.parametrize("spread", [2**30, 2**45, 2**62])
def test_shard_lookup_matches_only_stored_keys(tmp_path, spread):
    rng = np.random.default_rng(0)
    keys = np.unique(2**40 + 2 * rng.integers(0, spread, 200_000, np.uint64))
    counts = rng.zipf(1.5, (2, len(keys)))
    uri = (tmp_path / "shard.arrow").as_uri()
    write_shard(uri, keys, counts)
    shard = Shard(uri)
    missing_keys = np.concatenate([keys + 1, keys[:1] - 2**32, keys[-1:] + 2**32])
    assert np.array_equal(shard.rows[shard.look_up(keys)], counts.T)
    assert not shard.rows[shard.look_up(missing_keys)].any()


def test_sort_is_stable_for_hashes_differing_only_in_low_bits():
    rng = np.random.default_rng(1)
    hashes = rng.choice(rng.integers(0, 2**63, 50, np.uint64), 5000)
    hashes += rng.integers(0, 40, 5000, np.uint64)
    order, sorted_hashes = sort_hashes(hashes)
    assert np.array_equal(order, np.argsort(hashes, kind="stable"))
    assert np.array_equal(sorted_hashes, np.sort(hashes))


def test_ngram_counting_uses_small_batches_and_one_worker_per_task(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_partition_sum = ngram_counts.partition_sum

    def partition_sum_spy(df, *args):
        plan = df._jdf.queryExecution().executedPlan().toString()
        calls.append(("InArrow" in plan, spark.conf.get(BATCH_BYTES_SETTING)))
        return original_partition_sum(df, *args)

    monkeypatch.setattr(ngram_counts, "partition_sum", partition_sum_spy)
    docs = spark.createDataFrame([(1, "a b a")], "doc_id long, text string")
    assert train_kneser_ney(docs, f"{tmp_path}/model").n_tokens == 4
    assert calls[-1] == (False, str(SMALL_BATCH_BYTES))
