"""Nearest-centroid language identification, with several centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Spherical
k-means fits each language's centroids, and a text too far from the nearest one is rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, pmod, when, xxhash64

from clickcast.llm.batches import (
    from_blobs,
    map_characters,
    lengths_to_offsets,
    run_starts,
    run_sums,
    slice_batches,
    to_blobs,
)
from clickcast.llm.frames import partition_sum, scratch_tables, sanitized_text
from clickcast.runtime import get_broadcast_limit, broadcast_object

UNDETERMINED = "und"
GRAM_BITS = 15
N_GRAMS = 1 << GRAM_BITS
# Odd multipliers that mix the current, previous and next letter into the hash.
HASH_MULTIPLIERS = tuple(map(np.uint32, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)))
LETTER_BIT = 1 << 21
DISTANCE_STEPS = 200


def _letter_code(character: str) -> int:
    """Return the lowercase code point of a letter (with LETTER_BIT) or combining mark, else 0."""
    if character.isalpha():
        return ord(character.lower()[0]) | LETTER_BIT
    return ord(character) if unicodedata.category(character)[0] == "M" else 0


def _gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams, their counts, and the number of them per text.

    N-grams never cross word boundaries, and a text without letters has none.
    """
    codes, lengths = map_characters(texts, _letter_code)
    has_letter = run_sums(codes >= LETTER_BIT, lengths) > 0
    in_word = (codes > 0) & np.repeat(has_letter, lengths)
    unigrams = codes[in_word] * HASH_MULTIPLIERS[0]
    bigrams = (unigrams + np.roll(codes, 1)[in_word]) * HASH_MULTIPLIERS[1]
    trigrams = (bigrams + np.roll(codes, -1)[in_word]) * HASH_MULTIPLIERS[2]

    key_type = np.promote_types(np.uint32, np.min_scalar_type(len(texts) * N_GRAMS))
    offsets = np.repeat(np.arange(len(texts), dtype=key_type) << GRAM_BITS, lengths)[
        in_word
    ]
    keys = np.concatenate(
        [offsets | h >> (32 - GRAM_BITS) for h in (unigrams, bigrams, trigrams)]
    )
    keys.sort()
    starts = run_starts(keys)
    distinct = keys[starts].astype(np.int64)
    sizes = np.bincount(distinct >> GRAM_BITS, minlength=len(texts))
    return (
        (distinct % N_GRAMS).astype(np.uint16),
        np.diff(starts, append=len(keys)),
        sizes,
    )


def _unit_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    grams, counts, sizes = _gram_counts(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[grams]
    weights /= np.repeat(np.sqrt(run_sums(weights * weights, sizes)), sizes)
    return grams, weights, sizes


def _iter_sparse_vectors(
    grams: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple]:
    split_indices = np.cumsum(sizes)[:-1]
    return zip(np.split(grams, split_indices), np.split(weights, split_indices))


def _iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (language, initial cluster, (grams, weights)) for each stored training vector."""
    for batch in batches:
        grams, sizes = from_blobs(batch["grams"], np.uint16)
        vectors = _iter_sparse_vectors(
            grams, from_blobs(batch["weights"], np.float32)[0], sizes
        )
        yield from zip(
            batch["language"].to_pylist(), batch["cluster"].to_pylist(), vectors
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    `centroids` is indexed by n-gram, language and cluster. `radii` are cosine distance thresholds.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document from its full text.

        Returns (doc_id, language, nearest, similarity, rejected). `nearest` is the language of the
        closest centroid and `similarity` the cosine similarity to it. A text outside that
        language's radius is rejected, and its `language` is `und`.

        A text that is null or has no letters is `und` in both columns with similarity 0, as is any
        text if the model is empty. Ties are broken alphabetically. Returns one row per input row,
        including duplicates and rows with null ids. Other columns are ignored.
        """
        model_bc = broadcast_object(docs.sparkSession, self)

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                vectors = _iter_sparse_vectors(
                    *_unit_vectors(batch["text"], model_bc.value.idf)
                )
                columns = zip(*(model_bc.value._nearest(*vector) for vector in vectors))
                names = ["doc_id", "nearest", "similarity", "rejected"]
                yield pa.record_batch([batch["doc_id"], *map(pa.array, columns)], names)

        texts = docs.select(col("doc_id").cast("long"), sanitized_text())
        schema = "doc_id long, nearest string, similarity double, rejected boolean"
        predictions = texts.mapInArrow(predict, schema)
        language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
        return predictions.select(
            "doc_id", language.alias("language"), *predictions.columns[1:]
        )

    def _nearest(
        self, grams: np.ndarray, weights: np.ndarray
    ) -> tuple[str, float, bool]:
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = weights @ self.centroids.take(grams, axis=0).reshape(
            len(grams), -1
        )
        language = similarities.argmax() // self.centroids.shape[2]
        similarity = min(float(similarities.max()), 1.0)
        return (
            self.languages[language],
            similarity,
            bool(1 - similarity > self.radii[language]),
        )


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    def accumulate(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
        for batch in slice_batches(batches):
            counts += np.bincount(_gram_counts(batch["text"])[0], minlength=N_GRAMS)

    doc_frequencies = partition_sum(texts.select("text"), (N_GRAMS,), accumulate)
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one spherical k-means step. With all-zero centroids, rows keep their initial clusters."""

    def accumulate(batches: Iterator[pa.RecordBatch], sums: np.ndarray) -> None:
        for language, initial_cluster, (grams, weights) in _iter_examples(batches):
            scores = weights @ centroids[grams, language]
            sums[
                grams, language, scores.argmax() if scores.any() else initial_cluster
            ] += weights

    sums = partition_sum(vectors, centroids.shape, accumulate)
    return (sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-12)).astype(np.float32)


def _distance_quantiles(
    vectors: DataFrame, centroids: np.ndarray, quantile: float
) -> np.ndarray:
    """Return, per language, the given quantile of the cosine distance to its nearest centroid."""

    def accumulate(batches: Iterator[pa.RecordBatch], histogram: np.ndarray) -> None:
        for language, _, (grams, weights) in _iter_examples(batches):
            distance = 1 - float((weights @ centroids[grams, language]).max())
            histogram[language, round(distance * DISTANCE_STEPS)] += 1

    cumulative = partition_sum(
        vectors, (centroids.shape[1], DISTANCE_STEPS + 1), accumulate
    ).cumsum(axis=1)
    return (cumulative < quantile * cumulative[:, -1:]).sum(axis=1) / DISTANCE_STEPS


def fit_language_model(
    docs: DataFrame,
    n_clusters: int = 4,
    n_iterations: int = 4,
    sample_per_language: int = 5000,
    radius_quantile: float = 0.99,
    radius_margin: float = 0.25,
) -> LanguageModel:
    """Fit a language classifier on (doc_id, text, lang) rows.

    Document frequencies use all rows. Centroids and radii are fitted on a uniform hash-based sample
    of about `sample_per_language` rows per language. Each radius is the `radius_quantile` of the
    sample's distances, widened by `radius_margin * (1 - radius)`.

    Rows whose language is null or `und`, or whose text has no letters, are ignored. Rows are not
    deduplicated. Raises ValueError if the centroids exceed the broadcast limit.
    """
    spark = docs.sparkSession
    texts = docs.filter((col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    texts = texts.select(
        "lang", xxhash64("doc_id", "text").alias("draw"), sanitized_text()
    )
    max_languages = get_broadcast_limit(spark) // (4 * N_GRAMS * n_clusters)
    doc_counts = dict(
        sorted(texts.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"the broadcast limit has room for only {max_languages} languages"
        )
    idf = _compute_idf(texts, sum(doc_counts.values()))
    centroids = np.zeros((N_GRAMS, len(doc_counts), n_clusters), np.float32)
    if not doc_counts:
        return LanguageModel((), idf, centroids, np.zeros(0))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            grams, weights, lengths = _unit_vectors(batch["text"], idf)
            starts = lengths_to_offsets(lengths)[:-1]
            rows = batch.drop_columns("text").append_column(
                "grams", to_blobs(grams, starts)
            )
            yield rows.append_column("weights", to_blobs(weights, starts))

    language = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    n_docs = array(*(lit(n).cast("long") for n in doc_counts.values()))[language]
    initial_cluster = pmod(F.hash("draw"), lit(n_clusters))
    sample = texts.filter(pmod("draw", n_docs) < sample_per_language).select(
        language.alias("language"), initial_cluster.alias("cluster"), "text"
    )
    with scratch_tables(spark, "languages") as store:
        schema = "language int, cluster int, grams binary, weights binary"
        vectors = store(sample.mapInArrow(vectorize, schema))
        for _ in range(1 + n_iterations):
            centroids = _update_centroids(vectors, centroids)
        radii = _distance_quantiles(vectors, centroids, radius_quantile)
    return LanguageModel(
        tuple(doc_counts), idf, centroids, radii + radius_margin * (1 - radii)
    )
