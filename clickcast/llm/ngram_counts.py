"""Build the sharded n-gram count tables needed for Kneser-Ney smoothing.

Each order has a table of n-grams with their adjusted counts, and a table of contexts with
(total, continuations with count 1, 2, 3+). Unigrams also keep their raw counts.

The highest-order n-grams are counted from the text and shuffled to their shards. The task that
writes a shard derives its partial counts for the next lower order. If the shard is self-contained
(`Layout.whole`) it writes those too; otherwise they are aggregated in another shuffle. This avoids
joins and skew from frequent words.

Counting runs in passes over bucket ranges to reduce peak shuffle storage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from clickcast.llm.batches import (
    from_blobs,
    lengths_to_offsets,
    run_starts,
    slice_batches,
    sort_hashes,
    to_blobs,
)
from clickcast.llm.frames import partition_sum, scratch_tables
from clickcast.llm.hash_arrays import write_shard
from clickcast.llm.ngram_layout import (
    CONTEXTS,
    GRAMS,
    N_BUCKETS,
    TEXT_END,
    TEXT_START,
    Layout,
    word_buckets,
    padded_tokens,
    shard_name,
)
from clickcast.runtime import small_arrow_batches

# Per-table summary statistics: entry count, adjusted and raw totals, and counts of counts 1 to 4.
TALLIES, N_TALLIES = "tallies", 7
# A task aggregates and flushes its n-gram buffer once it reaches this size.
MAX_BUFFERED_NGRAMS = 1 << 20
# Size of each pass relative to the previous one. Passes shrink to leave space for written tables.
PASS_RATIO = 0.6
PARTS_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "length": pa.int64(),
        "shard": pa.int64(),
        "words": pa.binary(),
        "counts": pa.binary(),
    }
)


def _has_lower_order(kind: str, length: int) -> bool:
    """Return whether lower-order entries are derived from this table.

    Contexts and unigrams have none, so their keys are shuffled instead of their words.
    """
    return kind == GRAMS and length > 1


@dataclass(frozen=True)
class NgramEntries:
    """N-grams or contexts of one length: sorted distinct keys, rows of words and count columns.

    N-grams have an adjusted and a raw count, which are equal at the highest order.
    """

    kind: str
    length: int
    keys: np.ndarray
    words: np.ndarray
    counts: Sequence[np.ndarray]

    @classmethod
    def summed(
        cls,
        kind: str,
        length: int,
        keys: np.ndarray,
        words: np.ndarray,
        counts: Sequence,
    ) -> NgramEntries:
        indices, keys = sort_hashes(keys)
        starts = run_starts(keys)
        ends = np.append(starts[1:], len(indices)) - 1
        keys = keys.take(starts)
        cumsums = (
            np.cumsum(column.take(indices), dtype=np.int64).take(ends)
            for column in counts
        )
        words = (
            words.take(indices.take(starts), axis=0)
            if _has_lower_order(kind, length)
            else keys
        )
        return cls(
            kind, length, keys, words, [np.diff(sums, prepend=0) for sums in cumsums]
        )

    @classmethod
    def of_words(
        cls, layout: Layout, kind: str, words: np.ndarray, counts: Sequence
    ) -> NgramEntries:
        return cls.summed(
            kind, words.shape[1], layout.keys(kind, words.T), words, counts
        )

    @classmethod
    def of_parts(cls, layout: Layout, parts: pa.Table) -> NgramEntries:
        kind = parts["kind"][0].as_py()
        length = parts["length"][0].as_py()
        keys = words = from_blobs(parts["words"], np.uint64)[0]
        if _has_lower_order(kind, length):
            words = words.reshape(-1, length)
            keys = layout.keys(kind, words.T)
        counts = from_blobs(parts["counts"], np.int64)[0].reshape(len(keys), -1).T
        return cls.summed(kind, length, keys, words, counts)

    def to_parts(self, layout: Layout) -> pa.RecordBatch:
        """Serialize the entries to one row per destination shard."""
        shards, starts = layout.cut(self.keys)
        blobs = to_blobs(self.words, starts), to_blobs(
            np.column_stack(self.counts), starts
        )
        group_keys = [self.kind] * len(shards), [self.length] * len(shards), shards
        return pa.record_batch([*group_keys, *blobs], PARTS_SCHEMA)

    def tallies(self, shard: int) -> pa.RecordBatch:
        adjusted, raw = self.counts[0], self.counts[-1]
        counts_of_counts = np.bincount(np.minimum(adjusted, 5), minlength=6)[1:5]
        stats = np.array([len(adjusted), adjusted.sum(), raw.sum(), *counts_of_counts])
        row = TALLIES, self.length, shard, b"", stats.tobytes()
        return pa.record_batch([[value] for value in row], PARTS_SCHEMA)

    def shorter(self, layout: Layout) -> Iterator[NgramEntries]:
        """Yield partial counts for these n-grams' contexts and their (n-1)-gram suffixes."""
        adjusted, raw = self.counts[0], self.counts[-1]
        context_counts = [adjusted, adjusted == 1, adjusted == 2, adjusted > 2]
        yield self.of_words(layout, CONTEXTS, self.words[:, :-1], context_counts)
        # A lower-order n-gram's adjusted count is the number of distinct words that precede it.
        yield self.of_words(
            layout, GRAMS, self.words[:, 1:], [np.ones(len(raw), bool), raw]
        )


def _finalize_shard(
    layout: Layout, folder: str, shard: int, entries: NgramEntries
) -> Iterator[pa.RecordBatch]:
    """Write a fully aggregated shard, and yield tallies and partial counts for downstream tasks."""
    kind, length = entries.kind, entries.length
    counts = entries.counts[:1] if _has_lower_order(kind, length) else entries.counts
    write_shard(f"{folder}/{shard_name(kind, length, shard)}", entries.keys, counts)
    if kind == GRAMS:
        yield entries.tallies(shard)
    if _has_lower_order(kind, length):
        for derived in entries.shorter(layout):
            if layout.whole[shard] and (derived.kind, derived.length) != (GRAMS, 1):
                yield from _finalize_shard(layout, folder, shard, derived)
            else:
                yield derived.to_parts(layout)


def count_bucket_tokens(texts: DataFrame) -> list[int]:
    """Count tokens by the hash bucket of the preceding word."""

    def accumulate(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
        for batch in slice_batches(batches):
            tokens, _ = padded_tokens(batch["text"], 2)
            counts += np.bincount(word_buckets(tokens), minlength=N_BUCKETS)
            counts[word_buckets(TEXT_END)] -= len(batch)

    return partition_sum(texts, (N_BUCKETS,), accumulate).astype(np.int64).tolist()


def _count_highest_order(
    texts: DataFrame, layout: Layout, order: int, bucket_mask: np.ndarray
) -> DataFrame:
    """Return partial counts of the highest-order n-grams in the buckets set in `bucket_mask`."""

    def flush(buffer: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(buffer)
        buffer.clear()
        return NgramEntries.of_words(
            layout, GRAMS, words, [np.ones(len(words), bool)]
        ).to_parts(layout)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            tokens, _ = padded_tokens(batch["text"], order)
            windows = np.lib.stride_tricks.sliding_window_view(tokens, order)
            mask = bucket_mask.take(word_buckets(windows[:, -2])) & (
                windows[:, -1] != TEXT_START
            )
            starts = np.flatnonzero(mask)
            buffer.append(
                np.column_stack([tokens[k:].take(starts) for k in range(order)])
            )
            if sum(map(len, buffer)) >= MAX_BUFFERED_NGRAMS:
                yield flush(buffer)
        if sum(map(len, buffer)):
            yield flush(buffer)

    return texts.mapInArrow(count_partition, from_arrow_schema(PARTS_SCHEMA))


def count_ngrams(
    texts: DataFrame,
    folder: str,
    order: int,
    bucket_tokens: Sequence[int],
    shard_tokens: int,
    n_passes: int,
) -> list[list[int]]:
    """Write all count tables to `folder` and return the summary statistics for each order."""
    layout = Layout(bucket_tokens, shard_tokens)
    token_offsets = lengths_to_offsets(bucket_tokens)
    pass_ends = np.cumsum(PASS_RATIO ** np.arange(n_passes))
    pass_ids = np.searchsorted(
        pass_ends / pass_ends[-1], token_offsets[:-1] / (token_offsets[-1] + 1)
    )
    # A shard is written only once, so assign all its buckets to the same pass as its first bucket.
    pass_ids = pass_ids[layout.first_buckets]

    def store_shards(parts: DataFrame, min_length: int) -> DataFrame:
        """Aggregate and write shards, passing through tallies and n-grams below `min_length`."""

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            kind, length, shard_id = (
                shard[name][0].as_py() for name in ("kind", "length", "shard")
            )
            if kind == TALLIES or kind == GRAMS and length < min_length:
                return shard
            entries = NgramEntries.of_parts(layout, shard)
            pa.default_memory_pool().release_unused()
            return pa.Table.from_batches(
                _finalize_shard(layout, folder, shard_id, entries), PARTS_SCHEMA
            )

        return parts.groupBy("kind", "length", "shard").applyInArrow(
            aggregate_shard, parts.schema
        )

    def accumulate(batches: Iterator[pa.RecordBatch], sums: np.ndarray) -> None:
        for batch in batches:
            tallies = from_blobs(batch["counts"], np.int64)[0].reshape(-1, N_TALLIES)
            np.add.at(sums, batch["length"].to_numpy() - 1, tallies)

    with small_arrow_batches(texts.sparkSession), scratch_tables(
        texts.sparkSession, "ngrams"
    ) as store:
        unigram_parts = []
        for pass_id in range(n_passes):
            parts = _count_highest_order(texts, layout, order, pass_ids == pass_id)
            for _ in range(order - 1):
                parts = store_shards(parts, min_length=2)
            unigram_parts.append(store(parts))
        # Two Python UDFs in one task would double the workers, and idle workers hold on to memory.
        tallies = store(
            store_shards(reduce(DataFrame.union, unigram_parts), min_length=1)
        )
        return (
            partition_sum(tallies, (order, N_TALLIES), accumulate)
            .astype(np.int64)
            .tolist()
        )
