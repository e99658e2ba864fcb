"""Tokenization, key hashing and shard layout for the n-gram tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from clickcast.llm.batches import (
    Words,
    mix64,
    lengths_to_offsets,
    combine_hashes,
    sort_hashes,
)

GRAMS, CONTEXTS = "grams", "contexts"
TEXT_START, TEXT_END = mix64(np.array([1, 2], np.uint64))
N_BUCKETS = 1 << 16
# The key space has 2 ** KEY_BITS keys per training token, so the lookup false positive rate is at
# most 2 ** -KEY_BITS. Beyond 34 billion tokens, each doubling of the corpus costs one bit.
KEY_BITS = 28
BLOCK_ENTRIES = 1 << 14


def blocks(n_entries: int) -> Iterator[slice]:
    """Yield slices of entries small enough to fit in the CPU cache."""
    return (
        slice(start, start + BLOCK_ENTRIES)
        for start in range(0, n_entries, BLOCK_ENTRIES)
    )


def padded_tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded token hashes and the token count of each text.

    Each text is left-padded with `order - 1` start markers. Its token count covers its words and
    one end marker.
    """
    words = Words(texts)
    ends = np.cumsum(words.counts + order)
    is_word = np.ones(ends[-1], bool)
    is_word[(ends - words.counts - order)[:, None] + np.arange(-1, order - 1)] = False
    tokens = np.full(ends[-1], TEXT_START)
    tokens[is_word], tokens[ends - 1] = words.hashes, TEXT_END
    return tokens, words.counts + 1


def word_buckets(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> np.uint64(48)).view(np.int64)


def shard_name(kind: str, length: int, shard: int) -> str:
    return f"{kind}-{length}-{shard}.arrow"


class Layout:
    """Hashes entries to keys and range-partitions them into shards of up to `shard_tokens` tokens.

    An n-gram, its context and their lower-order forms share the word before the predicted one.
    That word's bucket is assigned a key range proportional to its `bucket_tokens`, and the entries
    are hashed into that range. Small buckets share a shard, which is marked `whole`: it holds all
    the data needed to derive its lower-order entries. A frequent word's bucket is split across
    many shards. `first_buckets` maps each bucket to the first bucket in its shard.
    """

    def __init__(self, bucket_tokens: Sequence[int], shard_tokens: int):
        sizes = np.array(bucket_tokens) + 1
        bits = np.uint64(min(KEY_BITS, 63 - int(sizes.sum()).bit_length()))
        self._starts = lengths_to_offsets(sizes).astype(np.uint64) << bits
        self._widths = np.diff(self._starts)

        shards, capacity = [], -1
        for start, width, size in zip(
            self._starts.tolist(), self._widths.tolist(), bucket_tokens
        ):
            if size > capacity:
                n_parts, capacity = max(math.ceil(size / shard_tokens), 1), shard_tokens
                shards += [
                    (start + k * width // n_parts, n_parts == 1) for k in range(n_parts)
                ]
            capacity -= size
        lower_bounds, self.whole = zip(*shards)
        self._firsts = np.array(lower_bounds, np.uint64)
        is_shard_start = np.isin(self._starts[:-1], self._firsts)
        self.first_buckets = np.maximum.accumulate(
            np.arange(N_BUCKETS) * is_shard_start
        )

    @property
    def n_shards(self) -> int:
        return len(self.whole)

    def keys(self, kind: str, words: Sequence[np.ndarray]) -> np.ndarray:
        """Compute entry keys from columns of word hashes. A unigram is bucketed by its own word."""
        bucket_words = words[-2] if kind == GRAMS and len(words) > 1 else words[-1]
        keys = np.empty(len(bucket_words), np.uint64)
        for block in blocks(len(keys)):
            hashes = combine_hashes([c[block] for c in words])
            buckets = word_buckets(bucket_words[block])
            keys[block] = self._starts.take(buckets) + hashes % self._widths.take(
                buckets
            )
        return keys

    def cut(self, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards containing `sorted_keys` and the offset of each shard's first key."""
        starts = np.searchsorted(sorted_keys, self._firsts)
        shards = np.flatnonzero(np.diff(starts, append=len(sorted_keys)))
        return shards, starts[shards]

    def group(self, keys: np.ndarray) -> Iterable[tuple[int, np.ndarray | slice]]:
        """Group keys by shard, returning (shard, key indices) pairs."""
        low, high = np.searchsorted(
            self._firsts[1:], np.array([keys.min(), keys.max()]), "right"
        )
        if low == high:
            return [(low, slice(None))]
        indices, keys = sort_hashes(keys)
        shards, starts = self.cut(keys)
        return zip(shards.tolist(), np.split(indices, starts[1:]))
