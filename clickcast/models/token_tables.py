"""Hashed token lookup tables for a block of rows. Frequent tokens are hashed and stored once.

Each categorical column's levels are ranked by frequency. A feature cross stores a table of buckets
for all pairs of its top-ranked levels, followed by an overflow bucket for each row outside the
table. A row's index into that list is derived from its ranks, so it is not stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickcast.operators.hashing import QuadraticHasher, token_specs

LOW_BITS = 16
# Features are buffered until there are this many tokens to hash in one batch.
HASH_BATCH_SIZE = 1 << 14
# Number of candidate table sizes for each side of a feature cross.
N_TABLE_SIZES = 32
# Rows per sort batch, small enough for their buckets to stay in the CPU cache.
SORTED_ROWS = 250


class _RankedCategory(NamedTuple):
    """Levels by rank, each row's rank, and the fraction of rows covered at each table size."""

    levels: pa.Array
    ranks: np.ndarray
    sizes: np.ndarray
    shares: np.ndarray


def _rank_levels(values: pa.Array) -> _RankedCategory:
    encoded = values.cast(pa.large_binary()).fill_null(b"").dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes)
    order = np.argsort(-counts, kind="stable")
    sizes = np.unique(
        np.rint(np.geomspace(1, len(order), N_TABLE_SIZES)).astype(np.intp)
    )
    coverage = np.cumsum(counts[order])[sizes - 1] / len(codes)
    return _RankedCategory(
        encoded.dictionary.take(order), np.argsort(order).take(codes), sizes, coverage
    )


def _table_shape(left: _RankedCategory, right: _RankedCategory) -> tuple[int, int]:
    """Choose the table shape that minimises stored buckets, assuming independent columns."""
    covered = len(left.ranks) * np.outer(left.shares, right.shares)
    i, j = np.unravel_index(
        np.argmax(covered - np.outer(left.sizes, right.sizes)), covered.shape
    )
    return int(left.sizes[i]), int(right.sizes[j])


def _bucket_indices(
    ranks: np.ndarray, left: int, right: int, height: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's index into a feature's buckets, and the rows that overflow its table."""
    if left == right:
        return ranks[left], np.empty(0, np.intp)
    (overflow,) = ((ranks[left] >= height) | (ranks[right] >= width)).nonzero()
    indices = ranks[left] * width + ranks[right]
    indices[overflow] = np.arange(
        height * width, height * width + len(overflow), dtype=indices.dtype
    )
    return indices, overflow


def _hashed_features(
    columns: list[_RankedCategory], ranks: np.ndarray, hasher: QuadraticHasher
) -> Iterator[tuple[int, tuple[int, ...], np.ndarray, np.ndarray]]:
    """Yield each feature's id, (left, right, height, width), per-row key indices and hash keys."""
    names = hasher.layout.categories
    specs = token_specs(hasher.layout, hasher.with_crosses)
    pending, pending_values, n_tokens = [], {}, 0
    for feature_id, input_cols in specs:
        i = names.index(input_cols[0])
        j = names.index(input_cols[-1])
        left, right = columns[i], columns[j]
        height, width = (len(left.levels), 1) if i == j else _table_shape(left, right)
        indices, overflow = _bucket_indices(ranks, i, j, height, width)
        left_ranks, right_ranks = np.divmod(np.arange(height * width), width)
        values = [left.levels.take(np.r_[left_ranks, left.ranks[overflow]])] * len(
            input_cols
        )
        if i != j:
            values[1] = right.levels.take(np.r_[right_ranks, right.ranks[overflow]])
        pending.append((feature_id, (i, j, height, width), indices))
        pending_values[feature_id], n_tokens = values, n_tokens + len(values[0])
        if n_tokens >= HASH_BATCH_SIZE or feature_id == specs[-1][0]:
            for feature, keys in zip(pending, hasher.feature_keys(pending_values)):
                yield *feature, keys
            pending, pending_values, n_tokens = [], {}, 0


class TokenTables(NamedTuple):
    """Compact storage for the hashed tokens of a block of rows.

    `ranks` has one row per categorical column, and `shapes` one (left, right, height, width, end)
    per feature. Buckets are stored as their `low` bits plus one packed bit plane in `high` for each
    remaining bit. `repeats` holds the row indices and buckets of tokens that duplicate another
    token in the same row. These duplicates are not counted.
    """

    ranks: np.ndarray
    shapes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, categories: pa.StructArray, hasher: QuadraticHasher) -> TokenTables:
        names = hasher.layout.categories
        n_rows = len(categories)
        columns = [_rank_levels(categories.field(name)) for name in names]
        # No table has more cells than the block has rows, so every index also fits in this dtype.
        index_dtype = np.min_scalar_type(2 * n_rows - 1)
        ranks = np.array([column.ranks for column in columns], index_dtype).reshape(
            -1, n_rows
        )
        shapes = []
        buckets = [np.empty(0, np.int32)]
        duplicates = [np.empty((2, 0), np.intp)]
        specs = token_specs(hasher.layout, hasher.with_crosses)
        # Tokens end in their feature id, so two can match only if one id is a suffix of the other.
        suffixes_by_id = {
            k: {k % 10**n for n in range(1, len(str(k)))} for k, _ in specs
        }
        suffix_ids = set().union(*suffixes_by_id.values())
        keys_by_id = {}
        end = 0
        for feature_id, shape, indices, keys in _hashed_features(
            columns, ranks, hasher
        ):
            buckets.append(hasher.bucket(keys))
            shapes.append((*shape, end := end + len(keys)))

            row_keys = keys.take(indices)
            is_duplicate = np.zeros(n_rows, bool)
            for suffix_id in suffixes_by_id[feature_id] & keys_by_id.keys():
                is_duplicate |= row_keys == keys_by_id[suffix_id]
            duplicates.append(
                np.array(
                    [
                        np.flatnonzero(is_duplicate),
                        hasher.bucket(row_keys[is_duplicate]),
                    ]
                )
            )
            if feature_id in suffix_ids:
                keys_by_id[feature_id] = row_keys

        all_buckets = np.concatenate(buckets)
        bits = range(LOW_BITS, (hasher.n_buckets - 1).bit_length())
        high = np.array(
            [np.packbits(all_buckets & (1 << bit) > 0) for bit in bits], np.uint8
        )
        shapes = np.array(shapes, np.int32)
        return cls(
            ranks, shapes, all_buckets.astype(np.uint16), high, np.hstack(duplicates)
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each feature's buckets and the per-row indices into them."""
        start = 0
        for *shape, end in self.shapes.tolist():
            buckets = self.low[start:end].astype(np.uint32)
            for bit, plane in enumerate(self.high, start=LOW_BITS):
                bits = np.unpackbits(plane[start // 8 : end // 8 + 1])[start % 8 :][
                    : end - start
                ]
                buckets |= bits.astype(np.uint32) << bit
            yield buckets, _bucket_indices(self.ranks, *shape)[0]
            start = end

    def products(self, weights: np.ndarray, features: list | None = None) -> np.ndarray:
        """Sum each row's token weights for every model, returning a (n_models, n_rows) array.

        Models are processed one at a time because only one weight vector fits in the CPU cache.
        """
        features = features or list(self.features())
        products = np.zeros((len(weights), self.ranks.shape[1]))
        for model_products, model_weights in zip(products, weights):
            for buckets, indices in features:
                model_products += model_weights.take(buckets, mode="wrap").take(
                    indices, mode="wrap"
                )
            np.subtract.at(
                model_products, self.repeats[0], model_weights.take(self.repeats[1])
            )
        return products

    def add_gradient(
        self,
        totals: np.ndarray,
        weights: np.ndarray,
        grad_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Accumulate `grad_fn(products)` into `totals` by model and bucket, and return `products`."""
        features = list(self.features())
        products = self.products(weights, features)
        for total, row_gradients in zip(totals, grad_fn(products)):
            for buckets, indices in features:
                sums = np.zeros(len(buckets))
                np.add.at(sums, indices.astype(np.intp), row_gradients)
                np.add.at(total, buckets.astype(np.intp), sums)
            np.subtract.at(total, self.repeats[1], row_gradients.take(self.repeats[0]))
        return products

    def add_moments(self, totals: np.ndarray) -> None:
        """Add per-row bucket counts and their squares to `totals`, with buckets modulo its width."""
        n_buckets = totals.shape[1]
        n_rows = self.ranks.shape[1]
        by_feature = np.empty((len(self.shapes), n_rows), np.uint32)
        counts = np.zeros(n_buckets)
        for feature_buckets, (buckets, indices) in zip(by_feature, self.features()):
            buckets = buckets - buckets // n_buckets * n_buckets
            indices = indices.astype(np.intp)
            buckets.take(indices, out=feature_buckets, mode="wrap")
            np.add.at(
                counts,
                buckets,
                np.bincount(indices, minlength=len(buckets)).astype(float),
            )
        np.subtract.at(counts, self.repeats[1] % n_buckets, 1.0)
        totals += counts

        # A squared count exceeds the count only when tokens in the same row collide in a bucket.
        duplicate_keys = np.sort(
            self.repeats[0] * n_buckets + self.repeats[1] % n_buckets
        )
        for offset in range(0, n_rows, SORTED_ROWS):
            chunk = by_feature[:, offset : offset + SORTED_ROWS].copy().T.copy()
            chunk.sort(axis=1)
            is_collision = np.zeros(chunk.shape, bool)
            np.equal(chunk[:, 1:], chunk[:, :-1], out=is_collision[:, 1:])
            indices = np.flatnonzero(is_collision)
            keys = (offset + indices // chunk.shape[1]) * n_buckets + chunk.take(
                indices
            )
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, collisions = keys.take(starts), np.diff(
                starts, append=len(keys)
            ).astype(float)
            bounds = np.searchsorted(
                duplicate_keys, np.array([offset, offset + len(chunk)]) * n_buckets
            )
            np.subtract.at(
                collisions, np.searchsorted(keys, duplicate_keys[slice(*bounds)]), 1.0
            )
            np.add.at(
                totals[1],
                chunk.take(indices.take(starts)),
                collisions * (collisions + 1),
            )
