"""Fixed-width feature hashing that requires no vocabulary or shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    col,
    struct,
    unwrap_udt,
)

from clickcast.functions.digests import digest_buckets, md5_digests
from clickcast.functions.tokens import check_bucket_count
from clickcast.functions.vectors import SPARSE_VECTOR, to_sparse_vectors, to_list_array
from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.scaling import Scaler

# Default hash space sizes for the linear and tree models, respectively.
QUADRATIC_BUCKETS = 2**17
DESIGN_SLOTS = 2**16
# Number of features whose tokens are hashed in a single call.
FEATURE_BATCH_SIZE = 20

# (feature id, categorical columns). A token is the column values followed by the feature id.
TokenSpec = tuple[int, tuple[str, ...]]


def hashed_design(
    df: DataFrame, layout: Layout = CLICK_LOG, n_slots: int = DESIGN_SLOTS
) -> DataFrame:
    """Replace the feature columns with ascending hashed `slots` and their non-zero `slot_values`.

    A non-null numeric feature adds its value to its column's slot, and a categorical feature adds
    1 to its level's slot. Missing categorical values form their own level. Collisions are summed.
    """
    hasher = FeatureHasher(
        numFeatures=n_slots, inputCols=list(layout.features), outputCol="_ml"
    )
    hashed_df = hasher.transform(df.fillna("", list(layout.categories)))
    indices = col("_sparse.indices")
    values = col("_sparse.values")
    nonzero_cols = {
        "slots": F.filter(indices, lambda _, i: values[i] != 0),
        "slot_values": array_remove(values, 0.0),
    }
    return (
        hashed_df.withColumn("_sparse", unwrap_udt("_ml"))
        .withColumns(nonzero_cols)
        .drop("_ml", "_sparse", *layout.features)
    )


def batch_texts(
    batch: pa.StructArray, layout: Layout, with_crosses: bool = True
) -> Iterator[tuple[int, pa.DictionaryArray]]:
    """Yield the id and dictionary-encoded UTF-8 values of each categorical feature and cross."""
    columns = {
        name: batch.field(name).cast(pa.large_binary()).fill_null(b"")
        for name in layout.categories
    }
    for name, feature_id in layout.category_ids.items():
        yield feature_id, columns[name].dictionary_encode()
    if with_crosses:
        for feature_id, (left, right) in layout.crosses.items():
            yield feature_id, _concat(columns[left], columns[right]).dictionary_encode()


def _concat(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))


def token_specs(layout: Layout, with_crosses: bool = True) -> list[TokenSpec]:
    category_specs = [
        (feature_id, (name,)) for name, feature_id in layout.category_ids.items()
    ]
    return (
        [*category_specs, *layout.crosses.items()] if with_crosses else category_specs
    )


def batch_tokens(
    batch: pa.StructArray, specs: Iterable[TokenSpec]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each spec, yield one token per distinct value combination and each row's token index."""

    @cache
    def encode_column(name: str) -> tuple[pa.Array, np.ndarray]:
        column = (
            batch.field(name).cast(pa.large_binary()).fill_null(b"").dictionary_encode()
        )
        return column.dictionary, column.indices.to_numpy().astype(np.int64)

    empty_encoding = pa.array([b""], pa.large_binary()), np.zeros(len(batch), np.int64)
    for feature_id, col_names in specs:
        *parts, codes = encode_column(col_names[0]) if col_names else empty_encoding
        for levels, level_codes in map(encode_column, col_names[1:]):
            pairs = pa.array(codes * len(levels) + level_codes).dictionary_encode()
            left_codes, right_codes = np.divmod(
                pairs.dictionary.to_numpy(), len(levels)
            )
            parts = [
                *(part.take(left_codes) for part in parts),
                levels.take(right_codes),
            ]
            codes = pairs.indices.to_numpy()
        yield _concat(*parts, pa.scalar(b"%d" % feature_id, pa.large_binary())), codes


def with_pair_products(values: np.ndarray) -> np.ndarray:
    """Append the squares and pairwise products of each row's values."""
    left, right = np.triu_indices(values.shape[1])
    return np.hstack([values, values[:, left] * values[:, right]])


@dataclass(frozen=True)
class QuadraticHasher:
    """Vectorise numeric features, their pairwise products and hashed categorical token counts.

    The numeric terms occupy the first slots. In the remaining slots, each distinct token in a row
    adds 1 to the bucket given by its MD5 digest modulo `n_buckets`.

    Hashing dominates the cost of a linear model and most tokens repeat, so it runs on Arrow
    batches to hash each token once per batch instead of once per row.
    """

    layout: Layout = CLICK_LOG
    n_buckets: int = QUADRATIC_BUCKETS
    with_crosses: bool = True

    def __post_init__(self) -> None:
        check_bucket_count(self.n_buckets)

    @property
    def size(self) -> int:
        return self.layout.n_numeric_terms + self.n_buckets

    def vector(self, scaler: Scaler | None = None) -> Column:
        """Return a column of sparse feature vectors.

        Without a scaler, numeric features must already be standardised. Missing numeric values
        are imputed with 0, the mean after standardisation.
        """

        @arrow_udf(SPARSE_VECTOR)
        def quadratic_vector(batch: pa.Array) -> pa.Array:
            terms = self.numeric_terms(batch)
            term_slots = np.broadcast_to(
                np.arange(terms.shape[1], dtype=np.int32), terms.shape
            )
            buckets, counts = self._bucket_counts(batch)
            slots = np.hstack([term_slots, buckets + terms.shape[1]])
            return to_sparse_vectors(slots, np.hstack([terms, counts]))

        numeric_cols = self.layout.numbers
        if scaler:
            numeric_cols = [scaler.scaled(name).alias(name) for name in numeric_cols]
        return quadratic_vector(struct(*numeric_cols, *self.layout.categories))

    def bucket_counts(self) -> Column:
        """Return only the hashed token counts, as a sparse vector indexed by bucket."""

        @arrow_udf(SPARSE_VECTOR)
        def count_buckets(batch: pa.Array) -> pa.Array:
            return to_sparse_vectors(*self._bucket_counts(batch))

        return count_buckets(struct(*self.layout.categories))

    def tokens_in(self, buckets: Collection[int]) -> Column:
        """Return an array of each row's distinct tokens that hash to any of the given buckets."""
        target_buckets = np.fromiter(buckets, np.int32)

        @arrow_udf("array<string>")
        def find_tokens(batch: pa.Array) -> pa.Array:
            rows, matched_tokens = [], []
            for tokens, keys, codes in self.hashed_tokens(batch):
                matched_rows = np.flatnonzero(
                    np.isin(self.bucket(keys), target_buckets)[codes]
                )
                rows.append(matched_rows)
                matched_tokens.append(tokens.take(codes[matched_rows]))
            rows = np.concatenate(rows)
            by_row = pa.concat_arrays(matched_tokens).take(
                np.argsort(rows, kind="stable")
            )
            return to_list_array(
                by_row.cast(pa.string()), np.bincount(rows, minlength=len(batch))
            )

        return array_distinct(find_tokens(struct(*self.layout.categories)))

    @property
    def _digest_bits(self) -> int:
        """Number of digest bits that follow the bucket index in a token's 64-bit key."""
        return 64 - self.n_buckets.bit_length()

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._digest_bits).astype(np.int32)

    def _keys(self, tokens: pa.Array) -> np.ndarray:
        digests = md5_digests(tokens)
        bits = self._digest_bits
        return digest_buckets(digests, self.n_buckets) << bits | digests[0] >> (
            64 - bits
        )

    def feature_keys(
        self, features: Mapping[int, Iterable[pa.Array]]
    ) -> list[np.ndarray]:
        """Compute the token keys of each categorical feature or cross from its value arrays."""
        suffixes = (
            pa.scalar(b"%d" % feature_id, pa.large_binary()) for feature_id in features
        )
        tokens = [
            _concat(*parts, suffix)
            for parts, suffix in zip(features.values(), suffixes)
        ]
        end_offsets = np.cumsum([len(arr) for arr in tokens])
        return np.split(self._keys(pa.concat_arrays(tokens)), end_offsets[:-1])

    def hashed_tokens(
        self, batch: pa.StructArray, specs: Iterable[TokenSpec] | None = None
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (tokens, keys, per-row token indices) for each spec, defaulting to all features."""
        if specs is None:
            specs = token_specs(self.layout, self.with_crosses)
        for feature_batch in batched(batch_tokens(batch, specs), FEATURE_BATCH_SIZE):
            tokens, codes = zip(*feature_batch)
            keys = self._keys(pa.concat_arrays(tokens))
            yield from zip(
                tokens, np.split(keys, np.cumsum([len(arr) for arr in tokens])), codes
            )

    def row_buckets(self, batch: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sorted buckets and a mask marking each token's first occurrence."""
        keys = np.array(
            [keys[codes] for _, keys, codes in self.hashed_tokens(batch)], np.uint64
        )
        keys = np.ascontiguousarray(keys.reshape(-1, len(batch)).T)
        keys.sort(axis=1)
        is_first = np.ones(keys.shape, bool)
        is_first[:, 1:] = keys[:, 1:] != keys[:, :-1]
        return self.bucket(keys), is_first

    def _bucket_counts(self, batch: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sorted buckets and their token counts.

        A bucket's count is stored at its first occurrence, and later occurrences are 0. Tokens
        are deduplicated by key, and distinct tokens that collide in a bucket are summed.
        """
        buckets, is_first = self.row_buckets(batch)
        counts = is_first.astype(float)
        rows, positions = np.nonzero(buckets[:, 1:] == buckets[:, :-1])
        for pos in np.unique(positions)[::-1]:
            colliding_rows = rows[positions == pos]
            counts[colliding_rows, pos] += counts[colliding_rows, pos + 1]
            counts[colliding_rows, pos + 1] = 0
        return buckets, counts

    def numeric_terms(self, batch: pa.StructArray) -> np.ndarray:
        values = np.empty((len(batch), len(self.layout.numbers)))
        for i, name in enumerate(self.layout.numbers):
            values[:, i] = batch.field(name).fill_null(0)
        return with_pair_products(values)
