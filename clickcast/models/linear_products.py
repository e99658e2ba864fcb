"""Dot products of hashed feature vectors with linear model weights, for models of any size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from clickcast.functions.vectors import to_list_array
from clickcast.models.token_tables import TokenTables
from clickcast.operators.hashing import (
    QuadraticHasher,
    TokenSpec,
    token_specs,
    with_pair_products,
)
from clickcast.operators.joins import salted_join
from clickcast.operators.scaling import Scaler
from clickcast.runtime import get_broadcast_limit, materialize

# Concatenate batches until they reach this many rows, to amortise the work on frequent tokens.
SCORED_TOGETHER = 22_000


def models_per_broadcast(spark: SparkSession, size: int) -> int:
    """Return how many models of `size` weights fit within the broadcast limit (possibly zero)."""
    return get_broadcast_limit(spark) // (8 * size)


def weight_matrix(weights: DataFrame, n_models: int, size: int) -> np.ndarray:
    table = weights.select("model", "slot", "weight").toArrow()
    models, slots, values = (column.to_numpy() for column in table.columns)
    matrix = np.zeros((n_models, size))
    matrix[models, slots] = values
    return matrix


def ablated_products(
    batch: pa.StructArray, hasher: QuadraticHasher, weights: np.ndarray
) -> np.ndarray:
    """Return the batch's dot products: one matrix row per ablated feature, then the baseline.

    Only the terms and tokens that involve the ablated feature are recomputed.
    """
    layout = hasher.layout
    n_numeric = len(hasher.layout.numbers)
    terms = hasher.numeric_terms(batch) * weights[: layout.n_numeric_terms]
    products = terms.sum(axis=1)
    deltas = np.zeros((len(layout.features) + 1, len(batch)))
    deltas[:n_numeric] = (with_pair_products(1 - np.eye(n_numeric)) - 1) @ terms.T
    token_cols = dict(token_specs(layout, hasher.with_crosses))

    def build_spec(feature_id: int, ablated: str | None) -> TokenSpec:
        return feature_id, tuple(
            name for name in token_cols[feature_id] if name != ablated
        )

    specs = sorted(
        {build_spec(k, name) for k in token_cols for name in (None, *token_cols[k])}
    )
    hashed = {
        spec: result[1:]
        for spec, result in zip(specs, hasher.hashed_tokens(batch, specs))
    }

    def get_weights(
        feature_id: int, suffix_ids: list[int], ablated: str | None
    ) -> np.ndarray:
        hashes, *others = (
            np.take(*hashed[build_spec(k, ablated)]) for k in (feature_id, *suffix_ids)
        )
        token_weights = weights[layout.n_numeric_terms :].take(hasher.bucket(hashes))
        for other in others:
            token_weights[hashes == other] = 0
        return token_weights

    for feature_id in token_cols:
        # Tokens end with their feature id, so two can be equal only if one id is a suffix of the
        # other. Such duplicates are counted once, under the shorter id.
        suffixes = {feature_id % 10**n for n in range(1, len(str(feature_id)))}
        suffix_ids = sorted(suffixes & token_cols.keys())
        baseline = get_weights(feature_id, suffix_ids, None)
        products += baseline
        for col in {name for k in (feature_id, *suffix_ids) for name in token_cols[k]}:
            deltas[layout.features.index(col)] += (
                get_weights(feature_id, suffix_ids, col) - baseline
            )
    return products + deltas


class HashedVectors(NamedTuple):
    """A hasher's feature vectors. Without a scaler, numeric inputs must already be standardised."""

    hasher: QuadraticHasher
    scaler: Scaler | None = None

    def products(self, weights: Broadcast) -> Column:
        """Return an array of dot products, one per model, without building the feature vector."""
        hasher, layout = self.hasher, self.hasher.layout

        def score_batch(batch: pa.StructArray) -> pa.ListArray:
            numeric, hashed = np.split(weights.value, [layout.n_numeric_terms], axis=1)
            products = TokenTables.of(batch, hasher).products(hashed)
            terms = hasher.numeric_terms(batch)
            for model_products, model_weights in zip(products, numeric):
                for term, weight in zip(terms.T, model_weights):
                    model_products += term * weight
            return to_list_array(products.T.ravel(), np.full(len(batch), len(products)))

        @arrow_udf("array<double>")
        def multiply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buffer = []
            for batch in batches:
                buffer.append(batch)
                if sum(map(len, buffer)) >= SCORED_TOGETHER:
                    yield score_batch(pa.concat_arrays(buffer))
                    buffer = []
            if buffer:
                yield score_batch(pa.concat_arrays(buffer))

        numeric_cols = layout.numbers
        if self.scaler:
            numeric_cols = [
                self.scaler.scaled(name).alias(name) for name in numeric_cols
            ]
        return multiply(struct(*numeric_cols, *layout.categories))


def with_products(
    rows: DataFrame,
    vectors: Mapping[str, HashedVectors],
    weights: DataFrame,
    n_models: int,
    size: int,
) -> DataFrame:
    """For each named vector, add an array of its dot products with `weights` (model, slot, weight).

    Weights within the broadcast limit are broadcast to avoid a shuffle. Larger ones are joined.
    """
    if n_models > models_per_broadcast(rows.sparkSession, size):
        vector_cols = {
            name: hasher.vector(scaler) for name, (hasher, scaler) in vectors.items()
        }
        return _joined_products(rows, vector_cols, weights, n_models)
    weights_bc = rows.sparkSession.sparkContext.broadcast(
        weight_matrix(weights, n_models, size)
    )
    return rows.withColumns(
        {name: vector.products(weights_bc) for name, vector in vectors.items()}
    )


def _joined_products(
    rows: DataFrame, vectors: Mapping[str, Column], weights: DataFrame, n_models: int
) -> DataFrame:
    model_weights = (
        when(F.col("model") == k, F.col("weight")) for k in range(n_models)
    )
    by_slot = weights.groupBy("slot").agg(
        array(*map(F.sum, model_weights)).alias("weights")
    )
    sums = [F.sum(F.col("value") * F.col("weights")[k]) for k in range(n_models)]
    # Materialize to avoid rehashing the vectors and to keep the row ids stable.
    stored = materialize(
        rows.withColumns({"_row": monotonically_increasing_id(), **vectors})
    )
    result = stored.drop(*vectors)
    for name in vectors:
        exploded = inline(arrays_zip(f"{name}.slots", f"{name}.slot_values"))
        entries = stored.select("_row", exploded.alias("slot", "value"))
        entries = salted_join(entries, by_slot, ["slot"])
        products = entries.groupBy("_row").agg(
            array(*map(zeroifnull, sums)).alias(name)
        )
        result = result.join(products, "_row", "left")
        result = result.withColumn(name, coalesce(name, lit([0.0] * n_models)))
    return result.drop("_row")
