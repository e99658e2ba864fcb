"""Build vocabularies of the feature values seen in training, and look up rows against them.

A vocabulary grows with the data, so it is stored as a DataFrame. The most frequent entries are
broadcast, up to the broadcast size limit, and the rest are resolved with a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    map_from_entries,
    octet_length,
    struct,
    zip_with,
)
from pyspark.sql.types import ArrayType

from clickcast.functions.terms import integer_array, quoted
from clickcast.functions.tokens import levels
from clickcast.functions.vectors import to_list_array
from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.joins import salted_join
from clickcast.operators.ordering import number_rows
from clickcast.operators.reshaping import feature_values, name_features
from clickcast.runtime import get_broadcast_limit, create_local_df, materialize

FEATURE_VALUE_KEY = ["feature_id", "value"]

# Size of each entry in a broadcast table, excluding its value string.
ENTRY_OVERHEAD_BYTES = 56


def count_values(df: DataFrame, feature_ids: Mapping[str, int]) -> DataFrame:
    """Return each distinct (feature_id, value) pair with its row count, `n_rows`."""
    return (
        feature_values(df, feature_ids)
        .groupBy(*FEATURE_VALUE_KEY)
        .agg(count("*").alias("n_rows"))
    )


def _lookup_indices(index: pd.Index, values: pa.Array) -> pa.Array:
    """Return each value's position in `index`, or null. Each distinct value is looked up once."""
    encoded = values.dictionary_encode()
    positions = index.get_indexer(
        pd.Index(encoded.dictionary.to_numpy(zero_copy_only=False), object)
    )
    return pa.array(positions, mask=positions < 0).take(encoded.indices)


class Vocabulary:
    """Lookup table of stored `entries`, unique on (feature_id, value).

    Each entry has an `n_rows` count and may have additional columns.
    """

    def __init__(self, entries: DataFrame, feature_ids: Mapping[str, int]):
        self.entries = entries
        self.feature_ids = feature_ids
        self._broadcasts: dict[str, Broadcast] = {}

    @classmethod
    def numbered(
        cls, counts_df: DataFrame, feature_ids: Mapping[str, int]
    ) -> Vocabulary:
        """Build a vocabulary with a zero-based `idx`, sorted by feature and Unicode code point."""
        return cls(number_rows(counts_df, FEATURE_VALUE_KEY, "idx"), feature_ids)

    @cached_property
    def _tiers(self) -> list[Row]:
        """Entry count and size in bytes per log2 bucket of `n_rows`, most frequent first."""
        tier = length(F.bin("n_rows")).alias("tier")
        tiers_df = self.entries.groupBy(tier).agg(
            F.min("n_rows").alias("min_rows"),
            count("*").alias("n_entries"),
            F.sum(octet_length("value") + ENTRY_OVERHEAD_BYTES).alias("n_bytes"),
        )
        return sorted(tiers_df.collect(), reverse=True)

    @property
    def size(self) -> int:
        return sum(tier.n_entries for tier in self._tiers)

    def look_up(
        self, df: DataFrame, keys: Sequence[str], entry_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col`, an array of each feature's matching `entry_col` (null if unseen).

        `keys` must uniquely identify a row. No shuffle is needed if the whole vocabulary can be
        broadcast.
        """
        remaining_bytes = get_broadcast_limit(df.sparkSession)
        is_frequent = is_missing = col("value") == ""
        for tier in self._tiers:
            remaining_bytes -= tier.n_bytes
            if remaining_bytes >= 0:
                is_frequent = is_missing | (col("n_rows") >= tier.min_rows)
        frequent_df = self.entries.where(is_frequent)
        rare_df = self.entries.where(~is_frequent)
        enriched_df = df.withColumn(
            output_col, self._broadcast_lookup(frequent_df, entry_col)
        )
        if remaining_bytes >= 0:
            return enriched_df

        # Shuffle only the values that the broadcast lookup missed, and the rows containing them.
        enriched_df = materialize(enriched_df)
        feature_ids = integer_array(self.feature_ids.values()).cast("array<int>")
        values = levels(self.feature_ids).alias("value")
        cells = arrays_zip(
            feature_ids.alias("feature_id"), values, col(output_col).alias("hit")
        )
        unresolved = F.filter(
            cells, lambda cell: cell["hit"].isNull() & (cell["value"] != "")
        )
        unresolved_df = enriched_df.select(*keys, inline(unresolved)).drop("hit")
        rare_matches_df = (
            salted_join(unresolved_df, rare_df.hint("merge"), FEATURE_VALUE_KEY)
            .groupBy(*keys)
            .agg(
                map_from_entries(collect_list(struct("feature_id", entry_col))).alias(
                    "_rare"
                )
            )
        )
        merged = zip_with(
            output_col, feature_ids, lambda hit, fid: coalesce(hit, col("_rare")[fid])
        )
        is_resolved = F.size(unresolved) == 0
        joined_df = enriched_df.where(~is_resolved).join(
            rare_matches_df, list(keys), "left"
        )
        return enriched_df.where(is_resolved).unionByName(
            joined_df.withColumn(output_col, merged).drop("_rare")
        )

    def _broadcast_lookup(self, frequent_df: DataFrame, entry_col: str) -> Column:
        """Look up all of a row's features in one UDF, avoiding the regrouping a join would need."""
        if entry_col not in self._broadcasts:
            entries = frequent_df.select(*FEATURE_VALUE_KEY, entry_col).toArrow()
            tables = [
                entries.filter(pc.field("feature_id") == fid)
                for fid in self.feature_ids.values()
            ]
            self._broadcasts[entry_col] = (
                frequent_df.sparkSession.sparkContext.broadcast(tables)
            )
        broadcast_tables = self._broadcasts[entry_col]
        n_features = len(self.feature_ids)

        @arrow_udf(ArrayType(frequent_df.schema[entry_col].dataType))
        def find_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Each index builds its hash table once and reuses it for all batches in the task.
            indexes = [
                pd.Index(table["value"].to_numpy(), object)
                for table in broadcast_tables.value
            ]
            for batch in batches:
                matches = [
                    table[entry_col].take(
                        _lookup_indices(index, pc.list_element(batch, position))
                    )
                    for position, (table, index) in enumerate(
                        zip(broadcast_tables.value, indexes)
                    )
                ]
                by_feature = pa.concat_arrays(
                    [values.combine_chunks() for values in matches]
                )
                row_major_order = (
                    np.arange(len(by_feature)).reshape(n_features, -1).T.ravel()
                )
                yield to_list_array(
                    by_feature.take(row_major_order), np.full(len(batch), n_features)
                )

        return find_entries(levels(self.feature_ids))


def count_levels(df: DataFrame, layout: Layout = CLICK_LOG) -> DataFrame:
    """Count the rows for each non-empty value of the categorical columns."""
    return count_values(df, layout.category_ids).where(col("value") != "")


def fit_levels(df: DataFrame, layout: Layout = CLICK_LOG) -> Vocabulary:
    return Vocabulary(materialize(count_levels(df, layout)), layout.category_ids)


def get_distinct_levels(df: DataFrame, layout: Layout = CLICK_LOG) -> DataFrame:
    """Return distinct (feature, level) pairs, including the missing level '' for every feature."""
    missing_levels_df = create_local_df(
        df.sparkSession,
        [(feature_id, "") for feature_id in layout.category_ids.values()],
        "feature_id int, value string",
    )
    levels_df = (
        count_levels(df, layout)
        .select(*FEATURE_VALUE_KEY)
        .unionByName(missing_levels_df)
    )
    return name_features(levels_df, layout).withColumnRenamed("value", "level")


def mask_unseen(
    df: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Replace null and unseen categorical values with '', and count unseen ones in `n_masked`."""
    masked_cols = {
        name: expr(f"if(_known[{position}] is null, '', {quoted(name)})")
        for position, name in enumerate(vocabulary.feature_ids)
    }
    n_present = F.size(array_remove(levels(vocabulary.feature_ids), ""))
    return (
        vocabulary.look_up(df, keys, "n_rows", "_known")
        .withColumns(
            {**masked_cols, "n_masked": n_present - F.size(array_compact("_known"))}
        )
        .drop("_known")
    )
