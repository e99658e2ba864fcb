"""Deterministic splits, samples, folds and shuffles.

Each row's random key is derived from its id and a seed, so results are independent of row order,
partitioning and retries. Exact sizes are obtained by finding the key at a given rank and using it
as a threshold, which avoids shuffling rows between executors.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from clickcast.functions.losses import validate_label
from clickcast.functions.terms import count_true
from clickcast.operators.ordering import number_rows

DEFAULT_SEED = 1234
TRAIN_SHARE = 0.97

# Bit shifts for radix selection. Each pass extends the key prefix by at most 12 bits.
_PREFIX_SHIFTS = (54, 42, 30, 18, 6, 0)


def random_key(id_column: str, namespace: str, seed: int) -> Column:
    """Return a uniform 64-bit key. Different namespaces give independent keys for the same seed.

    The hash of a single bigint is one-to-one, so distinct ids never collide.
    """
    return xxhash64(lit(f"{namespace}:{seed}"), col(id_column).cast("bigint"))


def random_split(
    rows: DataFrame,
    id_column: str,
    weights: Mapping[str, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a random `split` independently. Defaults to 97% "train" and 3% "valid"."""
    weights = weights or {"train": TRAIN_SHARE, "valid": 1 - TRAIN_SHARE}
    total = sum(weights.values())
    if min(weights.values()) < 0 or total <= 0:
        raise ValueError(
            f"split weights must be non-negative and not all zero, got {weights}"
        )
    random_value = (
        shiftrightunsigned(random_key(id_column, "split", seed), 11) / 2.0**53
    )
    *split_bounds, (last_split, _) = zip(weights, accumulate(weights.values()))
    split_exprs = [
        when(random_value < bound / total, name) for name, bound in split_bounds
    ]
    return rows.withColumn("split", coalesce(*split_exprs, lit(last_split)))


def stratified_split(
    rows: DataFrame,
    id_column: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, with exactly `train_share` of each label in "train", rounding half to even."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"the training share must be in [0, 1], got {train_share}")
    fraction = Fraction(str(train_share))
    key = random_key(id_column, "stratify", seed)
    label = validate_label(col("label"))
    in_train = lit(False)
    for value, (is_selected,) in _lowest_key_conditions(
        rows, key, label, lambda n: [round(fraction * n)]
    ).items():
        in_train |= (label == value) & is_selected
    return rows.withColumn("split", when(in_train, "train").otherwise("valid"))


def assign_folds(
    rows: DataFrame, id_column: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based `fold` column such that fold sizes differ by at most one."""
    key = random_key(id_column, "fold", seed)
    conditions = _lowest_key_conditions(
        rows, key, lit(0), lambda n: [n * k // n_folds for k in range(1, n_folds)]
    )
    return rows.withColumn("fold", count_true(conditions.get(0, [])))


def shuffle_rows(
    rows: DataFrame, id_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `shuffle_pos`, each row's zero-based position in a uniformly random permutation."""
    keyed_df = rows.withColumn("_key", random_key(id_column, "shuffle", seed))
    return number_rows(keyed_df, ["_key"], "shuffle_pos").drop("_key")


def nested_samples(
    rows: DataFrame, id_column: str, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """For each `sample_size`, return that many leading rows in `shuffle_rows` order.

    No sort is required. A sample larger than the input contains every row.
    """
    key = random_key(id_column, "shuffle", seed)
    conditions = _lowest_key_conditions(
        rows, key, lit(0), lambda n: [min(size, n) for size in sizes]
    )
    size_exprs = [
        when(condition, size) for condition, size in zip(conditions.get(0, []), sizes)
    ]
    sample_size = explode(array(*size_exprs).cast("array<int>")).alias("sample_size")
    return rows.select(sample_size, "*").filter(col("sample_size").isNotNull())


def sample_rows(
    rows: DataFrame, id_column: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if there are fewer."""
    return nested_samples(rows, id_column, [size], seed).drop("sample_size")


@dataclass
class _RankSearchState:
    """Radix selection state for the key at `rank` among a stratum's keys that share `prefix`."""

    stratum: Hashable
    rank: int
    prefix: int = 0
    last_key: int | None = None

    @property
    def is_open(self) -> bool:
        return self.rank > 0 and self.last_key is None

    def narrow(self, buckets: Sequence[tuple[int, int]], shift: int) -> None:
        """Narrow the search to the (prefix, size) bucket that contains the target rank.

        The search completes if the target is the last key in that bucket.
        """
        cumulative_counts = list(accumulate(size for _, size in buckets))
        bucket_index = bisect_left(cumulative_counts, self.rank)
        self.prefix, size = buckets[bucket_index]
        self.rank -= cumulative_counts[bucket_index] - size
        if self.rank == size:
            self.last_key = ((self.prefix + 1) << shift) - 1


def _lowest_key_conditions(
    rows: DataFrame,
    key: Column,
    stratum: Column,
    get_ranks: Callable[[int], Sequence[int]],
) -> dict[Hashable, list[Column]]:
    """Build filters matching exactly the k lowest keys per stratum, for k in `get_ranks(size)`."""
    keyed_df = rows.select(stratum.alias("stratum"), key.alias("key"))

    def count_buckets(df: DataFrame, shift: int) -> dict[tuple, list[tuple[int, int]]]:
        counts = df.groupBy("stratum", "prefix", shiftright("key", shift)).count()
        histograms = defaultdict(list)
        for stratum_value, prefix, child_prefix, size in sorted(counts.collect()):
            histograms[stratum_value, prefix].append((child_prefix, size))
        return histograms

    buckets = count_buckets(keyed_df.withColumn("prefix", lit(0)), _PREFIX_SHIFTS[0])
    searches = [
        _RankSearchState(stratum_value, rank)
        for (stratum_value, _), histogram in buckets.items()
        for rank in get_ranks(sum(size for _, size in histogram))
    ]
    for shift, next_shift in zip(_PREFIX_SHIFTS, (*_PREFIX_SHIFTS[1:], None)):
        for search in searches:
            if search.is_open:
                search.narrow(buckets[search.stratum, search.prefix], shift)
        prefixes = [search.prefix for search in searches if search.is_open]
        if not prefixes:
            break
        if next_shift is None:
            raise ValueError("exact sample sizes need ids that are unique")
        prefixed_df = keyed_df.withColumn("prefix", shiftright("key", shift))
        buckets = count_buckets(
            prefixed_df.filter(col("prefix").isin(prefixes)), next_shift
        )

    conditions = defaultdict(list)
    for search in searches:
        is_selected = lit(False) if search.last_key is None else key <= search.last_key
        conditions[search.stratum].append(is_selected)
    return conditions
