"""Partition shingle sets into bounded-size shards and select the shard pairs to compare.

In a shard pair, `asking` is the probe shard and `asked` is the shard it searches. Sets already
known to be connected form a `family`, and shards in the same family are never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from clickcast.llm.frames import with_group_totals

NO_FAMILY = 0
# Approximate number of sets per trial shard: the minimum for long sets, the maximum for short ones.
FEWEST_TRIAL_SETS, MOST_TRIAL_SETS = 8, 32


def _shard_by_anchor(
    sets: DataFrame, weight: Column, having: Column | None = None
) -> DataFrame:
    """Hash-partition each anchor's sets into ceil(sum(weight)) shards."""
    n_parts = ceil(F.sum(weight)).alias("n_parts")
    return (
        with_group_totals(sets, "anchor", "digest", n_parts, having=having)
        .withColumn("part", pmod(xxhash64("digest", "anchor"), "n_parts"))
        .withColumn("shard", xxhash64("anchor", "part"))
    )


def assign_shards(
    sets: DataFrame, shard_shingles: int, roots: DataFrame | None = None
) -> DataFrame:
    """Assign each set a `shard` and a `family`, co-locating sets of one anchor if they fit.

    `roots` (node, root) holds the connected components found so far. Each component larger than a
    shard becomes a family with dedicated shards.
    """
    weight = col("n_shingles") / shard_shingles
    family = lit(None).cast("long")
    if roots is not None:
        sets = sets.join(roots, col("doc_id") == col("node"), "left")
        sets = sets.withColumn("root", coalesce("root", "doc_id"))
        sets = with_group_totals(
            sets, "root", "digest", (F.sum(weight) > 1).alias("is_large")
        )
        family = when(col("is_large"), xxhash64("root"))
    keys = {
        "anchor": coalesce(family, "anchor"),
        "family": ifnull(family, lit(NO_FAMILY)),
    }
    return _shard_by_anchor(sets.withColumns(keys), weight)


def candidate_shard_pairs(shards: DataFrame) -> DataFrame:
    """Return the shard pairs that may contain a match, excluding pairs within a family.

    Each shard is joined to the families containing a shingle before it is joined to their shards,
    so pairs within a family are never generated.
    """
    inverted_index = (
        shards.select(
            "family", "shard", "n_probes", posexplode("prefix").alias("at", "shingle")
        )
        .groupBy("shingle", "family", "shard")
        .agg(count("*").alias("n_sets"), expr("any(at < n_probes)").alias("probes"))
    )
    return (
        inverted_index.filter("probes")
        .selectExpr("shingle", "family as own", "shard as asking")
        .join(inverted_index.select("shingle", "family").distinct(), "shingle")
        .filter((col("own") == NO_FAMILY) | (col("own") != col("family")))
        .join(inverted_index, ["shingle", "family"])
        .filter("asking != shard or n_sets > 1")
        .selectExpr("asking", "shard as asked")
        .distinct()
    )


def assign_trial_shards(sets: DataFrame, shard_shingles: int) -> DataFrame:
    """Build small shards of sets that share one of their two smallest shingles with many others.

    A near-duplicate rarely lacks both, so the second shingle connects groups split by the first.
    """
    anchors = array(*(xxhash64(substring("shingles", start, 8)) for start in (1, 9)))
    weight = greatest(col("n_shingles") / shard_shingles, lit(1 / MOST_TRIAL_SETS))
    return _shard_by_anchor(
        sets.drop("prefix").withColumn("anchor", explode(anchors)),
        least(weight, lit(1 / FEWEST_TRIAL_SETS)),
        having=col("n_parts") > 1,
    )


def tree_shard_pairs(shards: DataFrame) -> DataFrame:
    """Pair each shard with its parent in a per-anchor binary tree, in both directions."""
    parent = xxhash64("anchor", shiftright("part", 1))
    to_parent = struct(col("shard").alias("asking"), parent.alias("asked"))
    from_parent = struct(parent.alias("asking"), col("shard").alias("asked"))
    return shards.select(inline(array(to_parent, from_parent))).distinct()
