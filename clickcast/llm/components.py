"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, struct, when

from clickcast.llm.frames import with_group_totals


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_totals(edges_df, "node", "other", F.min("other").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    bounds_df = by_node.agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    return bounds_df.filter("least < node and least != greatest").count() == 0


def connected_components(
    edges_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return (node, root) for every non-root node, given (node, other) edges.

    The root is the smallest node in its component. Each step is materialised with `checkpoint`.
    There is no limit on node degree.
    """
    node = col("node")
    other = col("other")
    min_neighbour = col("least")
    oriented_edge = [
        greatest(node, other).alias("node"),
        least(node, other).alias("other"),
    ]
    edges_df = checkpoint(
        edges_df.filter(node != other).select(*oriented_edge).distinct()
    )
    while not _is_star_forest(edges_df):
        large_star_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
            other > node
        )
        large_star_df = checkpoint(
            large_star_df.select(
                other.alias("node"), least(node, min_neighbour).alias("other")
            )
        )
        src = when(other == min_neighbour, node).otherwise(other).alias("node")
        edges_df = checkpoint(
            _with_min_neighbour(large_star_df)
            .select(src, min_neighbour.alias("other"))
            .distinct()
        )
    return edges_df.withColumnRenamed("other", "root")
