"""Persistence, scoring and diagnostics for a boosted tree ensemble."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    raise_error,
    struct,
    when,
)

from clickcast.functions.losses import is_finite, margin_log_loss
from clickcast.functions.terms import integer_array, lookup_by_index
from clickcast.functions.vectors import to_list_array
from clickcast.layout import CLICK_LOG, Layout
from clickcast.models.trees.nodes import (
    NODE,
    Reader,
    ablation_reader,
    dense_reader,
    required_feature_mask,
    index_cells,
    new_leaves,
    running_margins,
    sparse_reader,
    traverse_tree,
)
from clickcast.runtime import DEFAULT_BROADCAST_BYTES, create_local_df
from clickcast.sources.files import FileSystemClient
from clickcast.sources.tables import TREE_NODES_SCHEMA

# A split on "slot:17" reads slot 17 of the columns `slots` and `slot_values`. Any other feature
# is a column name.
SLOT_PREFIX = "slot:"

# Every task gets the whole ensemble. Its size depends on rounds and depth, not on data volume.
# This many nodes fit within the default broadcast limit, enough for 140 full trees of depth 12.
MAX_NODES = DEFAULT_BROADCAST_BYTES // NODE.itemsize
# The leading underscore makes readers of the node table skip this file.
SETTINGS_FILE = "_settings.json"


class Node(NamedTuple):
    """A row of a saved ensemble: a numeric split, a categorical split or a leaf (no feature)."""

    round_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    category: str | None = None
    missing_left: bool | None = None
    leaf_value: float | None = None


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


class Ensemble:
    """A boosted tree ensemble. A row's margin is the sum of its leaf values across all trees.

    Numeric values exactly equal to `missing` are treated as missing, like nulls.
    """

    def __init__(self, nodes: Iterable[Node] = (), missing: float | None = None):
        self.missing = missing
        self.nodes = sorted(nodes, key=lambda node: (node.round_no, node.node_no))
        self.rounds = sorted({node.round_no for node in self.nodes})
        self.features = sorted({node.feature for node in self.nodes} - {None})
        self._check_shape()

    def _check_shape(self) -> None:
        if len(self.nodes) > MAX_NODES:
            raise ValueError(
                f"over {MAX_NODES} nodes: use ranges of rounds and add their margins"
            )
        present = {(node.round_no, node.node_no) for node in self.nodes}
        splits = [node for node in self.nodes if node.feature is not None]
        required = {(round_no, 1) for round_no in self.rounds}
        required |= {
            (node.round_no, 2 * node.node_no + side)
            for node in splits
            for side in (0, 1)
        }
        if len(present) < len(self.nodes):
            raise ValueError("the ensemble lists a node twice")
        if required - present:
            raise ValueError(
                f"the ensemble lacks (round, node) {min(required - present)}"
            )

    def __add__(self, later: Ensemble) -> Ensemble:
        if self.nodes and self.missing != later.missing:
            raise ValueError(
                f"missing is {self.missing} in some trees, {later.missing} in others"
            )
        return Ensemble(self.nodes + later.nodes, later.missing)

    def up_to(self, round_no: int) -> Ensemble:
        return Ensemble(
            (node for node in self.nodes if node.round_no <= round_no), self.missing
        )

    @property
    def last_round(self) -> int:
        return self.rounds[-1] if self.rounds else 0

    @classmethod
    def from_table(cls, nodes_df: DataFrame, missing: float | None = None) -> Ensemble:
        rows = nodes_df.select(*Node._fields).take(MAX_NODES + 1)
        return cls((Node(*row) for row in rows), missing)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.nodes, TREE_NODES_SCHEMA)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Ensemble:
        fs = FileSystemClient(spark)
        path = f"{model_dir}/{SETTINGS_FILE}"
        settings = fs.read_json(path) if SETTINGS_FILE in fs.names(model_dir) else {}
        return cls.from_table(
            spark.read.schema(TREE_NODES_SCHEMA).parquet(model_dir), **settings
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.to_table(spark).coalesce(1).write.parquet(model_dir)
        FileSystemClient(spark).write_json(
            f"{model_dir}/{SETTINGS_FILE}", {"missing": self.missing}
        )

    def margins(self, rounds: Sequence[int]) -> Column:
        """Return an array column of margins after each given round, traversing each tree once."""
        tree_counts = [bisect_right(self.rounds, round_no) for round_no in rounds]

        def compute_margins(
            trees: list[np.ndarray], reader: Reader, n_rows: int
        ) -> pa.Array:
            stages = running_margins(
                trees[: max(tree_counts, default=0)], reader, n_rows
            )
            return _matrix_to_list_array(np.array(list(stages))[tree_counts].T)

        return self._per_batch(compute_margins, "array<double>")

    def margin(self, base_margin_col: str | None = None) -> Column:
        """Return each row's margin over all trees, offset by `base_margin_col` if given."""
        margin = self.margins([self.last_round])[0] if self.nodes else lit(0.0)
        if base_margin_col is None:
            return margin
        base = col(base_margin_col)
        error = raise_error(lit("base margins must be finite"))
        return when(is_finite(base), base).otherwise(error) + margin

    def blanked_margins(self) -> Column:
        """Return an array column of margins with each of `features` ablated, then the full margin.

        A row traverses a tree again only for features that change its decision path when missing.
        """
        n_features = len(self.features)

        def ablate_features(
            trees: list[np.ndarray], reader: Reader, n_rows: int
        ) -> pa.Array:
            margins = np.zeros(n_rows)
            deltas = np.zeros((n_rows, n_features + 1))
            for tree in trees:
                leaves = traverse_tree(tree, reader, n_rows)
                values = tree["leaf_value"]
                is_required = required_feature_mask(tree, n_features).take(
                    leaves, axis=0
                )
                rows, ablated = np.divmod(
                    np.flatnonzero(is_required), is_required.shape[1]
                )
                alt_leaves = traverse_tree(
                    tree, ablation_reader(reader, rows, ablated), len(rows)
                )
                deltas[rows, ablated] += values.take(alt_leaves) - values.take(
                    leaves.take(rows)
                )
                margins += values.take(leaves)
            return _matrix_to_list_array(margins[:, None] + deltas)

        return self._per_batch(ablate_features, "array<double>")

    def leaf_places(self) -> Column:
        """Return an array column with the index in `nodes` of the row's leaf in each tree."""

        def get_leaf_indices(
            trees: list[np.ndarray], reader: Reader, n_rows: int
        ) -> pa.Array:
            offsets = accumulate(map(len, trees), initial=0)
            indices = [
                offset + traverse_tree(tree, reader, n_rows)
                for offset, tree in zip(offsets, trees)
            ]
            return _matrix_to_list_array(
                np.array(indices, np.int32).reshape(-1, n_rows).T
            )

        return self._per_batch(get_leaf_indices, "array<int>")

    def visits(self) -> Column:
        """Return an array column of total and missing-value split visits for each of `features`."""
        # Rows already at a leaf are counted in an extra last entry, which is discarded.
        n_entries = len(self.features) + 1

        def count_visits(
            trees: list[np.ndarray], reader: Reader, n_rows: int
        ) -> pa.Array:
            counts = np.zeros(n_entries * 2 * n_rows, np.int32)
            rows = np.arange(n_rows)
            for tree in trees:
                offsets = tree["feature"] % n_entries * 2 * n_rows

                def visit(
                    indices: np.ndarray, values: np.ndarray, offsets=offsets
                ) -> None:
                    np.add.at(
                        counts,
                        offsets.take(indices) + np.isnan(values) * n_rows + rows,
                        one,
                    )

                traverse_tree(tree, reader, n_rows, visit)
            present, missing = counts.reshape(n_entries, 2, n_rows)[:-1].transpose(
                1, 2, 0
            )
            fields = [(present + missing).ravel(), missing.ravel()]
            structs = pa.StructArray.from_arrays(fields, ["n_visits", "n_missing"])
            return to_list_array(structs, np.full(n_rows, n_entries - 1))

        one = np.int32(1)
        return self._per_batch(
            count_visits, "array<struct<n_visits: int, n_missing: int>>"
        )

    def _per_batch(
        self,
        batch_fn: Callable[[list[np.ndarray], Reader, int], pa.Array],
        result_type: str,
    ) -> Column:
        """Apply `batch_fn` to Arrow batches containing only the columns used in splits."""
        features, missing = self.features, self.missing
        is_sparse = any(name.startswith(SLOT_PREFIX) for name in features)
        trees, levels = self._compile(is_sparse)

        @arrow_udf(result_type)
        def apply_trees(batch: pa.Array) -> pa.Array:
            if is_sparse:
                split_features = np.concatenate([tree["feature"] for tree in trees])
                cells, entries = index_cells(*batch.flatten(), split_features)
                cells.imag[cells.imag == missing] = np.nan
                return batch_fn(trees, sparse_reader(cells, entries), len(batch))
            columns = [
                _encode_column(batch.field(name), levels[name], missing)
                for name in features
            ]
            return batch_fn(
                trees, dense_reader(np.reshape(columns, (-1, len(batch)))), len(batch)
            )

        inputs = ["slots", "slot_values"] if is_sparse else features or [lit(0)]
        return apply_trees(struct(*inputs))

    def _compile(
        self, is_sparse: bool
    ) -> tuple[list[np.ndarray], dict[str, list[str]]]:
        """Return the trees as node arrays, and each feature's split categories ordered by code."""
        feature_ids = {
            name: int(name.removeprefix(SLOT_PREFIX)) if is_sparse else index
            for index, name in enumerate(self.features)
        }
        codes: dict[str, dict[str, int]] = {name: {} for name in self.features}
        trees = []
        for _, group in groupby(self.nodes, key=lambda node: node.round_no):
            nodes = list(group)
            tree = new_leaves([node.node_no for node in nodes])
            for record, node in zip(tree, nodes):
                if node.feature is None:
                    record["leaf_value"] = node.leaf_value or 0.0
                    continue
                record["feature"] = feature_ids[node.feature]
                record["missing_left"] = bool(node.missing_left)
                if node.category is None:
                    record["value"] = (
                        -np.inf if node.threshold is None else node.threshold
                    )
                else:
                    level_codes = codes[node.feature]
                    record["value"] = level_codes.setdefault(
                        node.category, len(level_codes)
                    )
                    record["equals"] = True
            trees.append(tree)
        return trees, {name: list(level_codes) for name, level_codes in codes.items()}


def _encode_column(
    column: pa.Array, levels: list[str], missing: float | None
) -> np.ndarray:
    """Encode a column as doubles, NaN if missing. Categories map to their `levels` index or -1."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        codes = pc.index_in(column, pa.array(levels, column.type)).fill_null(-1)
        column = pc.if_else(pc.equal(column, ""), None, codes)
        missing = None
    values = column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return values if missing is None else np.where(values == missing, np.nan, values)


def loss_history(ensemble: Ensemble, df: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean log loss after every round for each dataset named in `group_col`."""
    margins_df = df.select(
        group_col, "label", ensemble.margins(ensemble.rounds).alias("margins")
    )
    round_no = (
        integer_array(ensemble.rounds)[col("place")].cast("int").alias("round_no")
    )
    loss = margin_log_loss(col("margin"), col("label"))
    return (
        margins_df.select(
            group_col, "label", posexplode_outer("margins").alias("place", "margin")
        )
        .groupBy(group_col, "place")
        .agg(count("*").alias("n_rows"), avg(loss).alias("logloss"))
        .select(group_col, round_no, "n_rows", "logloss")
        .filter(col("round_no").isNotNull())
    )


def feature_usage(
    ensemble: Ensemble, df: DataFrame, layout: Layout = CLICK_LOG
) -> DataFrame:
    """Count each feature's split nodes, visits, missing-value visits and rows reaching a split."""
    n_nodes = Counter(node.feature for node in ensemble.nodes)
    features_df = create_local_df(
        df.sparkSession,
        [(name, n_nodes[name]) for name in layout.features],
        "feature string, n_nodes bigint",
    )
    usage_df = (
        df.select(ensemble.visits().alias("visits"))
        .select(posexplode_outer("visits").alias("place", "counts"))
        .groupBy("place")
        .agg(
            F.sum("counts.n_visits").alias("n_visits"),
            F.sum("counts.n_missing").alias("n_missing_visits"),
            count_if(col("counts.n_visits") > 0).alias("n_rows"),
        )
        .withColumn("feature", lookup_by_index(ensemble.features, col("place")))
    )
    return features_df.join(usage_df.drop("place"), "feature", "left").fillna(0)
