"""Array-based decision trees and vectorised traversal over batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from clickcast.functions.vectors import flatten

# Nodes are sorted by number. The root is 1, and node n has the children 2n and 2n + 1.
# A non-missing value goes left if it is below `value` or, when `equals` is set, equal to it.
NODE = np.dtype(
    [
        ("node_no", np.int64),
        ("feature", np.int64),
        ("value", np.float64),
        ("equals", np.bool_),
        ("missing_left", np.bool_),
        ("gain", np.float64),
        ("g", np.float64),
        ("h", np.float64),
        ("leaf_value", np.float64),
    ]
)
LEAF = -1

# Sparse rows get two sentinel features: one present in every row, and one that pads short rows.
EVERY_ROW = -1
PADDING = 2**53
# Rows per chunk, small enough for intermediate arrays to stay in the CPU cache.
CHUNK_ROWS = 1 << 12

# A reader takes each node's split feature and returns a lookup function. That function maps row
# and node indices to each row's value for its node's feature, or NaN if missing.
Rows = np.ndarray | slice
Reader = Callable[[np.ndarray], Callable[[Rows, np.ndarray], np.ndarray]]


def row_chunks(n_rows: int) -> Iterator[slice]:
    return (slice(start, start + CHUNK_ROWS) for start in range(0, n_rows, CHUNK_ROWS))


def new_leaves(node_nos: np.ndarray | list[int]) -> np.ndarray:
    nodes = np.zeros(len(node_nos), NODE)
    nodes["node_no"] = node_nos
    nodes["feature"] = LEAF
    return nodes


def depth(tree: np.ndarray) -> int:
    """Return the maximum number of splits on a root-to-leaf path."""
    return int(tree["node_no"][-1]).bit_length() - 1


def left_children(tree: np.ndarray) -> np.ndarray:
    """Return each node's left child index (the right child is next). Leaves map to themselves."""
    children = np.searchsorted(tree["node_no"], 2 * tree["node_no"])
    return np.where(tree["feature"] == LEAF, np.arange(len(tree)), children)


def traverse_tree(
    tree: np.ndarray,
    reader: Reader,
    n_rows: int,
    visit: Callable[[np.ndarray, np.ndarray], None] | None = None,
) -> np.ndarray:
    """Return each row's leaf index. `visit` receives the node indices and values at each level."""
    node_indices = np.zeros(n_rows, np.intp)
    if len(tree) == 1:
        return node_indices
    is_split = tree["feature"] != LEAF
    # Values in [low, high) go left. Comparisons with NaN are false, so rows stay at their leaf.
    low = np.where(tree["equals"], tree["value"], np.nan)
    high = np.where(is_split, tree["value"] + tree["equals"], np.nan)
    missing_right = is_split & ~tree["missing_left"]
    children = left_children(tree)
    read = reader(tree["feature"])
    for _ in range(depth(tree)):
        # Filtering to the active rows is only worthwhile once most rows have reached a leaf.
        active_rows = np.flatnonzero(is_split.take(node_indices))
        rows = slice(None) if visit or 3 * len(active_rows) > n_rows else active_rows
        current_nodes = node_indices[rows]
        values = read(rows, current_nodes)
        if visit:
            visit(current_nodes, values)
        goes_right = (values < low.take(current_nodes)) | (
            values >= high.take(current_nodes)
        )
        goes_right |= np.isnan(values) & missing_right.take(current_nodes)
        node_indices[rows] = children.take(current_nodes) + goes_right
    return node_indices


def running_margins(
    trees: list[np.ndarray], reader: Reader, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield the initial zero margins, then the cumulative margins after each tree."""
    margins = np.zeros(n_rows)
    yield margins
    for tree in trees:
        margins = margins + tree["leaf_value"].take(traverse_tree(tree, reader, n_rows))
        yield margins


def required_feature_mask(tree: np.ndarray, n_features: int) -> np.ndarray:
    """Return a (node, feature) mask of the features that must be non-missing to reach each node."""
    parents = np.searchsorted(tree["node_no"], tree["node_no"] // 2)
    needs_value = (tree["node_no"] % 2 == tree["missing_left"][parents]) & (
        tree["node_no"] > 1
    )
    mask = np.zeros((len(tree), max(n_features, 1)), bool)
    ancestors = np.arange(len(tree))
    for _ in range(depth(tree)):
        nodes = np.flatnonzero(needs_value[ancestors])
        ancestors = parents[ancestors]
        mask[nodes, tree["feature"][ancestors[nodes]]] = True
    return mask


def ablation_reader(
    base_reader: Reader, row_indices: np.ndarray, ablated: np.ndarray
) -> Reader:
    """Read `row_indices` from `base_reader`, treating each row's `ablated` feature as missing."""

    def reader(features: np.ndarray) -> Callable[[Rows, np.ndarray], np.ndarray]:
        read = base_reader(features)
        return lambda rows, nodes: np.where(
            features.take(nodes) == ablated[rows],
            np.nan,
            read(row_indices[rows], nodes),
        )

    return reader


def dense_reader(columns: np.ndarray) -> Reader:
    """Build a reader for a dense matrix of shape (n_features, n_rows)."""
    n_rows = columns.shape[1]
    row_indices = np.arange(n_rows)

    def reader(features: np.ndarray) -> Callable[[Rows, np.ndarray], np.ndarray]:
        offsets = np.maximum(features, 0) * n_rows
        return lambda rows, nodes: columns.take(offsets.take(nodes) + row_indices[rows])

    return reader


def composite_key(major: np.ndarray | float, minor: np.ndarray | float) -> np.ndarray:
    """Pack two numbers into a complex key, which NumPy sorts and searches by real part first."""
    keys = np.empty(np.broadcast(major, minor).shape, np.complex128)
    keys.real, keys.imag = major, minor
    return keys


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique keys and inverse indices, deduplicating by hash to shrink the sort."""
    raw = pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys)]
    )
    encoded = raw.dictionary_encode()
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1], keys.dtype, len(encoded.dictionary)
    )
    sorted_keys, inverse = np.unique(distinct, return_inverse=True)
    return sorted_keys, inverse.take(encoded.indices.to_numpy())


def index_cells(
    slots: pa.ListArray,
    values: pa.ListArray,
    feature_subset: np.ndarray | None = None,
    bin_edges: np.ndarray | None = None,
    preserve_positions: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode sparse rows as sorted distinct (feature, value) cells and a matrix of cell ids.

    The matrix has one column per input row. If given, `feature_subset` filters the features, and
    values are rounded down to their feature's `bin_edges`. With `preserve_positions`, dropped
    entries are replaced by padding.
    """
    rows, features = flatten(slots)
    keys = composite_key(features, flatten(values)[1])
    selected = ~np.isnan(keys) & (
        feature_subset is None or np.isin(features, feature_subset)
    )
    cells, cell_ids = _factorize_keys(np.r_[EVERY_ROW, PADDING, keys[selected]])
    if bin_edges is not None and len(bin_edges):
        lower = bin_edges[np.maximum(np.searchsorted(bin_edges, cells, "right") - 1, 0)]
        binned = np.where(
            (lower.real == cells.real) & (lower.imag <= cells.imag), lower, cells
        )
        cells, inverse = np.unique(binned, return_inverse=True)
        cell_ids = inverse[cell_ids]

    if not preserve_positions:
        rows, selected = rows[selected], slice(None)
    lengths = np.bincount(rows, minlength=len(slots))
    positions = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows] + 1
    entries = np.full(
        (lengths.max() + 1, len(slots)), cell_ids[1], np.min_scalar_type(len(cells))
    )
    entries[0] = cell_ids[0]
    entries[positions[selected], rows[selected]] = cell_ids[2:]
    return cells, entries


def sparse_reader(cells: np.ndarray, entries: np.ndarray) -> Reader:
    """Build a reader for the output of `index_cells`. Features absent from a row are missing."""
    cell_features = cells.real.copy()
    cell_values = cells.imag.copy()

    def reader(features: np.ndarray) -> Callable[[Rows, np.ndarray], np.ndarray]:
        starts = np.searchsorted(cell_features, features, "left").astype(entries.dtype)
        ends = np.searchsorted(cell_features, features, "right").astype(entries.dtype)

        def read(rows: Rows, nodes: np.ndarray) -> np.ndarray:
            # Unsigned subtraction wraps, so the minimum finds the row's first cell id >= `start`.
            start = starts.take(nodes)
            selected = (
                entries[:, rows]
                if isinstance(rows, slice)
                else entries.take(rows, axis=1)
            )
            cell_ids = start.copy()
            for chunk in row_chunks(len(start)):
                cell_ids[chunk] += (selected[:, chunk] - start[chunk]).min(axis=0)
            is_present = (cell_ids >= start) & (cell_ids < ends.take(nodes))
            return np.where(is_present, cell_values.take(cell_ids), np.nan)

        return read

    return reader
