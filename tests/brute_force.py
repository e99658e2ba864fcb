"""Brute-force reference implementations of the feature encoders and training algorithms."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from clickcast.layout import CLICK_LOG, Layout
from clickcast.models.trees.ensemble import Node


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def parse_lines(folder: str, table: str, as_text: bool = False) -> list[dict]:
    """Parse the well-formed lines in file order, assigning the same ids as the jobs do."""
    has_label = table == "train_lines"
    columns = ["label"] * has_label + list(CLICK_LOG.features)
    rows = []
    for rank, line in enumerate(
        sorted(read_rows(folder, table), key=lambda r: r["line_pos"])
    ):
        fields = line["line_text"].split("\t")
        row = dict(zip(columns, fields))
        if len(fields) != len(columns) or row.get("label", "0") not in ("0", "1"):
            continue
        if all(
            re.fullmatch(r"(-?[0-9]{1,18}(\.[0-9]+)?)?", row[n])
            for n in CLICK_LOG.numbers
        ):
            if not as_text:
                row |= {n: float(row[n]) if row[n] else None for n in CLICK_LOG.numbers}
            row["label"] = int(row["label"]) if has_label else None
            row["id"] = line["line_pos"] if has_label else 60_000_000 + rank
            rows.append(row | {"source": table, "file_name": line["file_name"]})
    return rows


def get_labels(rows: list) -> np.ndarray:
    return np.array([row["label"] for row in rows])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(margins) / 2)


def mean_log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    likelihoods = np.where(labels == 1, probabilities, 1 - np.asarray(probabilities))
    return float(-np.log(likelihoods).mean())


def standardize(rows: list[dict], fit_rows: list[dict], ddof: int = 0) -> list[dict]:
    scaled = [dict(row) for row in rows]
    for name in CLICK_LOG.numbers:
        values = np.array(
            [row[name] for row in fit_rows if row[name] is not None], float
        )
        has_variance = len(set(values)) > 1
        mean, std = (
            (values.mean(), values.std(ddof=ddof)) if has_variance else (0, math.inf)
        )
        for row in scaled:
            if row[name] is not None:
                row[name] = (row[name] - mean) / std
    return scaled


def get_categorical_features(
    row: dict, layout: Layout = CLICK_LOG, with_crosses: bool = True
) -> list[tuple]:
    """Return (feature id, value) for each categorical feature and, optionally, feature cross."""
    values = [row[name] or "" for name in layout.categories]
    if with_crosses:
        values += [a + b for a, b in combinations_with_replacement(values, 2)]
    return list(enumerate(values, start=len(layout.numbers)))


def quadratic_vector(
    row: dict,
    layout: Layout = CLICK_LOG,
    n_buckets: int = 2**17,
    with_crosses: bool = True,
) -> dict[int, float]:
    terms = [row[name] or 0.0 for name in layout.numbers]
    terms += [a * b for a, b in combinations_with_replacement(terms, 2)]
    tokens = {
        f"{value}{feature_id}"
        for feature_id, value in get_categorical_features(row, layout, with_crosses)
    }
    digests = (int.from_bytes(hashlib.md5(token.encode()).digest()) for token in tokens)
    counts = Counter(len(terms) + digest % n_buckets for digest in digests)
    return {index: term for index, term in enumerate(terms) if term} | dict(
        sorted(counts.items())
    )


def to_matrix(vectors: list[dict], columns: list) -> np.ndarray:
    column_index = {column: index for index, column in enumerate(columns)}
    matrix = np.zeros((len(vectors), len(columns)))
    for row, vector in zip(matrix, vectors):
        for column in vector.keys() & column_index.keys():
            row[column_index[column]] = vector[column]
    return matrix


def objective(
    matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> float:
    signed_margins = (matrix @ weights) * (1 - 2 * labels)
    scaled_weights = weights * matrix.std(axis=0, ddof=1)
    return float(
        np.logaddexp(0, signed_margins).mean()
        + penalty / 2 * scaled_weights @ scaled_weights
    )


def fit_newton(matrix: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize `objective` with damped Newton steps on the dual coefficients (one per row)."""
    stds = matrix.std(axis=0, ddof=1)
    scale = np.divide(1, stds, out=np.zeros_like(stds), where=stds > 1e-12)
    kernel = (matrix * scale) @ (matrix * scale).T
    n = len(labels)
    alpha = np.zeros(n)
    for _ in range(60):
        p = sigmoid(kernel @ alpha)
        jacobian = (p * (1 - p))[:, None] * kernel + n * penalty * np.eye(n)
        alpha -= 0.5 * np.linalg.solve(jacobian, p - labels + n * penalty * alpha)
    return (matrix.T @ alpha) * scale**2


def onehot_vector(row: dict) -> dict[tuple[int, str], float]:
    values = (
        "" if row[name] is None else str(row[name]) for name in CLICK_LOG.features
    )
    return dict.fromkeys([(-1, ""), *enumerate(values)], 1.0)


def fit_gradient_descent(
    rows: list[dict],
    n_steps: int = 50,
    step_size: float = 10.0,
    tolerance: float = 1e-3,
) -> dict[tuple[int, str], float]:
    vectors = [onehot_vector(row) for row in rows]
    features = sorted(set().union(*vectors))
    matrix = to_matrix(vectors, features)
    labels = get_labels(rows)
    weights = np.eye(1, len(features))[0]
    for t in range(1, n_steps + 1):
        learning_rate = step_size / math.sqrt(t)
        gradient = matrix.T @ (sigmoid(matrix @ weights) - labels) / len(rows)
        prev_weights = weights
        weights = weights * (1 - 1e-6 * learning_rate) - learning_rate * gradient
        if t > 1 and np.linalg.norm(weights - prev_weights) < tolerance * max(
            1, np.linalg.norm(weights)
        ):
            break
    return dict(zip(features, weights))


class SplitCandidates:
    """Columnar view of the rows, used to enumerate and evaluate all candidate tree splits."""

    def __init__(self, rows: list[dict], layout: Layout = CLICK_LOG):
        self.layout, self.n_rows = layout, len(rows)
        self.values = {
            n: np.array([row[n] for row in rows], float) for n in layout.numbers
        }
        self.missing = {n: np.isnan(values) for n, values in self.values.items()}
        for name in layout.categories:
            self.values[name] = np.array([row[name] or "" for row in rows], object)
            self.missing[name] = self.values[name] == ""

    def goes_left(self, node: Node) -> np.ndarray:
        values = self.values[node.feature]
        condition = (
            values < node.threshold
            if node.category is None
            else values == node.category
        )
        return np.where(self.missing[node.feature], node.missing_left, condition)

    def tests(self, row_mask: np.ndarray):
        for name, values in self.values.items():
            for value in sorted(set(values[row_mask & ~self.missing[name]])):
                split = (value, None) if name in self.layout.numbers else (None, value)
                for missing_left in (True, False):
                    yield Node(0, 0, name, *split, missing_left)

    def reach(self, nodes: list[Node]) -> dict[tuple[int, int], np.ndarray]:
        """Return a boolean mask of the rows routed to each (round_no, node_no)."""
        masks = {(node.round_no, 1): np.ones(self.n_rows, bool) for node in nodes}
        for node in sorted(nodes, key=lambda node: node.node_no):
            if node.feature:
                parent_mask = masks[node.round_no, node.node_no]
                left_mask = self.goes_left(node)
                masks[node.round_no, 2 * node.node_no] = parent_mask & left_mask
                masks[node.round_no, 2 * node.node_no + 1] = parent_mask & ~left_mask
        return masks

    def margins(self, nodes: list[Node]) -> np.ndarray:
        masks = self.reach(nodes)
        leaf_values = (
            node.leaf_value * masks[node[:2]] for node in nodes if not node.feature
        )
        return sum(leaf_values, np.zeros(self.n_rows))
