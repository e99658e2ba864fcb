"""The logistic loss and its derivatives on NumPy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np


def probabilities(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margins))


def losses(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, np.where(labels == 1, -margins, margins))


def derivatives(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Two lines with each row's first and second derivative of the loss by its margin."""
    p = probabilities(margins)
    return np.array([p - labels, p * (1.0 - p)])
