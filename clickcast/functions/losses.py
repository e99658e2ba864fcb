"""Column expressions for probabilities and log loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    format_string,
    greatest,
    lit,
    log,
    log1p,
    raise_error,
    size,
    when,
    zip_with,
)

# Numerical stability constants: the bound on a linear margin, the epsilon applied to probabilities
# of exactly 0 or 1, and the clipping threshold for the cells of a prediction matrix.
MARGIN_BOUND = 20.0
PROBABILITY_EPSILON = 1e-11
MATRIX_CLIP = 1e-15

# Losses equal to this many decimals are treated as tied, so summation order cannot affect ranking.
LOSS_DECIMALS = 9


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clamped_probability(margin: Column) -> Column:
    """Convert a linear margin to a click probability strictly between 0 and 1."""
    return sigmoid(clamp(margin, -MARGIN_BOUND, MARGIN_BOUND))


def is_probability(value: Column) -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return value.isNotNull() & value.between(0.0, 1.0)


def is_finite(value: Column) -> Column:
    return value.isNotNull() & (F.abs(value) < float("inf"))


def log_loss(probability: Column, label: Column) -> Column:
    """Return the log loss of a prediction, or null if it is not a valid probability.

    Only values of exactly 0 or 1 are adjusted by epsilon. Tiny probabilities are not clipped.
    """
    adjusted = (
        when(probability == 0.0, PROBABILITY_EPSILON)
        .when(probability == 1.0, 1.0 - PROBABILITY_EPSILON)
        .when(is_probability(probability), probability)
    )
    return 0.0 - log(when(label == 1, adjusted).otherwise(1.0 - adjusted))


def margin_log_loss(margin: Column, label: Column) -> Column:
    """Return the log loss of `sigmoid(margin)`, numerically stable for any margin."""
    error_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def constant_log_loss(click_rate: Column) -> Column:
    """Return the mean log loss of a baseline that always predicts the click rate."""
    entropy = -click_rate * log(click_rate) - (1.0 - click_rate) * log(1.0 - click_rate)
    return when(click_rate.isin(0.0, 1.0), 0.0).otherwise(entropy)


def matrix_row_loss(actual: Column, predicted: Column) -> Column:
    """Sum the clipped cross-entropy over one row of a prediction matrix.

    Returns null unless both arrays are non-empty, equal in length and contain only finite values.
    """

    def cell_loss(label: Column, prediction: Column) -> Column:
        clipped = clamp(prediction, MATRIX_CLIP, 1.0 - MATRIX_CLIP)
        loss = -(label * log(clipped) + (1.0 - label) * log(1.0 - clipped))
        return when(is_finite(label) & is_finite(prediction), loss)

    # zip_with pads the shorter array with nulls, and one null cell makes the whole sum null.
    total = aggregate(
        zip_with(actual, predicted, cell_loss), lit(0.0), lambda a, b: a + b
    )
    return when(size(actual) > 0, total)


def validate_label(label: Column) -> Column:
    """Cast the label to an integer, failing the job on any value other than 0 or 1."""
    error_message = format_string(
        "labels must be 0 or 1, found %s", label.cast("string")
    )
    return when(label.isin(0, 1), label.cast("int")).otherwise(
        raise_error(error_message)
    )
