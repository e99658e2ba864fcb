from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit

from clickcast.functions import losses


def evaluate(spark, function, *args):
    def to_literal(value):
        return lit(value).cast("array<double>" if isinstance(value, list) else "double")

    return spark.range(1).select(function(*map(to_literal, args))).first()[0]


@pytest.mark.parametrize(
    ("function", "arguments", "expected"),
    [
        (losses.clamped_probability, [1], 0.731058579),
        (losses.clamped_probability, [-100], 2.061153618e-9),
        (losses.clamped_probability, [None], None),
        (losses.log_loss, [0.5, 1], 0.693147),
        (losses.log_loss, [0, 1], 25.328436),
        (losses.log_loss, [1, 0], 25.328436),
        (losses.log_loss, [1e-20, 1], 46.051702),
        (losses.log_loss, [1e-20, 0], 0),
        (losses.log_loss, [math.nan, 1], None),
        (losses.log_loss, [1.5, 1], None),
        (losses.margin_log_loss, [800, 0], 800),
        (losses.margin_log_loss, [800, 1], 0),
        (losses.constant_log_loss, [1], 0),
        (losses.matrix_row_loss, [[1, 0], [0.8, 0.2]], -2 * math.log(0.8)),
        (losses.matrix_row_loss, [[1], [0]], 34.538776),
        (losses.matrix_row_loss, [[1], [0.5, 0.5]], None),
    ],
)
def test_known_values(spark, function, arguments, expected):
    assert evaluate(spark, function, *arguments) == pytest.approx(expected)
