"""Expressions over several feature columns at once.

Wide expressions are written as SQL text, which takes one call to the JVM instead of hundreds.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def quoted(name: str) -> str:
    """A column name as it is written in SQL."""
    return f"`{name.replace('`', '``')}`"


def quadratic_terms(names: Sequence[str]) -> Column:
    """An array of the numbers, followed by their squares and pairwise products."""
    numbers = [quoted(name) for name in names]
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(numbers, 2)]
    return expr(f"array({', '.join(numbers + products)})")


def count_true(conditions: Iterable[Column]) -> Column:
    """How many of the conditions hold in a row."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def lookup_by_index(choices: Sequence[str], place: Column) -> Column:
    """The text at a zero-based place, such as the column name that belongs to a feature id."""
    return from_json(lit(json.dumps(choices)), "array<string>")[place]


def integer_array(values: Iterable[int]) -> Column:
    """A bigint array literal, built in one call however long it is."""
    return expr(
        f"cast(array({','.join(f'{value:d}L' for value in values)}) as array<bigint>)"
    )
