"""Column expressions for categorical levels, feature crosses and feature hashing."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, expr, md5, substring, zip_with

from clickcast.functions.terms import integer_array, quoted

MAX_BUCKETS = 2**30


def _level_sql(name: str) -> str:
    return f"coalesce(string({quoted(name)}), '')"


def level(name: str) -> Column:
    """Cast a feature to string. Null becomes the empty string, treated as a regular level."""
    return expr(_level_sql(name))


def levels(column_names: Iterable[str]) -> Column:
    return expr(f"array({', '.join(map(_level_sql, column_names))})")


def crosses(values: Column, n_values: int) -> Column:
    """Build feature crosses by concatenating each element with itself and every later element."""
    left_idx, right_idx = map(
        integer_array, zip(*combinations_with_replacement(range(n_values), 2))
    )
    return zip_with(left_idx, right_idx, lambda i, j: concat(values[i], values[j]))


def token(value: Column, feature_id: Column) -> Column:
    """Build the hash input by concatenating the value and its decimal feature id."""
    return concat(value, feature_id.cast("string"))


def check_bucket_count(n_buckets: int) -> None:
    if not 0 < n_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"the bucket count must be in 1..{MAX_BUCKETS}, got {n_buckets}"
        )


def digest_bucket(digest: Column, n_buckets: int) -> Column:
    """Return a hexadecimal MD5 digest, read as a 128-bit integer, modulo `n_buckets`."""
    check_bucket_count(n_buckets)

    def parse_word(start: int) -> Column:
        return conv(substring(digest, start, 8), 16, 10).cast("bigint")

    if 2**32 % n_buckets == 0:
        return (parse_word(25) % n_buckets).cast("int")
    remainder = parse_word(1) % n_buckets
    for start in (9, 17, 25):
        remainder = (remainder * 2**32 + parse_word(start)) % n_buckets
    return remainder.cast("int")


def hash_bucket(value: Column, n_buckets: int) -> Column:
    return digest_bucket(md5(value), n_buckets)
