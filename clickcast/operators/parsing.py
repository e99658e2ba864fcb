"""Validate headerless, tab-separated log lines and parse them into typed columns.

Lines are split on tabs only, with no quoting, escaping or trimming. Empty fields are treated as
missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    desc,
    expr,
    format_string,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from clickcast.functions.terms import lookup_by_index, quoted
from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.ordering import number_rows

# Regex patterns for label and numeric fields, and the id of the first line in a test log.
LABEL_PATTERN = "[01]"
NUMBER_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]+)?"
FIRST_TEST_ID = 60_000_000

_OPTIONAL_NUMBER = f"(?:{NUMBER_PATTERN})?"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _fields() -> Column:
    return split("line_text", "\t")


def _typed_fields(names: Sequence[str], dtypes: Sequence[str]) -> list[Column]:
    """Cast the elements of the `_fields` array to named columns, mapping empty strings to null."""
    return [
        expr(f"cast(nullif(_fields[{i}], '') as {dtype}) as {quoted(name)}")
        for i, (name, dtype) in enumerate(zip(names, dtypes, strict=True))
    ]


@dataclass(frozen=True)
class LineFormat:
    """Log line schema: a label if `labelled`, then numeric fields, then categorical fields."""

    labelled: bool
    layout: Layout = CLICK_LOG

    @property
    def names(self) -> tuple[str, ...]:
        return ("label",) * self.labelled + self.layout.features

    def is_well_formed(self) -> Column:
        patterns = (
            [LABEL_PATTERN] * self.labelled
            + [_OPTIONAL_NUMBER] * len(self.layout.numbers)
            + [r"[^\t]*+"] * len(self.layout.categories)
        )
        return _matches(col("line_text"), r"\t".join(patterns))

    def _columns(self, number_type: str) -> list[Column]:
        dtypes = (
            ["int"] * self.labelled
            + [number_type] * len(self.layout.numbers)
            + ["string"] * len(self.layout.categories)
        )
        return _typed_fields(self.names, dtypes)

    def parse(
        self,
        lines: DataFrame,
        keep_cols: Sequence[str] = ("line_pos",),
        number_type: str = "double",
    ) -> DataFrame:
        """Parse well-formed lines into typed rows, dropping malformed ones.

        With `number_type="string"`, numeric fields keep their original text.
        """
        split_df = lines.filter(self.is_well_formed()).select(
            *keep_cols, _fields().alias("_fields")
        )
        return split_df.select(*keep_cols, *self._columns(number_type))

    def parse_all(
        self,
        lines: DataFrame,
        keep_cols: Sequence[str] = ("line_pos",),
        number_type: str = "double",
    ) -> DataFrame:
        """Parse every line and add a `well_formed` flag. Malformed lines have all fields null."""
        split_df = lines.withColumn("well_formed", self.is_well_formed()).withColumn(
            "_fields", when(col("well_formed"), _fields())
        )
        return split_df.select(*keep_cols, "well_formed", *self._columns(number_type))

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return malformed lines with `n_fields` and the first error's `reason` and `bad_field`."""
        fields = col("_fields")
        numeric_fields = F.slice(fields, self.labelled + 1, len(self.layout.numbers))
        is_valid = transform(
            numeric_fields, lambda text: _matches(text, _OPTIONAL_NUMBER)
        )
        bad_number = lookup_by_index(
            self.layout.numbers, array_position(is_valid, False) - 1
        )
        bad_count = size(fields) != len(self.names)
        bad_label = lit(self.labelled) & ~_matches(fields[0], LABEL_PATTERN)
        reason = (
            when(bad_count, "field_count").when(bad_label, "label").otherwise("number")
        )
        bad_field = when(bad_count, None).when(bad_label, "label").otherwise(bad_number)
        return (
            lines.filter(~self.is_well_formed())
            .withColumn("_fields", _fields())
            .withColumns(
                {"n_fields": size(fields), "reason": reason, "bad_field": bad_field}
            )
            .drop("_fields")
        )


LABELLED = LineFormat(labelled=True)
UNLABELLED = LineFormat(labelled=False)


def with_submission_ids(lines: DataFrame, first_id: int = FIRST_TEST_ID) -> DataFrame:
    """Add a sequential `id` to every line in file order, including malformed lines."""
    return number_rows(lines, ["line_pos"], "id", first_id)


def field_count() -> Column:
    return size(_fields()).alias("n_fields")


def infer_width(lines: DataFrame) -> int:
    """Return the most common number of fields per line, choosing the largest on a tie."""
    width_counts = lines.groupBy(field_count()).count()
    most_common = width_counts.orderBy(desc("count"), desc("n_fields")).first()
    return most_common.n_fields if most_common else 1


def _filter_by_field_count(lines: DataFrame, n_fields: int) -> DataFrame:
    pattern = rf"(?:[^\t]*+\t){{{n_fields - 1}}}[^\t]*+"
    return lines.filter(_matches(col("line_text"), pattern)).withColumn(
        "_fields", _fields()
    )


def infer_field_types(lines: DataFrame, n_fields: int) -> DataFrame:
    """Infer the narrowest type that fits all values of each field, naming the fields X1, X2, ...

    Every line with `n_fields` fields is counted, regardless of its contents.
    """
    text = col("text")
    count_cols = ("n_empty", "n_integer", "n_decimal", "n_text")
    type_index = (
        when(text == "", count_cols.index("n_empty"))
        .when(~_matches(text, NUMBER_PATTERN), count_cols.index("n_text"))
        .when(text.contains("."), count_cols.index("n_decimal"))
        .otherwise(count_cols.index("n_integer"))
    )
    values = _filter_by_field_count(lines, n_fields).select(
        posexplode("_fields").alias("place", "text")
    )
    field_positions = lines.sparkSession.range(0, n_fields, 1, 1).toDF("place")
    counts = (
        values.select("place", type_index.alias("kind"))
        .unionByName(field_positions, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            *(
                count_if(col("kind") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
    )
    dtype = (
        when(col("n_text") > 0, "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("n_integer") > 0, "bigint")
        .otherwise("string")
    )
    name = format_string("X%d", col("place") + 1)
    return counts.select(
        name.alias("field_name"), *count_cols, dtype.alias("inferred_type")
    )


def parse_inferred(lines: DataFrame, n_fields: int) -> DataFrame:
    """Parse a log with an unknown schema, using generated column names and inferred types.

    All-digit categorical fields become numeric and lose leading zeros, so jobs use `LineFormat`.
    """
    dtypes = dict(
        infer_field_types(lines, n_fields)
        .select("field_name", "inferred_type")
        .collect()
    )
    names = [f"X{i + 1}" for i in range(n_fields)]
    columns = _typed_fields(names, [dtypes[name] for name in names])
    return _filter_by_field_count(lines, n_fields).select("line_pos", *columns)
