"""Mean and standard deviation of numeric columns, and z-score standardisation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from clickcast.layout import CLICK_LOG, Layout
from clickcast.operators.reshaping import name_features, number_values

# Sentinel for missing numeric values in matrices that do not support nulls.
MISSING_SENTINEL = -666.0


def summarize_numbers(
    df: DataFrame, group_cols: Sequence[str] = (), layout: Layout = CLICK_LOG
) -> DataFrame:
    """Compute summary statistics per group and numeric column for `running_summaries` to merge.

    The statistics are n, n_missing, mean, squares (sum of squared deviations from the mean),
    low (minimum) and high (maximum).
    """
    number = col("number")
    summary_df = (
        number_values(df, group_cols, layout)
        .groupBy(*group_cols, "feature_id")
        .agg(
            count(number).alias("n"),
            count_if(number.isNull()).alias("n_missing"),
            avg(number).alias("mean"),
            (var_pop(number) * count(number)).alias("squares"),
            F.min(number).alias("low"),
            F.max(number).alias("high"),
        )
    )
    return name_features(summary_df, layout)


def running_summaries(summary_df: DataFrame, order_col: str) -> DataFrame:
    """Merge summaries into cumulative statistics per feature without rescanning the source rows."""
    window = Window.partitionBy("feature").orderBy(order_col)
    # Shift by the first non-null mean to keep deltas small and avoid catastrophic cancellation.
    origin = first("mean", ignorenulls=True).over(window)
    delta = col("mean") - col("origin")
    n = F.sum("n").over(window)
    mean_delta = try_divide(F.sum(col("n") * delta).over(window), n)
    sum_sq = (
        F.sum(col("squares") + col("n") * delta * delta).over(window)
        - n * mean_delta**2
    )
    return summary_df.withColumn("origin", origin).select(
        order_col,
        "feature",
        n.alias("n"),
        (col("origin") + mean_delta).alias("mean"),
        F.abs(sum_sq).alias("squares"),
        F.min("low").over(window).alias("low"),
        F.max("high").over(window).alias("high"),
    )


def finish_moments(summary_df: DataFrame) -> DataFrame:
    """Derive mean, sd_population and sd_sample from summaries. Exact for constant columns."""
    is_constant = col("low") == col("high")
    n = col("n")
    sum_sq = when(is_constant, 0.0).otherwise(col("squares"))
    moment_cols = {
        "mean": when(is_constant, col("low")).otherwise(col("mean")),
        "sd_population": when(n > 0, sqrt(sum_sq / n)),
        "sd_sample": when(n > 1, sqrt(sum_sq / (n - 1))),
    }
    return summary_df.withColumns(moment_cols).drop("squares", "low", "high")


def moments(
    df: DataFrame, group_cols: Sequence[str] = (), layout: Layout = CLICK_LOG
) -> DataFrame:
    """Compute n, n_missing, mean, sd_population and sd_sample per group and numeric column."""
    return finish_moments(summarize_numbers(df, group_cols, layout))


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding (mean, stddev) per numeric column. Undefined statistics are None."""

    statistics: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, layout: Layout = CLICK_LOG, sample: bool = False
    ) -> Scaler:
        """Fit on non-null values, using sample stddev if `sample`, otherwise population stddev."""
        stats = moments(df, layout=layout).collect()
        stddev_col = "sd_sample" if sample else "sd_population"
        defaults = dict.fromkeys(layout.numbers, (None, None))
        return cls(
            defaults | {row.feature: (row.mean, row[stddev_col]) for row in stats}
        )

    @classmethod
    def from_json(cls, data: dict | None) -> Scaler | None:
        """Restore a scaler from its saved `statistics`, or return None if `data` is None."""
        return (
            None
            if data is None
            else cls({name: tuple(pair) for name, pair in data.items()})
        )

    def scaled(self, col_name: str) -> Column:
        """Return (x - mean) / stddev, or 0 if stddev is zero or undefined. Nulls are preserved."""
        mean, stddev = self.statistics[col_name]
        number = col(col_name)
        return (number - mean) / stddev if stddev else when(number.isNotNull(), 0.0)

    def transform(self, df: DataFrame, missing: float | None = None) -> DataFrame:
        """Standardise the numeric columns, then fill nulls with `missing` if provided."""
        scaled_df = df.withColumns(
            {name: self.scaled(name) for name in self.statistics}
        )
        return (
            scaled_df
            if missing is None
            else scaled_df.fillna(missing, list(self.statistics))
        )


def fit_scalers_by_group(
    df: DataFrame, group_col: str, layout: Layout = CLICK_LOG
) -> dict[str, Scaler]:
    """Fit one scaler per group. Intended for a small number of groups, such as dataset splits."""
    scalers: dict[str, Scaler] = {}
    for row in moments(df, [group_col], layout).collect():
        scaler = scalers.setdefault(row[group_col], Scaler({}))
        scaler.statistics[row.feature] = (row.mean, row.sd_population)
    return scalers


def standardize_by_group(
    df: DataFrame,
    group_col: str,
    layout: Layout = CLICK_LOG,
    scalers: dict[str, Scaler] | None = None,
) -> DataFrame:
    """Standardise each group using its own statistics.

    Pass `scalers` from `fit_scalers_by_group` to avoid refitting.
    """
    scalers = scalers or fit_scalers_by_group(df, group_col, layout)

    def scale_column(name: str) -> Column:
        cases = [
            when(col(group_col) == key, scaler.scaled(name))
            for key, scaler in scalers.items()
        ]
        return coalesce(*cases, lit(None).cast("double"))

    return df.withColumns({name: scale_column(name) for name in layout.numbers})


def fill_missing(
    df: DataFrame, value: float = MISSING_SENTINEL, layout: Layout = CLICK_LOG
) -> DataFrame:
    """Convert the numeric columns to double and fill nulls with `value`."""
    fill_value = lit(float(value))
    return df.withColumns({name: coalesce(name, fill_value) for name in layout.numbers})
