"""Feature ablation: measure a model's log loss with one feature removed at a time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, posexplode_outer

from clickcast.functions.terms import quoted
from clickcast.layout import CLICK_LOG, Layout
from clickcast.runtime import create_local_df

ABLATION_SCHEMA = (
    "feature string, n_blanked bigint, base_logloss double, blanked_logloss double"
)


class AblatedMargins(NamedTuple):
    """A row's margin array (one per ablated feature, then the baseline) and the loss function."""

    margins: Column
    features: Sequence[str]
    loss: Callable[[Column], Column]

    def changes(self, df: DataFrame) -> dict[str, float]:
        """Return the increase in total loss when each feature is ablated."""
        margins = col("_margins")
        n_features = len(self.features)
        variants = (
            df.withColumn("_margins", self.margins)
            .withColumn("_base_loss", self.loss(margins[n_features]))
            .select("*", posexplode_outer(margins).alias("_blank", "_margin"))
        )
        delta = self.loss(col("_margin")) - col("_base_loss")
        sums = variants.groupBy("_blank").agg(F.sum(delta)).collect()
        return {
            self.features[index]: total for index, total in sums if index < n_features
        }


def feature_ablation(
    df: DataFrame,
    with_loss: Callable[[DataFrame], DataFrame],
    used: Collection[str] | None = None,
    layout: Layout = CLICK_LOG,
    ablated: AblatedMargins | None = None,
) -> DataFrame:
    """Return each feature's non-missing count and the mean loss before and after nulling it out.

    `with_loss` adds a `loss` column, and `used` lists the features it depends on. A row is rescored
    only for the used features present in it, and only sums are shuffled. A model that can compute
    all of a row's ablated margins at once can pass `ablated` to avoid copying the row per feature.
    """

    def is_present(name: str) -> str:
        return f"{quoted(name)} " + (
            "is not null" if name in layout.numbers else "!= ''"
        )

    scored = with_loss(df).withColumnRenamed("loss", "base_loss")
    counts = (expr(f"count_if({is_present(name)})") for name in layout.features)
    n_rows, base_loss, *n_present = scored.agg(
        count("*"), avg("base_loss"), *counts
    ).first()

    ids = {
        name: k
        for name, k in layout.feature_ids.items()
        if used is None or name in used
    }
    ids_sql = ", ".join(f"if({is_present(name)}, {k}, null)" for name, k in ids.items())
    masked = {
        name: expr(f"if(_blank = {k}, null, {quoted(name)})") for name, k in ids.items()
    }
    deltas = {}
    if ablated:
        deltas = {
            ids[name]: total
            for name, total in ablated.changes(df).items()
            if name in ids
        }
    elif ids:
        variants = scored.withColumn(
            "_blank", expr(f"explode(array_compact(array({ids_sql})))")
        )
        by_feature = with_loss(variants.withColumns(masked)).groupBy("_blank")
        deltas = dict(by_feature.agg(F.sum(col("loss") - col("base_loss"))).collect())

    records = [
        (
            name,
            n_present[k],
            base_loss,
            base_loss + deltas.get(k, 0) / n_rows if n_rows else None,
        )
        for name, k in layout.feature_ids.items()
    ]
    return create_local_df(df.sparkSession, records, ABLATION_SCHEMA)
