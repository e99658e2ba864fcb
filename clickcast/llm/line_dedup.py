"""Removal of lines that many documents share, with built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from clickcast.llm.frames import (
    WHITE_SPACE,
    let,
    scratch_tables,
    unpack_docs,
    variant,
    join_doc_results,
    with_group_totals,
)
from clickcast.runtime import materialize


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. For ASCII text `lower` does that much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select("doc_id", variant(), "text").select(
        "doc_id", "variant", posexplode(split("text", "\n")).alias("position", "line")
    )
    key = btrim("line", lit(WHITE_SPACE))
    digest = unhex(md5(_lower_ascii(key))).alias("digest")
    return lines.filter(length(key) >= min_chars).select(
        "doc_id", "variant", "position", digest
    )


def drop_common_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20
) -> DataFrame:
    """Drop each line that `min_docs` or more documents have, except from the last of them.

    Lines are compared without white space at their ends and with A-Z lower-cased. Those with
    fewer than `min_chars` characters always stay. The last document is the one with the largest
    id, and it keeps all its copies of the line. Only digests and positions are grouped.

    Returns the input's columns with `text` reassembled, plus `n_lines` (before dropping) and
    `n_dropped`, which replace any columns of these names.

    Every input row gives one output row. Rows that share an id count as one document. A row with
    a null id counts as none and never keeps a common line. A null or empty text is one empty line
    and stays as it is.
    """
    with scratch_tables(docs.sparkSession, "lines") as store:
        common = with_group_totals(
            store(_hashed_lines(docs, min_chars)),
            "digest",
            "doc_id",
            count_distinct("doc_id").alias("n_docs"),
            F.max("doc_id").alias("keeper"),
            having=col("n_docs") >= min_docs,
        )
        drops = materialize(
            common.filter(~col("doc_id").eqNullSafe(col("keeper")))
            .groupBy("doc_id", "variant")
            .agg(collect_set("position").alias("dropped"))
        )

    def reassemble(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    lines = split("text", "\n")
    untouched = col("dropped").isNull()
    return unpack_docs(
        join_doc_results(docs, drops),
        text=when(untouched, col("text")).otherwise(let(lines, reassemble)),
        n_lines=coalesce(array_size(lines), lit(1)).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )
