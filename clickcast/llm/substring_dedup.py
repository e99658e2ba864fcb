"""Deduplicate passages by hashing lines or paragraphs.

Texts are split into units, the normalised units are hashed, and the digests are grouped across the
corpus. The earliest occurrence of each digest is kept and the rest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from clickcast.llm.batches import Words, lengths_to_offsets, slice_batches
from clickcast.llm.frames import (
    let,
    scratch_tables,
    unpack_docs,
    variant,
    sanitized_text,
    join_doc_results,
)
from clickcast.runtime import materialize, get_shuffle_partitions

# Minimum number of line feeds between two words that marks a unit boundary.
LINE_FEEDS = {"line": 1, "paragraph": 2}
POSITION_BITS = np.uint64(32)


def _unit_ends(words: Words, line_feeds: int, max_words: int | None) -> np.ndarray:
    """Return the exclusive end of each unit as a word index."""
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    is_end = np.bincount(line_breaks, minlength=len(words.hashes) + 1) >= line_feeds
    is_end[lengths_to_offsets(words.counts)] = True
    is_end = is_end[1:]
    if max_words and len(is_end) >= max_words:
        # Content-defined chunking: split after the lowest-cost word in each `max_words` window.
        # Boundaries depend only on nearby words, so a passage splits the same wherever it appears.
        ends_sentence = np.isin(words.data[words.ends - 1], list(b".!?"))
        cost = words.hashes >> np.where(ends_sentence, 48, 33).astype(np.uint64)
        cost = np.where(is_end, 0, cost + 1) << POSITION_BITS | np.arange(
            len(cost), dtype=np.uint64
        )
        window_min = cost[: len(cost) - max_words + 1].copy()
        for k in range(1, max_words):
            np.minimum(window_min, cost[k : k + len(window_min)], out=window_min)
        is_end[window_min.astype(np.uint32)] = True
    return np.flatnonzero(is_end) + 1


def _hash_units(
    batch: pa.RecordBatch, line_feeds: int, min_words: int, max_words: int | None
) -> pa.RecordBatch:
    """Return one row per unit with its digest, byte offsets and all input columns except `text`."""
    words = Words(batch["text"])
    bounds = np.append(0, _unit_ends(words, line_feeds, max_words))
    text_ends = np.cumsum(words.counts)
    starts = bounds[:-1]
    rows = np.searchsorted(text_ends, starts, "right")
    long_enough = starts + min_words <= text_ends[rows]
    starts, rows = starts[long_enough], rows[long_enough]
    ends = bounds[np.searchsorted(bounds, starts + min_words)]

    hashes = memoryview(words.hashes)
    digests = [
        xxhash.xxh3_128_digest(hashes[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    # Include trailing whitespace in each unit so that adjacent units are contiguous.
    next_word_offsets = np.append(words.starts, len(words.data))[ends]
    end_offsets = np.minimum(next_word_offsets, words.text_starts[rows + 1] - 1)
    text_offsets = words.text_starts[rows]
    return (
        batch.drop_columns("text")
        .take(rows)
        .append_column("digest", pa.array(digests, pa.binary()))
        .append_column(
            "start", pa.array(words.starts[starts] - text_offsets, pa.int32())
        )
        .append_column("end", pa.array(end_offsets - text_offsets, pa.int32()))
    )


def _duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return all but the earliest occurrence of each digest.

    To limit skew, occurrences are first ranked within salt buckets, so the task that does the final
    ranking receives at most one document per salt.
    """
    order = [asc_nulls_last("rank"), asc_nulls_last("doc_id"), "variant", "start"]
    salt = pmod(
        xxhash64("doc_id", "variant"), lit(get_shuffle_partitions(units.sparkSession))
    )

    def is_duplicate_in(group: Column) -> Column:
        return F.rank().over(Window.partitionBy("digest", group).orderBy(*order)) > 1

    # Known duplicates stay salted to avoid skew; only each salt's earliest rows are regrouped.
    is_duplicate = col("lost")
    ranked = units.withColumn("lost", is_duplicate_in(salt))
    ranked = ranked.withColumn(
        "lost", is_duplicate | is_duplicate_in(when(is_duplicate, salt))
    )
    return ranked.filter(is_duplicate).select("doc_id", "variant", "start", "end")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    window = Window.partitionBy("doc_id", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = coalesce(col("start") > prev_max_end, lit(True))
    return (
        spans.withColumn("opening", when(is_new_span, col("start")))
        .withColumn("start", F.max("opening").over(window))
        .groupBy("doc_id", "variant", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id", "variant")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def get_text_before_span(k: Column) -> Column:
        start = coalesce(get(spans, k - 1)["end"], lit(0))
        end = coalesce(get(spans, k)["start"], length(data))
        return substring(data, start + 1, end - start).cast("string")

    return array_join(
        transform(sequence(lit(0), size(spans)), get_text_before_span), ""
    )


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 20,
    max_unit_words: int | None = 15,
    rank: Column | None = None,
) -> DataFrame:
    """Remove every line or paragraph that occurs earlier in the same or another document.

    Units are compared as word sequences with A-Z lower-cased. Occurrences are ordered by `rank`,
    then id, then offset. Two parameters control the unit size:

    - A unit with fewer than `min_words` words is extended with the following units until it reaches
      that length, so that short common phrases are not treated as duplicates.
    - A passage embedded in the middle of a line would not match any whole line. Units are therefore
      split into content-defined chunks of at most `max_unit_words`, preferably at sentence ends.
      Every duplicate of `min_words + 2 * max_unit_words` words is then detected, except for up to
      `max_unit_words` at either end. If None, only whole units are compared.

    Returns the input columns with `text` deduplicated, plus `removed_bytes` and `removed_spans`,
    which overwrite any columns of the same name. Spans are [start, end) offsets into the original
    UTF-8 bytes.

    Each input row produces one output row. Rows with the same id, rank and text tie and have the
    same passages removed. Null ranks and ids sort last. Null and empty texts are left unchanged.
    """
    line_feeds = LINE_FEEDS[unit]
    rank_col = (lit(0) if rank is None else rank).alias("rank")
    texts = docs.select("doc_id", variant(), rank_col, sanitized_text())
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, digest binary, start int, end int"

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _hash_units(batch, line_feeds, min_words, max_unit_words)

    with scratch_tables(docs.sparkSession, "passages") as store:
        duplicates = store(_duplicate_occurrences(texts.mapInArrow(hash_units, schema)))
        removed_spans = materialize(_merge_spans(duplicates))

    spans = coalesce("spans", array())
    cleaned = let(
        make_valid_utf8("text").cast("binary"), lambda data: _remove_spans(data, spans)
    )
    return unpack_docs(
        join_doc_results(docs, removed_spans),
        text=when(size(spans) == 0, col("text")).otherwise(cleaned),
        removed_bytes=aggregate(
            spans, lit(0), lambda n, span: n + span["end"] - span["start"]
        ),
        removed_spans=spans,
    )
