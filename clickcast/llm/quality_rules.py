"""Line-first cleaning: remove the lines that fail a rule, then judge the document by its loss.

All of it is one projection of built-in functions, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickcast.llm.frames import WORD, let, pack_docs, unpack_docs

SYMBOL = "[#*$%&|<>]"
NOISE = f"{SYMBOL}+|[!?]{{2,}}"
SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
MENU_SEPARATORS = "|>›·•"
# Whole lines that only steer a visitor through a site, and phrases of standard notices.
NAVIGATION_LABEL = (
    r"^\W*(?:home|menu|search|log ?in|log ?out|sign (?:in|up|out)|contact us|about us|read more"
    r"|(?:next|previous)(?: page| post)?|back to top|skip to (?:main )?content)\W*$"
)
BOILERPLATE_PHRASE = (
    "all rights reserved|terms of (?:use|service)|(?:privacy|cookie) policy|uses? (?:of )?cookies"
    "|enable javascript|javascript is (?:disabled|required)|subscribe to our|share this (?:page|on)"
    "|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """The limits of the document rules, then those of the line rules. Shares are percentages."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_share: int = 30
    max_lost_share: int = 50
    max_words_per_menu_entry: int = 4
    max_notice_words: int = 25
    max_noise_share: int = 30
    max_stutter_share: int = 30


def first_failed_line_rule(line: Column, words: Column, rules: QualityRules) -> Column:
    """The name of the first rule that a line fails, or null. Blank lines pass."""
    n_words = size(words)

    def too_many(count: Column, share: int) -> Column:
        return 100 * count.cast("long") > greatest(
            share * n_words.cast("long"), lit(200)
        )

    def is_menu(n_separators: Column) -> Column:
        n_entries = n_separators + 1
        short = n_words - n_separators <= rules.max_words_per_menu_entry * n_entries
        return (n_entries >= 3) & short

    # Looking for bytes is much faster than matching a pattern, and few lines have a separator.
    has_separator = reduce(or_, map(line.contains, MENU_SEPARATORS))
    n_separators = regexp_count(line, lit(f"[{MENU_SEPARATORS}]"))
    is_notice = n_words <= rules.max_notice_words
    stutters = size(F.filter(words, lambda word, k: word == get(words, k + 1)))
    return (
        when(n_words == 0, lit(None))
        .when(has_separator & let(n_separators, is_menu), "navigation")
        .when(is_notice & line.rlike(f"(?i){NAVIGATION_LABEL}"), "navigation")
        .when(is_notice & line.rlike(f"(?i){BOILERPLATE_PHRASE}"), "boilerplate")
        .when(~line.rlike(SENTENCE_END), "no_punctuation")
        .when(too_many(regexp_count(line, lit(NOISE)), rules.max_noise_share), "noise")
        .when(too_many(stutters, rules.max_stutter_share), "stutter")
    )


def _window_hashes(words: Column, width: int) -> Column:
    """For each word, a hash of up to `width` words from there on, made of those of two halves."""
    if width == 1:
        return words
    step = width // 2

    def paired(halves: Column) -> Column:
        return transform(halves, lambda half, k: xxhash64(half, get(halves, k + step)))

    return let(_window_hashes(words, width - step), paired)


def _duplicate_window_starts(windows: Column) -> Column:
    """Of (key, start) structs, the sorted starts whose key another one has too."""

    def starts(ranked: Column) -> Column:
        def has_twin(this: Column, k: Column) -> Column:
            return this["key"].isin(
                get(ranked, k - 1)["key"], get(ranked, k + 1)["key"]
            )

        return sort_array(F.filter(ranked, has_twin)["start"])

    return let(sort_array(windows), starts)


def count_repeated_words(words: Column, width: int) -> Column:
    """How many words lie in a window of `width` words that the text has more than once.

    Hashes clear most windows cheaply, and the rest are compared by their words.
    """

    def keyed(key: Column, start: Column) -> Column:
        return struct(key.alias("key"), start.alias("start"))

    def spelled(start: Column) -> Column:
        return keyed(
            concat_ws(" ", *(get(words, start + k) for k in range(width))), start
        )

    def covered(repeats: Column) -> Column:
        steps = transform(repeats, lambda start, k: get(repeats, k + 1) - start)
        return aggregate(
            steps, lit(0), lambda total, step: total + least(step, lit(width))
        )

    def of_hashes(hashes: Column) -> Column:
        suspects = _duplicate_window_starts(transform(hashes, keyed))
        repeats = _duplicate_window_starts(transform(suspects, spelled))
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(let(repeats, covered))

    return when(size(words) <= width, 0).otherwise(
        let(_window_hashes(words, width), of_hashes)
    )


def _quality_metrics(text: Column, rules: QualityRules) -> Column:
    def of_words(lines: Column, faults: Column, words: Column) -> Column:
        worded = F.filter(lines, lambda line: line.rlike(WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(
                worded, lambda some: size(some) - size(array_distinct(some))
            ),
            "n_repeat_words": count_repeated_words(words, rules.repeat_window),
            "n_removed_lines": size(array_compact(faults)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            sort_array(array_distinct(array_compact(faults))).alias("line_faults"),
            array_join(F.filter(lines, lambda _, k: faults[k].isNull()), "\n").alias(
                "cleaned"
            ),
        )

    def of_lines(lines: Column, line_words: Column) -> Column:
        return let(
            zip_with(
                lines,
                line_words,
                lambda line, words: first_failed_line_rule(line, words, rules),
            ),
            lambda faults: let(
                flatten(line_words), lambda words: of_words(lines, faults, words)
            ),
        )

    return let(
        split(text, "\n"),
        lambda lines: let(
            transform(lines, lambda line: regexp_extract_all(line, lit(WORD), 0)),
            lambda line_words: of_lines(lines, line_words),
        ),
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean every text line by line and decide whether the document is worth keeping.

    Returns the input's columns with `text` cleaned, and these, which replace any of the same name:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`: of the original text.
    - `n_removed_lines`, `line_faults` (the rules that fired) and `lost_chars`.
    - `base_failed`: the original has too few words, or too many in repeated windows.
    - `kept`: it passes that test and lost at most `max_lost_share` of its characters.

    Rows are judged one by one, so ids may be null or repeated, and an empty table gives no rows.
    A null text counts as empty, and both fail. A share exactly at its limit passes.
    """
    original = coalesce("text", lit(""))
    # As a generator the measures are computed once, even if a filter on them follows.
    measured = pack_docs(docs).select(
        "row",
        length(original).cast("long").alias("length"),
        inline(array(_quality_metrics(original, rules))),
    )
    n_words = col("n_words")
    lost = col("length") - length("cleaned")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_share * n_words
    )
    return unpack_docs(
        measured,
        text=col("cleaned"),
        **{
            name: col(name)
            for name in measured.drop("row", "length", "cleaned").columns
        },
        lost_chars=lost,
        base_failed=base_failed,
        kept=~base_failed & (100 * lost <= rules.max_lost_share * col("length")),
    )
