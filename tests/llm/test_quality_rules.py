from __future__ import annotations

import random
import re
from collections import Counter

from clickcast.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    generate_prose,
    table,
    split_words,
)


def expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        k + j for k, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def extract_metrics(row) -> tuple:
    counts = (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )
    return *counts, row.base_failed


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "A# ", "\n", "\r"]
    rows = [
        (k, "".join(rng.choices(fragments, k=rng.randint(0, 120)))) for k in range(200)
    ]
    rows += EDGE_CASE_ROWS
    actual = collect_by_doc_id(apply_quality_rules(table(spark, rows)))
    assert [extract_metrics(actual[k]) for k, _ in rows] == [
        expected_base_metrics(text) for _, text in rows
    ]
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_each_rule_removes_only_matching_lines(spark):
    cases = [
        ("Home | News | Contact us.", "navigation"),
        ("Shop > Garden > Tools", "navigation"),
        ("Back to top", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("tags garden tools spade", "no_punctuation"),
        ("BUY!! NOW!! CHEAP!! TOOLS!!", "noise"),
        ("Buy*** now$$$ cheap### tools.", "noise"),
        ("buy buy buy buy now now now.", "stutter"),
        ('She said "it costs $5 & no more." Then she left', None),
        ("这是一句话。", None),
        ("", None),
    ]
    prefix = generate_prose(40, 1)
    suffix = generate_prose(40, 2)
    rows = [(k, f"{prefix}\n{line}\n{suffix}") for k, (line, _) in enumerate(cases)]
    for k, row in collect_by_doc_id(apply_quality_rules(table(spark, rows))).items():
        violation = cases[k][1]
        assert row.kept and row.line_faults == ([violation] if violation else [])
        assert row.text == (f"{prefix}\n{suffix}" if violation else rows[k][1])


def test_keeps_document_when_at_most_half_is_removed(spark):
    prose = generate_prose(40, 3)
    rows = [(k, f"{prose}\n{'x' * (len(prose) - 1 + k)}") for k in (0, 1)]
    actual = collect_by_doc_id(apply_quality_rules(table(spark, rows)))
    assert (actual[0].kept, actual[1].kept, actual[1].base_failed) == (
        True,
        False,
        False,
    )


def test_evaluates_rows_independently_and_preserves_extra_columns(spark):
    rows = [
        (None, generate_prose(30, 4)),
        (1, generate_prose(30, 4)),
        (1, generate_prose(30, 4)),
    ]
    actual = apply_quality_rules(table(spark, rows)).collect()
    assert [(row.kept, row.n_words) for row in actual] == [(True, 30)] * 3
    assert {(row.length, row["row"]) for row in actual} == {("extra", "extra")}
    assert apply_quality_rules(table(spark, [])).collect() == []
