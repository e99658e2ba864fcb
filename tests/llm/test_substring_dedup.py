from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col

from clickcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_doc_id, generate_prose, table

A, B, C = (generate_prose(30, seed) for seed in range(3))


def test_keeps_first_occurrence_of_duplicate_lines(spark, either_size):
    reformatted = A.replace("a", "A").replace(" ", " \t")
    rows = [(1, f"{A}\n{B}\n{A}"), (2, f"{reformatted}\n{C}\n{B}"), (3, f"{A} more")]
    actual = collect_by_doc_id(
        remove_repeated_passages(table(spark, rows), max_unit_words=None)
    )
    assert [actual[k].text for k in (1, 2, 3)] == [f"{A}\n{B}\n", f"{C}\n", f"{A} more"]
    original = rows[1][1].encode()
    assert [original[a:b].decode() for a, b in actual[2].removed_spans] == [
        f"{reformatted}\n",
        B,
    ]


def test_deduplicates_paragraphs_with_custom_rank(spark):
    rows = [(1, f"{A}\n{B}\n\n{C}"), (2, f"{A} {B}"), (3, f"{A}\n{C}")]
    options = {"unit": "paragraph", "max_unit_words": None, "rank": -col("doc_id")}
    actual = collect_by_doc_id(remove_repeated_passages(table(spark, rows), **options))
    assert [actual[k].text for k in (1, 2, 3)] == [C, rows[1][1], rows[2][1]]


def test_detects_every_duplicate_50_word_passage_within_lines(spark):
    rows = []
    passages = [
        generate_prose(50, 1000 + k).replace(".", "." * (k % 2)) for k in range(150)
    ]
    for k in range(3 * len(passages)):
        prefix = generate_prose(k % 40, 2000 + k)
        suffix = generate_prose(k % 7, k)
        rows.append((k, f"{prefix} x{k} {passages[k // 3]} y{k} {suffix}"))
    for k, row in collect_by_doc_id(
        remove_repeated_passages(table(spark, rows))
    ).items():
        original = rows[k][1].encode()
        removed = [original[a:b].decode() for a, b in row.removed_spans]
        if k % 3 == 0:
            assert not removed and row.text == rows[k][1]
        else:
            (removed_text,) = removed
            assert (
                removed_text.strip() in passages[k // 3]
                and len(removed_text.split()) >= 20
            )
            assert row.text == rows[k][1].replace(removed_text, "")
            assert row.removed_bytes == len(removed_text.encode())


def test_handles_edge_case_rows(spark):
    unchanged = [
        *EDGE_CASE_ROWS,
        (1, A),
        (1, A),
        (1, B),
        (3, "Thank you."),
        (4, "Thank you."),
    ]
    duplicates = [(None, A), *((k, B) for k in range(10, 400))]
    actual = remove_repeated_passages(table(spark, unchanged + duplicates)).collect()
    emptied = [(doc_id, "") for doc_id, _ in duplicates]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        unchanged + emptied
    )
    assert {row.spans for row in actual} == {"extra"}
    assert (
        remove_repeated_passages(table(spark, [(1, None)])).first().removed_spans == []
    )
    assert remove_repeated_passages(table(spark, [])).collect() == []
