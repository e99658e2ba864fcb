from __future__ import annotations

from collections import Counter

from clickcast.llm.line_dedup import drop_common_lines
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_doc_id, table

LINE = "Twenty characters é."


def test_keeps_common_line_only_in_last_document(spark, either_size):
    short_line = LINE[1:]
    rare_line = "A line that only two documents have."
    rows = [
        (1, f"first\n{LINE}\n{short_line}\n{rare_line}\n{rare_line}\n{LINE}"),
        (2, f" \tTWENTY characters é.\r\n\n{short_line}\n{rare_line}"),
        (3, f"{LINE}\n{short_line}\n{LINE}"),
        (4, LINE.upper()),
        (0, LINE),
    ]
    actual = collect_by_doc_id(drop_common_lines(table(spark, rows)))
    assert {k: (row.text, row.n_lines, row.n_dropped) for k, row in actual.items()} == {
        0: ("", 1, 1),
        1: (f"first\n{short_line}\n{rare_line}\n{rare_line}", 6, 2),
        2: (f"\n{short_line}\n{rare_line}", 4, 1),
        3: (rows[2][1], 3, 0),
        4: (LINE.upper(), 1, 0),
    }


def test_handles_edge_case_rows(spark):
    duplicates = [(7, "A line in three rows with one id.")] * 3
    rows = [
        (None, LINE),
        (1, f"{LINE}\n" * 50_000),
        (2, LINE),
        (2, f"other\n{LINE}"),
        (3, LINE),
    ]
    actual = drop_common_lines(
        table(spark, [*rows, *duplicates, *EDGE_CASE_ROWS])
    ).collect()
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (2, "other"),
        (3, LINE),
        *duplicates,
        *EDGE_CASE_ROWS,
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert {row.dropped for row in actual} == {"extra"}
    assert [row.n_lines for row in actual if row.text is None] == [1]
    assert drop_common_lines(table(spark, [])).collect() == []
