from __future__ import annotations

from collections import Counter

from clickcast.llm.decontamination import find_matches, mark_contaminated
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_doc_id, generate_prose, table

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic word problem written for these tests.
PROBLEM_TEMPLATE = (
    "{} walks {} {} to meet {}. Then {} rides {} {} with {}. How far did {} travel?"
)
ORIGINAL_PROBLEM = PROBLEM_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Bob", 12, "miles", "Alice", "Alice"
)


def embed_in_prose(text: str, seed: int = 0) -> str:
    return f"{generate_prose(50, seed)} {text} {generate_prose(50, seed + 100)}"


def test_reparameterised_questions_match_only_with_consistent_substitutions(
    spark, either_size
):
    texts = [
        ORIGINAL_PROBLEM,
        ORIGINAL_PROBLEM.upper().replace(". ", "\n"),
        PROBLEM_TEMPLATE.format(
            "Zoë", "seven", "km", "Omar", "Omar", "1,200.5", "km", "Zoë", "Zoë"
        ),
        PROBLEM_TEMPLATE.format(
            "Zoë", 1, "meter", "Omar", "Omar", 5, "meters", "Zoë", "Zoë"
        ),
        PROBLEM_TEMPLATE.format("Zoë", 7, "km", "Omar", "Omar", 5, "km", "Zoë", "Kim"),
        PROBLEM_TEMPLATE.format("Zoë", 7, "km", "Zoë", "Zoë", 5, "km", "Zoë", "Zoë"),
        PROBLEM_TEMPLATE.format(
            "Zoë", 7, "km", "Omar", "Omar", 5, "hours", "Zoë", "Zoë"
        ),
        "Alice walks 3 miles to work.",
    ]
    docs = table(spark, [(k, embed_in_prose(text, k)) for k, text in enumerate(texts)])
    actual = collect_by_doc_id(
        mark_contaminated(docs, table(spark, [(4, ORIGINAL_PROBLEM)], ITEMS_SCHEMA))
    )
    assert [actual[k].item_ids for k in range(8)] == [[4]] * 4 + [[]] * 4
    assert [k for k in range(8) if actual[k].contaminated] == [0, 1, 2, 3]
    assert [k for k in range(8) if actual[k].reparameterised] == [2, 3]


def test_handles_short_items_partial_matches_and_numeric_sequences(spark):
    long_text = generate_prose(60, 500)
    question = "name the largest moon of saturn"
    numbers = "1 2 3 4 5 6 7 8"
    items = [(1, question), (2, "yes or no"), (3, long_text), (4, numbers)]
    texts = [
        question,
        "yes or no",
        " ".join(long_text.split()[20:30]),
        "8 6 4 2 9 7 5 3",
        numbers,
    ]
    docs = table(spark, [(k, embed_in_prose(text)) for k, text in enumerate(texts)])
    actual = collect_by_doc_id(
        mark_contaminated(docs, table(spark, items, ITEMS_SCHEMA))
    )
    assert [actual[k].item_ids for k in range(5)] == [[1], [], [3], [], [4]]


def test_shared_preamble_matches_only_one_item(spark):
    preamble = "answer the following question as well as you possibly can"
    items = table(
        spark,
        [(k, f"{preamble} {generate_prose(20, k)}") for k in range(50)],
        ITEMS_SCHEMA,
    )
    matches = find_matches(table(spark, [(1, preamble)]), items).collect()
    assert {row.item_id for row in matches} == {0}


def test_handles_edge_case_rows(spark):
    other_text = generate_prose(20, 600)
    items = [
        (1, ORIGINAL_PROBLEM),
        (1, ORIGINAL_PROBLEM),
        (2, None),
        (3, ""),
        (None, other_text),
        (5, generate_prose(20_000, 6)),
    ]
    contaminated_rows = [
        (1, ORIGINAL_PROBLEM),
        (1, ORIGINAL_PROBLEM),
        (None, ORIGINAL_PROBLEM),
        (2, f"{generate_prose(30_000, 5)} {other_text}"),
    ]
    docs = table(
        spark,
        [
            *contaminated_rows,
            (1, "clean"),
            (None, None),
            (3, "1." * 50_000),
            *EDGE_CASE_ROWS,
        ],
    )
    actual = mark_contaminated(docs, table(spark, items, ITEMS_SCHEMA)).collect()
    assert Counter(
        (row.doc_id, row.text) for row in actual if row.contaminated
    ) == Counter(contaminated_rows)
    assert [row["items"] for row in actual] == ["extra"] * docs.count()
    assert (
        not mark_contaminated(docs, table(spark, [], ITEMS_SCHEMA))
        .filter("contaminated")
        .collect()
    )
    assert (
        mark_contaminated(table(spark, []), table(spark, items, ITEMS_SCHEMA)).collect()
        == []
    )
