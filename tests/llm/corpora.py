"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickcast.runtime import create_local_df

SYLLABLES = "ba do fi gu ka le mo nu pa ri so tu ve wa xi zo é ü".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row variant salt digest key start end position line count place rank words width found_id
    items spans dropped cell shard weight node length kept n_words score label payload last
""".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(n_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate one line of random sentences in which no word 5-gram is likely to repeat."""
    rng = random.Random(seed)
    words = []
    at_sentence_boundary = True
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = i == n_words - 1 or rng.random() < 0.1
        words.append(word + "." * at_sentence_boundary)
    return " ".join(words)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER if lower else {})
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "one"),
    (9005, "ÉCOLE école İ 字字 \U0001f600 \x00 a\x00 a b\x1cc\x85d"),
    (9006, "x" * 70_000 + " " + "x" * 70_000 + "y"),
    (9007, "\n".join(generate_prose(300, 9000 + k) for k in range(100))),
    (-5, generate_prose(30, 77)),
]


def table(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_local_df(spark, rows, schema)
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
