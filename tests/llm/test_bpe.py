from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from clickcast.llm import bpe
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose, table

VOCABULARY_PATH = str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
OURS = bpe.Tokenizer(VOCABULARY_PATH)
LIBRARY = tokenizers.Tokenizer.from_file(VOCABULARY_PATH)
PIECES = [
    "a",
    "the",
    " ",
    "\n",
    "\t",
    "'s",
    "'ll",
    "'",
    "12",
    *"0!=é字\U0001f600",
    "<|endoftext|>",
]


def expected(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(text: str, chunk_size: int) -> list[int]:
    return OURS.concatenate(
        [OURS.encode(chunk) for chunk in bpe.bisect_text(text, chunk_size)]
    ).tolist()


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(PIECES), st.sampled_from([1, 2, 3, 701]))),
    st.integers(20, 900),
)
def test_chunked_encoding_matches_full_text_encoding(runs, chunk_size):
    text = "".join(piece * n_repeats for piece, n_repeats in runs) * 3
    assert encode_in_chunks(text, chunk_size) == expected(text)


@pytest.mark.parametrize(
    "piece", ["a", "ab", "\n", " ", "0", "字", "'s", "<|endoftext|>", "a b\n"]
)
def test_encodes_long_runs_across_chunk_boundaries(piece):
    text = "x" + piece * 5003
    assert encode_in_chunks(text, 1500) == expected(text)


def test_encodes_whitespace_runs_of_any_length():
    for length in [*range(1, 200), 1_100_000]:
        text = "a" + "\n" * length + "b" + " " * (length % 200)
        assert OURS.encode(text).tolist() == expected(text)


def test_encode_and_decode_match_reference_for_entire_vocabulary():
    texts = LIBRARY.decode_batch([[k] for k in range(LIBRARY.get_vocab_size())], False)
    for token_id, text in enumerate(texts):
        assert OURS.decode(np.array([token_id])) == text
        assert OURS.encode(text).tolist() == expected(text)


def test_edge_case_and_duplicate_rows_round_trip(spark):
    long_text = generate_prose(900, 1)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (1, long_text),
        (1, long_text[1:]),
        (None, long_text),
        (None, "a<|endoftext|>"),
    ]
    encoded_df = bpe.encode(
        table(spark, rows), OURS, leaf_chars=2000, round_trip=True
    ).cache()
    actual = encoded_df.withColumn("ids", bpe.token_ids(encoded_df.tokens)).collect()
    assert Counter((r.doc_id, r.decoded, tuple(r.ids)) for r in actual) == Counter(
        (doc_id, text or "", tuple(expected(text))) for doc_id, text in rows
    )
    assert all(row.n_tokens == len(row.ids) for row in actual)
    decoded = Counter(map(tuple, bpe.decode(encoded_df, OURS).collect()))
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)
    encoded_df.unpersist()


def test_handles_empty_input_and_null_tokens(spark):
    assert bpe.encode(table(spark, []), OURS).collect() == []
    null_tokens_df = table(spark, [(1, None)], "doc_id long, tokens binary")
    assert bpe.decode(null_tokens_df, OURS).first() == (1, "")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(str(Path(VOCABULARY_PATH).with_name("word_bpe_49k.json")))
