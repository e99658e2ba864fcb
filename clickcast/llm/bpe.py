"""Byte-level BPE encoding and decoding, with tree concatenation for long texts.

A long text is recursively bisected regardless of token boundaries, and the leaf chunks are encoded
in separate tasks. Adjacent halves are then merged bottom-up. Each merge re-encodes a window around
the boundary, expanding it until both ends exactly match the existing tokens of the two halves.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, octet_length, sequence

from clickcast.llm.batches import from_blobs, lengths_to_offsets, slice_batches
from clickcast.llm.frames import sanitized_text
from clickcast.runtime import broadcast_object

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN = np.dtype("<u4")
CHUNK_CHARS = 1 << 15
CHUNK_KEY_SCHEMA = "doc_id long, digest binary, leaf long"
# The standard byte-level BPE pre-tokenizer pattern. Whitespace is matched in blocks, since matching
# it one character at a time overflows the regex engine's stack on very long runs.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64})*\s{1,64}(?!\S)|\s+"
# Maximum number of characters on either side that affect whether the pattern splits at a position.
SPLIT_CONTEXT = 5


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are unchanged; others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + k): b for k, b in enumerate(remapped)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only byte-level BPE without normalisation is supported")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("token ids must rise in the order of the merges")


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a Hugging Face `tokenizers` JSON file.

    The default file is read from the TOKENIZER_DIR directory. Special token strings in the input
    are encoded as those tokens, and no special tokens are added automatically.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        spec = json.loads(file.read_bytes())
        _check_supported(spec)
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = _unicode_to_bytes()
        ranks = {
            bytes(map(byte_decoder.__getitem__, token)): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._codec = tiktoken.Encoding(
            file.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        # Enough tokens to cover the context a chunk boundary can affect, at 4 bytes per character.
        self._margin = 4 * (SPLIT_CONTEXT + max(map(len, special_tokens), default=0))

    def encode(self, text: str) -> np.ndarray:
        return self._codec.encode_to_numpy(text, allowed_special="all").astype(
            TOKEN, copy=False
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, replacing invalid UTF-8 with U+FFFD."""
        blocks = (
            ids[k : k + CHUNK_CHARS].tolist() for k in range(0, len(ids), CHUNK_CHARS)
        )
        return b"".join(map(self._codec.decode_bytes, blocks)).decode(errors="replace")

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two encodings, re-encoding a growing boundary window until its ends are unchanged.

        A token sequence is the BPE encoding of its text if every adjacent pair is. After the
        splice, each adjacent pair comes from a single encoding, so the result is exact.
        """
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and self._continues_character(left[start]):
                start -= 1
            while end < len(right) and self._continues_character(right[end]):
                end += 1
            old_ids = np.concatenate([left[start:], right[:end]])
            new_ids = self.encode(self.decode(old_ids))
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            radius *= 2

    def _continues_character(self, token_id: int) -> bool:
        return self._codec.decode_single_token_bytes(int(token_id))[0] & 0xC0 == 0x80


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively bisect a text until no chunk is longer than `leaf_chars`."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return bisect_text(text[:middle], leaf_chars) + bisect_text(
        text[middle:], leaf_chars
    )


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    leaf_chars: int = CHUNK_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each document in full, returning (doc_id, n_tokens, tokens).

    `tokens` holds the ids as little-endian unsigned 32-bit integers. With `round_trip`, the same
    task also decodes them into a `decoded` column. Only texts longer than `leaf_chars` bytes are
    shuffled.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty text has no tokens, empty input produces no rows, and other columns are ignored.
    """
    tokenizer_bc = broadcast_object(docs_df.sparkSession, tokenizer)
    schema = (
        "doc_id long, n_tokens long, tokens binary" + ", decoded string" * round_trip
    )

    def build_output_batch(
        doc_ids: pa.Array, encodings: list[np.ndarray]
    ) -> pa.RecordBatch:
        columns = {
            "doc_id": doc_ids,
            "n_tokens": [len(ids) for ids in encodings],
            "tokens": [ids.tobytes() for ids in encodings],
        }
        if round_trip:
            columns["decoded"] = [tokenizer_bc.value.decode(ids) for ids in encodings]
        return pa.record_batch(columns)

    def encode_texts(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [tokenizer_bc.value.encode(text) for text in batch["text"].to_pylist()]

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield build_output_batch(batch["doc_id"], encode_texts(batch))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = pa.array([ids.tobytes() for ids in encode_texts(batch)])
            yield batch.drop_columns("text").append_column("tokens", tokens)

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        blobs = chunks.sort_by("leaf")["tokens"].to_pylist()
        ids = tokenizer_bc.value.concatenate(
            [np.frombuffer(blob, TOKEN) for blob in blobs]
        )
        row = pa.table(build_output_batch(chunks["doc_id"][:1].combine_chunks(), [ids]))
        return row.append_column("count", chunks["count"][:1])

    texts_df = docs_df.select(col("doc_id").cast("long"), sanitized_text())
    is_long = octet_length("text") > leaf_chars
    merged_df = (
        _chunk_texts(texts_df.filter(is_long), leaf_chars)
        .mapInArrow(encode_chunks, f"{CHUNK_KEY_SCHEMA}, count long, tokens binary")
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_chunks, f"{schema}, count long")
        .withColumn("count", explode(sequence(lit(1), "count")))
        .drop("count")
    )
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_docs, schema)
        .unionByName(merged_df)
    )


def _chunk_texts(texts_df: DataFrame, leaf_chars: int) -> DataFrame:
    """Split texts into chunks and shuffle them across tasks, collapsing duplicates into `count`."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                chunks = bisect_text(text.as_py(), leaf_chars)
                digest = hashlib.sha256(text.as_buffer()).digest()
                doc_ids = pa.repeat(doc_id, len(chunks))
                digests = pa.repeat(digest, len(chunks))
                chunk_idx = np.arange(len(chunks))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "digest": digests,
                        "leaf": chunk_idx,
                        "text": chunks,
                    }
                )

    chunks_df = texts_df.mapInArrow(
        split_into_chunks, f"{CHUNK_KEY_SCHEMA}, text string"
    )
    return chunks_df.groupBy(*chunks_df.columns).count()


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each (doc_id, tokens) row to (doc_id, text). Null tokens decode to an empty string."""
    tokenizer_bc = broadcast_object(encoded_df.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encodings = (
                np.frombuffer(blob.as_py() or b"", TOKEN) for blob in batch["tokens"]
            )
            texts = pa.array(map(tokenizer_bc.value.decode, encodings), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    tokens_df = encoded_df.select(col("doc_id").cast("long"), "tokens")
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")


def token_ids(tokens: Column) -> Column:
    """Unpack a binary token column into an array of integer token ids."""

    @arrow_udf("array<int>")
    def unpack(blobs: pa.Array) -> pa.Array:
        ids, lengths = from_blobs(blobs, "<i4")
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), ids
        )

    return unpack(tokens)
