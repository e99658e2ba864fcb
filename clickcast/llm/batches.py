"""Vectorised word and n-gram processing of text batches with NumPy, for use on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 17
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into about `target_bytes` of `text` each, to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // target_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of values as int64 or float64. An empty run sums to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_FACTORS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_FACTORS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of 64-bit hashes, and the sorted hashes.

    Sorting each hash's leading bits packed with its index is several times faster than `argsort`,
    which is then only needed to resolve the few prefix collisions.
    """
    if not len(hashes):
        return np.zeros(0, np.int64), hashes
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes - hashes.min()
    packed <<= np.uint64(64 - int(packed.max() | 1).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    hashes = hashes.take(order)

    unsorted_prefixes = np.unique(packed[1:][hashes[1:] < hashes[:-1]] & ~index_mask)
    starts = np.searchsorted(packed, unsorted_prefixes)
    sizes = np.searchsorted(packed, unsorted_prefixes | index_mask, "right") - starts
    tie_idx = np.repeat(starts, sizes) + run_positions(sizes)
    sorted_idx = tie_idx[np.argsort(hashes[tie_idx], kind="stable")]
    order[tie_idx], hashes[tie_idx] = order[sorted_idx], hashes[sorted_idx]
    return order, hashes


def hash_range_ids(hashes: np.ndarray, n_ranges: int | np.ndarray) -> np.ndarray:
    """Assign each hash to one of `n_ranges` equal-width ranges, preserving sort order."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.asarray(n_ranges, np.uint64) >> shift).view(np.int64)


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one hash per row. A single column is returned unchanged."""
    hashes = columns[0]
    for column in columns[1:]:
        hashes = hashes * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
        hashes += column
    return hashes


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text and return the bytes and lengths. Null is treated as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    lengths = pc.binary_length(terminated).to_numpy().astype(np.int64)
    return np.frombuffer(terminated.buffers()[2], np.uint8, lengths.sum()), lengths


def map_characters(
    texts: pa.Array, char_to_code: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text and return the mapped character codes and text lengths."""
    raw, _ = utf8_bytes(texts)
    code_points = np.frombuffer(str(raw, "utf-8").encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(unique_code_points[-1] + 1, np.uint32)
    lookup[unique_code_points] = [char_to_code(chr(cp)) for cp in unique_code_points]
    return lookup[code_points], pc.utf8_length(texts).fill_null(0).to_numpy() + 1


class Words:
    """The words of a batch of texts, in order, split on ASCII whitespace.

    `hashes` holds an ASCII case-insensitive 64-bit hash per word, and `counts` the words per text.
    `starts` and `ends` are the words' byte offsets in `data`, and `text_starts` those of the texts.
    """

    def __init__(self, texts: pa.Array):
        self.data, lengths = utf8_bytes(texts)
        self.text_starts = lengths_to_offsets(lengths)
        in_word = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        data = self.data
        starts = self.starts
        sizes = self.ends - self.starts
        lowercased = np.zeros(len(data) + 8, np.uint8)
        lowercased[:-8] = data | (data - np.uint8(ord("A")) < 26).view(
            np.uint8
        ) * np.uint8(32)
        # Hash words in 8-byte chunks: the first, the last and, rarely, any middle chunks.
        u64_view = np.ndarray(len(data), "<u8", lowercased, strides=1)
        hashes = mix64(u64_view[starts] & LOW_BYTE_MASKS.take(sizes, mode="clip"))
        long_idx = np.flatnonzero(sizes > 8)
        hashes[long_idx] += mix64(
            u64_view[self.ends.take(long_idx) - 8] + GOLDEN_RATIO_64
        )
        very_long_idx = np.flatnonzero(sizes > 16)
        n_middle = (sizes[very_long_idx] - 9) // 8
        chunk_offsets = 8 * (run_positions(n_middle) + 1)
        middle_chunks = u64_view[
            np.repeat(starts[very_long_idx], n_middle) + chunk_offsets
        ]
        middle_chunks = mix64(
            middle_chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[very_long_idx] += np.add.reduceat(
            middle_chunks, lengths_to_offsets(n_middle)[:-1]
        )
        return hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams, and the number of n-grams per text.

        A text with fewer than `n` words yields one n-gram, and a text with no words yields none.
        """
        n_windows = np.where(self.counts > 0, np.maximum(self.counts - n + 1, 1), 0)
        offsets = lengths_to_offsets(self.counts + n)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[np.repeat(offsets[:-1], self.counts) + run_positions(self.counts)] = (
            self.hashes
        )
        hashes = combine_hashes([padded[k : len(padded) - n + k] for k in range(n)])
        return (
            hashes[np.repeat(offsets[:-1], n_windows) + run_positions(n_windows)],
            n_windows,
        )


def to_blobs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the rows of an array at `starts` into blobs, which Spark transfers unparsed."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = np.append(starts, len(values)).astype(np.int64) * row_bytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contents of the blobs as one flat array, and the element count of each blob."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    offsets = np.frombuffer(
        blobs.buffers()[1], np.int32, len(blobs) + 1, 4 * blobs.offset
    )
    values = np.frombuffer(blobs.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets).astype(np.int64) // values.itemsize
