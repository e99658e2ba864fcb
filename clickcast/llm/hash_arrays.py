"""Lookup tables from sorted hash keys to count rows, stored as Arrow files that workers memory-map.

Dense shards store only the low 32 bits of each key, plus an offset index on the high bits. Count
rows have few distinct values and are dictionary-encoded. Together this reduces an entry to five or
six bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from clickcast.llm.batches import lengths_to_offsets, combine_hashes
from clickcast.llm.task_files import map_file, publish

TAIL_BITS = np.uint64(32)


def _distinct_rows(counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `counts` as (distinct rows plus a trailing zero row, code per row)."""
    row_hashes = combine_hashes([column.view(np.uint64) for column in counts])
    encoded = pa.array(row_hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.empty(len(encoded.dictionary), np.int64)
    row_indices[codes] = np.arange(len(codes))
    rows = np.column_stack([np.append(column[row_indices], 0) for column in counts])
    return rows, codes.astype(np.min_scalar_type(len(row_indices)))


def write_shard(uri: str, keys: np.ndarray, counts: Sequence[np.ndarray]) -> None:
    """Write keys and their 64-bit count columns. `keys` must be sorted, distinct and non-empty."""
    rows, codes = _distinct_rows(counts)
    arrays = {
        "keys": keys,
        "codes": codes,
        "rows": rows.ravel(),
        "shape": np.array(rows.shape),
    }
    high_bits = (keys >> TAIL_BITS).view(np.int64)
    if high_bits[-1] - high_bits[0] < len(keys):
        offsets = lengths_to_offsets(np.bincount(high_bits - high_bits[0])).astype(
            np.int32
        )
        arrays |= {
            "keys": keys.astype(np.uint32),
            "first_head": high_bits[:1],
            "starts": offsets,
        }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with publish(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


class Shard:
    """A zero-copy view of a memory-mapped shard file. The last row of `rows` is all zeros."""

    def __init__(self, uri: str):
        batch = pa.ipc.open_file(map_file(uri)).get_batch(0)
        self._arrays = {
            name: batch[name].values.to_numpy() for name in batch.column_names
        }
        self.rows = self._arrays["rows"].reshape(self._arrays["shape"])

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index into `rows`. Missing keys map to the trailing zero row."""
        if "starts" in self._arrays:
            positions, found = self._search_tails(keys)
        else:
            positions = np.searchsorted(self._arrays["keys"][:-1], keys)
            found = self._arrays["keys"].take(positions) == keys
        return np.where(
            found, self._arrays["codes"].take(positions), len(self.rows) - 1
        )

    def _search_tails(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        stored = self._arrays["keys"]
        offsets = self._arrays["starts"]
        low_bits = keys.astype(np.uint32)
        slots = (keys >> TAIL_BITS).view(np.int64) - self._arrays["first_head"]
        start, end = (
            offsets.take(slots + k, mode="clip").astype(np.int64) for k in (0, 1)
        )
        positions, last = start.copy(), end - 1
        # Vectorised binary search for the last entry less than or equal to each key's low bits.
        for power in reversed(range(int((last - start).max(initial=0)).bit_length())):
            probed = stored.take(np.minimum(positions + (1 << power), last))
            positions += (probed <= low_bits) * (1 << power)
        positions = np.minimum(positions, last)
        return positions, (start < end) & (stored.take(positions) == low_bits)
