"""Arrow and NumPy helpers for sparse vectors, stored as ascending `slots` and `slot_values`."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPARSE_VECTOR = "struct<slots: array<int>, slot_values: array<double>>"
ALIGNMENT = 16


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list array."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), values


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, values)


def to_array_row(**arrays: np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch with one list column per array."""
    return pa.record_batch(
        {name: to_list_array(values, [len(values)]) for name, values in arrays.items()}
    )


def iter_array_rows(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """Yield the list columns of each row as zero-copy NumPy arrays."""
    names = [field.name for field in batch.schema if pa.types.is_list(field.type)]
    for row_idx in range(len(batch)):
        yield {name: batch[name][row_idx].values.to_numpy() for name in names}


def to_blob_row(**values: object) -> pa.RecordBatch:
    """Build a single-row batch, storing arrays as binary so Spark transfers them unparsed."""
    return pa.record_batch(
        {
            name: [v.tobytes() if isinstance(v, np.ndarray) else v]
            for name, v in values.items()
        }
    )


def from_blob(blob: pa.BinaryScalar, dtype: np.dtype | type) -> np.ndarray:
    """Return a flat, zero-copy view of an array serialised by `to_blob_row`."""
    return np.frombuffer(blob.as_buffer(), dtype)


def compress_arrays(arrays: Iterable[np.ndarray], codec: str = "zstd") -> bytes:
    """Compress arrays with their dtypes and shapes into one blob, to reduce storage and I/O."""
    stream = io.BytesIO()
    for array in arrays:
        np.lib.format.write_array(
            stream, np.ascontiguousarray(array), (1, 0), allow_pickle=False
        )
        stream.write(bytes(-stream.tell() % ALIGNMENT))
    size_header = stream.tell().to_bytes(8, "little")
    return size_header + pa.compress(stream.getbuffer(), codec, asbytes=True)


def decompress_arrays(blob: pa.BinaryScalar, codec: str = "zstd") -> list[np.ndarray]:
    """Restore the arrays serialised by `compress_arrays`."""
    buffer, arrays = blob.as_buffer(), []
    data = pa.decompress(
        buffer[8:], int.from_bytes(buffer[:8].to_pybytes(), "little"), codec
    )
    stream = pa.BufferReader(data)
    while stream.tell() < data.size:
        np.lib.format.read_magic(stream)
        shape, _, dtype = np.lib.format.read_array_header_1_0(stream)
        arrays.append(
            np.frombuffer(data, dtype, math.prod(shape), stream.tell()).reshape(shape)
        )
        stream.seek(math.ceil(arrays[-1].nbytes / ALIGNMENT) * ALIGNMENT, io.SEEK_CUR)
    return arrays


def to_sparse_vectors(slots: np.ndarray, values: np.ndarray) -> pa.StructArray:
    """Convert each matrix row to a sparse vector of its non-zero entries."""
    nonzero = values != 0
    lengths = nonzero.sum(axis=1)
    arrays = [
        to_list_array(slots[nonzero], lengths),
        to_list_array(values[nonzero], lengths),
    ]
    return pa.StructArray.from_arrays(arrays, ["slots", "slot_values"])
