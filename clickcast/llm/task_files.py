"""Read and write files from inside tasks, using the same URIs as Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # URIs from Hadoop are not percent-encoded.
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


def is_mounted(uri: str) -> bool:
    """Return whether the file is on a mounted file system and can be memory-mapped."""
    return uri.startswith("file:")


def map_file(uri: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapped if it is mounted and read into memory otherwise."""
    with (
        pa.memory_map(_locate(uri)[1]) if is_mounted(uri) else open_file(uri)
    ) as source:
        return source.read_buffer()


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success.

    Readers never see partial output from a failed task, and a retry writes to the same final path.
    """
    filesystem, path = _locate(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    tmp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(tmp_path, path)
