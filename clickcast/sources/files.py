"""File operations that Spark's readers and writers do not provide, for any Hadoop URI."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20


class FileSystemClient:
    """Client for the Hadoop file systems configured in a Spark session."""

    def __init__(self, spark: SparkSession):
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._io = spark._jvm.org.apache.hadoop.io.IOUtils
        self._gateway = spark.sparkContext._gateway
        self._own_folders: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, with the scheme Spark would resolve for it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def write_json(self, path: str, content: dict) -> None:
        self.write_text(path, json.dumps(content, indent=2))

    def read_json(self, path: str) -> dict:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(self._io.readFullyToByteArray(stream))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        fs, hadoop_path = self._locate(new_path)
        if fs.exists(hadoop_path) or not fs.rename(self._path(path), hadoop_path):
            raise FileExistsError(new_path)

    def make_folder(self, prefix: str) -> str:
        """Create a directory at `prefix` plus a unique suffix and return its path."""
        folder = f"{prefix}-{uuid.uuid4().hex[:12]}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        self._own_folders.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a directory created by this client. Any other path is ignored."""
        if folder in self._own_folders:
            self._own_folders.remove(folder)
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)

    @contextmanager
    def scratch_folder(self, prefix: str) -> Iterator[str]:
        folder = self.make_folder(prefix)
        try:
            yield folder
        finally:
            self.discard(folder)

    def join_parts(self, part_paths: Sequence[str], path: str) -> None:
        """Concatenate part files in order and atomically publish them as one new file.

        File systems with native concat, such as HDFS, relink blocks without copying data. On
        others, the bytes are streamed through a fixed-size buffer.
        """
        fs, hadoop_path = self._locate(path)
        staging_path = self._path(f"{part_paths[0]}.joined")
        if fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat"):
            sources = self._gateway.new_array(self._path, len(part_paths))
            for i, part_path in enumerate(part_paths):
                sources[i] = self._path(part_path)
            fs.create(staging_path, False).close()
            fs.concat(staging_path, sources)
        else:
            with closing(fs.create(staging_path, False)) as target:
                for part_path in part_paths:
                    with closing(fs.open(self._path(part_path))) as source:
                        self._io.copyBytes(source, target, COPY_BUFFER_BYTES)
        self.rename(staging_path.toString(), path)
