"""Versioned, write-once directories for state that must survive a restart."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from clickcast.sources.files import FileSystemClient

COMPLETE_MARKER = "_COMPLETE"


class Version(NamedTuple):
    number: int
    folder: str


class VersionStore:
    """Versioned storage for state such as training stages or micro-batches.

    Each version is written to `<root>/<name>-<number>-<attempt>` and committed by a marker file.
    A failed write leaves a directory with no marker, which readers skip and retries need not
    clean up.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._files = FileSystemClient(spark)
        self._root = root
        self._name = name

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions in descending order, one per version number."""
        pattern = re.compile(rf"{re.escape(self._name)}-(\d+)-\w+")
        matches = filter(None, map(pattern.fullmatch, self._files.names(self._root)))
        attempts = [
            Version(int(match[1]), f"{self._root}/{match[0]}") for match in matches
        ]
        last_version_no = None
        for attempt in sorted(attempts, reverse=True):
            marker_path = f"{attempt.folder}/{COMPLETE_MARKER}"
            if attempt.number != last_version_no and self._files.exists(marker_path):
                last_version_no = attempt.number
                yield attempt

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    @contextmanager
    def writing(self, version_no: int) -> Iterator[str]:
        """Yield a new version directory and commit it if the context exits without an error."""
        folder = self._files.make_folder(f"{self._root}/{self._name}-{version_no}")
        yield folder
        self._files.write_text(f"{folder}/{COMPLETE_MARKER}", "")

    def discard_before(self, version_no: int) -> None:
        """Delete earlier versions written by this instance, retaining those from other runs."""
        for version in list(self.newest_first()):
            if version.number < version_no:
                self._files.discard(version.folder)
