"""Atomic commits for Spark writes on any storage backend, without modifying existing files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

from racelake.sources import files

# Commit markers are grouped into directories of this size, so a long-running stream lists only recent markers.
_MARKERS_PER_GROUP = 256


class CommitLog:
    """An append-only log of the committed writes under ``path``.

    Each write goes to its own directory and is committed by creating an empty marker file. A crash
    therefore never exposes a partial write, and previously read DataFrames stay valid. Only one
    writer per path is supported at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[str]:
        """Iterate over commit directories, newest first. Markers are listed lazily."""
        return map(self._folder, self._names())

    def folders(self) -> list[str]:
        """Return all commit directories, oldest first."""
        return list(self.newest_first())[::-1]

    def count(self) -> int:
        """Return the number of commits."""
        latest_name = next(self._names(), None)
        return int(latest_name.partition("-")[0]) + 1 if latest_name else 0

    def latest(self) -> str:
        """Return the directory of the latest commit."""
        commit_dir = next(self.newest_first(), None)
        if commit_dir is None:
            raise FileNotFoundError(f"Nothing has been saved under {self.path}")
        return commit_dir

    def add(self, write: Callable[[str], None], suffix: str = "") -> None:
        """Call ``write`` with a new directory path ending in ``suffix``, then commit it."""
        version = self.count()
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}{suffix}"
        write(self._folder(name))
        group_max_version = (
            version - version % _MARKERS_PER_GROUP + _MARKERS_PER_GROUP - 1
        )
        files.create_marker(
            self.spark, f"{self.path}/_commits/{group_max_version:010d}/{name}"
        )

    def _names(self) -> Iterator[str]:
        # Listing a file returns the file itself, so an ungrouped marker is treated as a group of one.
        for group in reversed(files.child_names(self.spark, f"{self.path}/_commits")):
            yield from reversed(
                files.child_names(self.spark, f"{self.path}/_commits/{group}")
            )

    def _folder(self, name: str) -> str:
        return f"{self.path}/commit={name}"
