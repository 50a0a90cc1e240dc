"""Atomic commits: each batch write goes to a new numbered directory, visible once its commit marker exists."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import SparkSession

from broadsheet.sources import files

# Commit operations: overwrite all rows, add new rows, or transform existing rows.
REPLACE = "replace"
APPEND = "append"
REWRITE = "rewrite"

_COMMIT_MARKER = "_COMMITTED"


def parse_version_number(folder: str) -> int:
    """Parse the version number from a version directory's name."""
    return int(basename(folder).split("-")[0])


@dataclass(frozen=True)
class VersionStore:
    """The numbered version directories under ``path``. Supports only one writer at a time."""

    spark: SparkSession
    path: str

    def begun(self) -> Iterator[str]:
        """Iterate over all versions, committed or not, newest first."""
        return files.iter_glob_descending(
            self.spark, f"{self.path}/[0-9]*-{{{REPLACE},{APPEND},{REWRITE}}}"
        )

    def newest(self) -> str | None:
        """Return the latest committed version, or None if there is none."""
        return next(self._complete(), None)

    def live(self) -> list[str]:
        """Return the latest committed non-append version and the committed appends after it, oldest first."""
        live_versions = []
        for folder in self._complete():
            live_versions.append(folder)
            if not folder.endswith(APPEND):
                break
        return live_versions[::-1]

    def note(self, folder: str | None) -> dict:
        """Read the metadata stored in a version's commit marker."""
        return (
            json.loads(files.read(self.spark, f"{folder}/{_COMMIT_MARKER}") or "{}")
            if folder
            else {}
        )

    def committed_at(self) -> int:
        """Return the latest commit time in epoch milliseconds, or 0 if nothing has been committed."""
        latest_version = self.newest()
        return (
            files.get_modification_time(
                self.spark, f"{latest_version}/{_COMMIT_MARKER}"
            )
            if latest_version
            else 0
        )

    @contextmanager
    def commit(self, operation: str, metadata: dict | None = None) -> Iterator[str]:
        """Yield the next version directory to write to, and commit it if the block exits without an error."""
        folder = f"{self.path}/{parse_version_number(next(self.begun(), '0')) + 1:09d}-{operation}"
        yield folder
        files.create_atomic(
            self.spark,
            f"{folder}/{_COMMIT_MARKER}",
            json.dumps(metadata or {}).encode(),
        )

    def _complete(self) -> Iterator[str]:
        return (
            folder
            for folder in self.begun()
            if files.exists(self.spark, f"{folder}/{_COMMIT_MARKER}")
        )
