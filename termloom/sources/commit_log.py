"""Commit log for a stored table: one small file per version, listing its data folders.

A version is committed as soon as its file exists, and that file can only be created once. The log
directory is never listed, so operations stay cheap as the history grows.
"""

import json
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from termloom.errors import ConcurrentWriteError
from termloom.sources import storage


class DataFolder(NamedTuple):
    """A folder of table rows, with one subfolder per bucket if ``n_buckets`` is above 1."""

    name: str
    n_rows: int
    n_buckets: int = 1


class Commit(NamedTuple):
    """A table version, with its commit label and its data folders, oldest first."""

    version: int = -1
    label: str | None = None
    folders: tuple[DataFolder, ...] = ()


class CommitLog:
    """The version history of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._known = Commit()

    def latest(self) -> Commit:
        """Find the latest commit by exponential search from the last known version."""
        version, stride = self._known.version, 1
        while stride:
            found = storage.exists(self._spark, self._file(version + stride))
            version, stride = (
                (version + stride, stride * 2) if found else (version, stride // 2)
            )
        self._known = self.at(version)
        return self._known

    def at(self, version: int) -> Commit:
        """Return the commit for an existing version, or an empty commit for -1."""
        if version in (-1, self._known.version):
            return self._known if version >= 0 else Commit()
        label, folders = json.loads(
            storage.read_small_file(self._spark, self._file(version))
        )
        return Commit(version, label, tuple(map(DataFolder._make, folders)))

    def version_of(self, label: str) -> int | None:
        """Return the version committed with ``label``, or None if there is no such commit."""
        if (latest := self.latest()).label == label:
            return latest.version
        if storage.exists(self._spark, self._label_file(label)):
            return int(storage.read_small_file(self._spark, self._label_file(label)))
        return None

    def add(
        self, parent: Commit, label: str | None, folders: tuple[DataFolder, ...]
    ) -> Commit:
        """Commit the version after ``parent``, or raise if a concurrent writer already has."""
        # The latest label is read from its commit, so index it before that commit is superseded.
        if parent.label:
            storage.write_file_atomically(
                self._spark, self._label_file(parent.label), str(parent.version)
            )
        commit = Commit(parent.version + 1, label, folders)
        if not storage.write_file_atomically(
            self._spark, self._file(commit.version), json.dumps(commit[1:])
        ):
            raise ConcurrentWriteError(
                f"another job has changed {self._path} meanwhile"
            )
        self._known = commit
        return commit

    def _file(self, version: int) -> str:
        return f"{self._path}/_versions/{version:012d}.json"

    def _label_file(self, label: str) -> str:
        return f"{self._path}/_labels/label-{quote(label, safe='')}"
