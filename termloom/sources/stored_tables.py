"""Updatable Parquet tables with atomic, idempotent commits.

Each change is written to its own folder and becomes visible only once it is in the commit log, so
a job that fails midway leaves the table unchanged. A change whose label is already committed is
skipped, and if two writers commit concurrently, the second is rejected.

Tables are merge-on-read: a change writes only its own rows. Folders of similar size are compacted,
so the number of folders grows only logarithmically with the table size.
"""

import math
import re
import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.errors import TermloomError
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import checkpoint
from termloom.sources import storage
from termloom.sources.commit_log import Commit, CommitLog, DataFolder
from termloom.sources.tables import write_and_count

FOLDERS_PER_MERGE = 8
ROWS_PER_BUCKET = 500_000

# Superseded folders are retained for this many versions, for reads that began before compaction.
VERSIONS_OF_GRACE = 16

_FOLDER_NAME = re.compile(r"v(?P<version>\d+)-[0-9a-f]+")


class AppendTable:
    """A table that retains every appended row.

    With ``bucket_by``, large folders are hash-bucketed by that column, and
    :meth:`read_matching` on that column reads only the buckets it needs.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket_by: str | None = None
    ):
        if storage.exists(spark, f"{path}/_commits"):
            raise TermloomError(
                f"{path} was stored by termloom 0.1; export it there and load that"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.bucket_by = bucket_by
        self.log = CommitLog(spark, path)
        self._own_folders: dict[str, int] = {}

    def has(self, label: str) -> bool:
        """Return whether a change was committed under ``label``."""
        return self.log.version_of(label) is not None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit labelled ``before``.

        Reading the earlier snapshot allows a recent step to be replayed exactly.
        """
        return self._folded(self._state(before)).select(self.columns)

    def read_matching(
        self,
        keys: DataFrame | LookupTable,
        on: Sequence[str],
        before: str | None = None,
    ) -> DataFrame:
        """Read like :meth:`read`, with a null-safe semi join to ``keys`` on the ``on`` columns."""
        folders, buckets = self._state(before), None
        keys = checkpoint_lookup_table(keys) if isinstance(keys, DataFrame) else keys
        max_buckets = max((folder.n_buckets for folder in folders), default=1)
        if max_buckets > 1 and self.bucket_by in on:
            buckets_df = keys.rows.select(self._bucket(max_buckets)).distinct()
            buckets = {bucket for (bucket,) in buckets_df.collect()}
        rows = join_lookup(
            self._scan(folders, buckets), keys, on, "left_semi", match_nulls=True
        )
        if len(folders) > 1:
            rows = self._fold(checkpoint(rows), folders)
        return rows.filter("NOT _deleted").select(self.columns)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, unless ``label`` is already committed."""
        self._commit(rows.select(*self.columns, F.lit(False).alias("_deleted")), label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``, unless ``label`` is already committed."""
        self._commit(
            rows.select(*self.columns, F.lit(False).alias("_deleted")), label, True
        )

    def superseded_folders(self) -> list[str]:
        """List the unreferenced folders left by older snapshots and aborted writes.

        A table instance deletes only the folders it wrote. The owner must expire the rest.
        """
        latest = self.log.latest()
        referenced = {folder.name for folder in latest.folders}
        names = filter(
            _FOLDER_NAME.fullmatch, storage.list_folder(self.spark, self.path)
        )
        candidates = (
            name for name in names if _parse_folder_version(name) <= latest.version
        )
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def _commit(
        self, rows: DataFrame, label: str | None, overwrite: bool = False
    ) -> None:
        parent = self.log.latest()
        if label and self.has(label):
            return
        folder = self._write(self._tidy(rows), parent)
        if folder.n_rows > ROWS_PER_BUCKET and self.bucket_by:
            folder = self._write(self._scan([folder]), parent, folder.n_rows)
        if folder.n_rows or label or overwrite:
            retained = () if overwrite else parent.folders
            self._merge_newest(self._add(parent, label, retained, folder))

    def _merge_newest(self, commit: Commit) -> None:
        """Compact a folder with all newer ones once they hold at least as many rows as it does.

        Each compaction requires at least ``FOLDERS_PER_MERGE`` folders.
        """
        folders = commit.folders
        suffix_sums = list(accumulate(folder.n_rows for folder in reversed(folders)))[
            ::-1
        ]
        for start in range(len(folders) - FOLDERS_PER_MERGE + 1):
            if 2 * folders[start].n_rows <= suffix_sums[start]:
                merged = self._fold(self._scan(folders[start:]), folders[start:])
                merged = merged if start else merged.filter("NOT _deleted")
                folder = self._write(merged, commit, suffix_sums[start])
                self._add(commit, None, folders[:start], folder)
                return

    def _write(
        self, rows: DataFrame, parent: Commit, n_rows: int | None = None
    ) -> DataFolder:
        """Write a new data folder. If ``n_rows`` is known, rebalance and bucket it as needed."""
        version, n_buckets = parent.version + 1, 1
        if n_rows and self.bucket_by:
            n_buckets = 1 << (math.ceil(n_rows / ROWS_PER_BUCKET) - 1).bit_length()
        partition_cols = {"bucket": self._bucket(n_buckets)} if n_buckets > 1 else {}
        rows = rows.withColumns({"_version": F.lit(version)} | partition_cols)
        rows = rows.hint("rebalance", *partition_cols) if n_rows else rows
        name = f"v{version}-{uuid.uuid4().hex[:12]}"
        folder = DataFolder(
            name,
            write_and_count(rows, f"{self.path}/{name}", *partition_cols),
            n_buckets,
        )
        self._own_folders[name] = version
        return folder

    def _add(
        self, parent: Commit, label: str | None, retained: tuple, new: DataFolder
    ) -> Commit:
        commit = self.log.add(
            parent, label, (*retained, new) if new.n_rows else retained
        )
        referenced = {folder.name for folder in commit.folders}
        for name, last_used_version in list(self._own_folders.items()):
            if name in referenced:
                self._own_folders[name] = commit.version
            elif commit.version - last_used_version > VERSIONS_OF_GRACE:
                storage.remove_own_folder(self.spark, f"{self.path}/{name}")
                del self._own_folders[name]
        return commit

    def _state(self, before: str | None) -> Sequence[DataFolder]:
        version = self.log.version_of(before) if before else None
        return (
            self.log.latest() if version is None else self.log.at(version - 1)
        ).folders

    def _bucket(self, n_buckets: int) -> Column:
        stored_type = StructType.fromDDL(self.schema)[self.bucket_by].dataType
        return F.pmod(
            F.xxhash64(F.col(self.bucket_by).cast(stored_type)), F.lit(n_buckets)
        )

    def _scan(
        self, folders: Sequence[DataFolder], buckets: set[int] | None = None
    ) -> DataFrame:
        paths = []
        for name, _, n_buckets in folders:
            if buckets is None or n_buckets == 1:
                paths.append(f"{self.path}/{name}")
            else:
                bucket_paths = {
                    f"{self.path}/{name}/bucket={bucket % n_buckets}"
                    for bucket in buckets
                }
                paths += [
                    path for path in bucket_paths if storage.exists(self.spark, path)
                ]
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version int"
        )
        return reader.parquet(*map(storage.literal, paths), recursiveFileLookup=True)

    def _folded(self, folders: Sequence[DataFolder]) -> DataFrame:
        rows = self._scan(folders)
        return (self._fold(rows, folders) if len(folders) > 1 else rows).filter(
            "NOT _deleted"
        )

    def _tidy(self, rows: DataFrame) -> DataFrame:
        """Normalise a change so that its folder can be read alone without merging."""
        return rows

    def _fold(self, rows: DataFrame, folders: Sequence[DataFolder]) -> DataFrame:
        """Merge the ``rows`` read from ``folders`` into a single equivalent change."""
        return rows


class CountTable(AppendTable):
    """A table of counts per key. Appended rows are increments, and all-zero rows are dropped."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def _tidy(self, rows: DataFrame) -> DataFrame:
        count_cols = [name for name in self.columns if name not in self.key]
        sums = rows.groupBy(self.key).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        nonzero = sums.filter(" OR ".join(f"{name} != 0" for name in count_cols))
        return nonzero.withColumn("_deleted", F.lit(False))

    def _fold(self, rows: DataFrame, folders: Sequence[DataFolder]) -> DataFrame:
        return self._tidy(rows)

    def _folded(self, folders: Sequence[DataFolder]) -> DataFrame:
        """Merge ``folders``. Unchanged rows skip the shuffle if changed keys can be broadcast."""
        if len(folders) > 1:
            base = self._scan(folders[:1])
            changes = self._scan(folders[1:])
            changed_keys = checkpoint_lookup_table(changes.select(self.key).distinct())
            if changed_keys.fits_broadcast:
                matched, unmatched = (
                    join_lookup(base, changed_keys, self.key, how, match_nulls=True)
                    for how in ("left_semi", "left_anti")
                )
                return unmatched.drop("_version").unionByName(
                    self._tidy(matched.union(changes))
                )
        return super()._folded(folders)


class KeyedTable(AppendTable):
    """An upsert table that keeps the rows of the latest change per key. Null is a valid key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, schema, bucket_by)
        self.key = list(key)

    def upsert(
        self, rows: DataFrame, label: str | None = None, delete_if: str = "false"
    ) -> None:
        """Upsert ``rows`` by key, deleting the keys whose row satisfies ``delete_if``."""
        self._commit(
            rows.select(*self.columns, F.expr(delete_if).alias("_deleted")), label
        )

    def _fold(self, rows: DataFrame, folders: Sequence[DataFolder]) -> DataFrame:
        changes = rows.filter(
            F.col("_version") > _parse_folder_version(folders[0].name)
        )
        latest_versions = changes.groupBy(self.key).agg(
            F.max("_version").alias("_newest")
        )
        joined = join_lookup(rows, latest_versions, self.key, "left", match_nulls=True)
        return joined.filter("_newest IS NULL OR _newest = _version").drop("_newest")


def _parse_folder_version(folder_name: str) -> int:
    return int(_FOLDER_NAME.fullmatch(folder_name)["version"])
