"""Distributed file listing into a DataFrame. No single process walks or holds the whole tree."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.scratch import checkpoint_with_metrics
from termloom.plans.sizes import shuffle_partitions

# Concurrent requests per task. Object store requests spend most of their time waiting on I/O.
THREADS_PER_TASK = 8

_LISTING_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def can_list(spark: SparkSession, uri: str) -> bool:
    """Return whether an executor can find a folder at ``uri`` through Arrow's file systems."""

    def probe(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, root = fs.FileSystem.from_uri(uri)
            found = file_system.get_file_info(root).type == fs.FileType.Directory
        except (pa.ArrowException, OSError):
            found = False
        yield pa.record_batch({"found": [found]})

    return (
        spark.range(1, numPartitions=1).mapInArrow(probe, "found boolean").first().found
    )


def list_files(spark: SparkSession, uri: str, folders_per_task: int = 64) -> DataFrame:
    """Return ``(path, size)`` for every file under ``uri``, with ``path`` relative to ``uri``.

    Files and folders whose name starts with an underscore or a dot are skipped. The tree is listed
    breadth-first, with each level's folders distributed across tasks. A task that has listed fewer
    than ``folders_per_task`` folders descends into their subfolders, so a small tree takes one job.
    """
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    files_by_level = []
    while True:
        listing = folders.mapInArrow(
            partial(_list_folder_batches, uri, folders_per_task),
            "path string, size long",
        )
        entries, metrics = checkpoint_with_metrics(
            listing, folders=F.count_if(F.isnull("size"))
        )
        files_by_level.append(entries.filter("size IS NOT NULL"))
        if not metrics["folders"]:
            return reduce(lambda acc, df: acc.union(df), files_by_level)
        n_tasks = min(metrics["folders"], shuffle_partitions(spark))
        folders = entries.filter("size IS NULL").repartition(n_tasks, "path")


def _list_folder_batches(
    uri: str, allowance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield file entries, plus null-size entries for folders deferred to the next level."""
    file_system, root = fs.FileSystem.from_uri(uri)

    def list_visible_entries(folder: str) -> list[dict]:
        return [
            {
                "path": f"{folder}{entry.base_name}{'' if entry.is_file else '/'}",
                "size": entry.size,
            }
            for entry in file_system.get_file_info(fs.FileSelector(f"{root}/{folder}"))
            if entry.base_name[0] not in "_."
        ]

    with ThreadPoolExecutor(THREADS_PER_TASK) as pool:
        for batch in batches:
            pending_folders = batch["path"].to_pylist()
            allowance -= len(pending_folders)
            while current_folders := pending_folders[-THREADS_PER_TASK:]:
                del pending_folders[-THREADS_PER_TASK:]
                for entries in pool.map(list_visible_entries, current_folders):
                    subfolders = [
                        entry["path"] for entry in entries if entry["size"] is None
                    ]
                    if len(subfolders) <= allowance:
                        allowance -= len(subfolders)
                        pending_folders += subfolders
                        entries = [
                            entry for entry in entries if entry["size"] is not None
                        ]
                    yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)
