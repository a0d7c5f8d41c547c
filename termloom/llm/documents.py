"""Shared helpers for document keys, deduplication and sliding windows within a document."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``(key, doc)``, where ``doc`` is the full row and ``key`` holds its id and text hash.

    Keys sort by id, nulls last. They are safe to join on even with null or duplicate ids, and rows
    share a key only if both id and text are equal. Nesting the input columns under ``doc`` prevents
    name collisions with intermediate columns.
    """
    key = F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    return docs.select(key.alias("key"), F.struct("*").alias("doc"))


def keep_representatives(
    docs: DataFrame, members: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Keep one row of ``docs`` per ``key`` in ``representatives``.

    ``members`` must contain the key of every row in ``docs``.
    """
    keys_to_keep = representatives.select("key", F.lit(True).alias("stays")).distinct()
    key_counts = members.groupBy("key").count().join(keys_to_keep, "key", "left")
    duplicate_keys = checkpoint_lookup_table(
        key_counts.filter("stays IS NULL OR count > 1").drop("count")
    )

    # Most documents are unique and avoid a shuffle if the duplicate keys fit in a broadcast.
    keyed_docs = with_doc_key(docs)
    deduplicated = join_lookup(
        keyed_docs, duplicate_keys, "key", "left_anti", skewed=False
    )
    keys_to_dedup = LookupTable(
        duplicate_keys.rows.filter("stays"), duplicate_keys.fits_broadcast
    )
    if not keys_to_dedup.rows.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_lookup(keyed_docs, keys_to_dedup, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("doc.*")


def map_sliding_windows(
    array_col: str,
    width: Column,
    func: Callable[[Column, Column], Column],
    stride: int = 1,
) -> Column:
    """Return an array of ``func(start, width)`` for each sliding window over ``array_col``.

    ``start`` is 1-based. Windows are mapped before being exploded into rows, since each row could
    otherwise carry its own copy of the array.
    """
    last_start = F.size(array_col) - width + 1
    starts = F.when(
        last_start > 0, F.sequence(F.lit(1), last_start, F.lit(stride))
    ).otherwise(F.array())
    return F.transform(starts, lambda start: func(start, width))
