"""Search a large table for many queries without shuffling the table.

Queries are split into blocks by byte size and broadcast one block at a time. Each task scans its
partition of the table and keeps only the top hits per query. Only ``k`` hits per query and task
are shuffled, regardless of the table's size.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.ordering import number_rows
from termloom.plans.scratch import checkpoint_with_metrics, new_scratch_path
from termloom.plans.sizes import row_bytes, shuffle_partitions

BLOCK_BYTES = 32 << 20

Search = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def search_in_query_blocks(
    table: DataFrame,
    queries: DataFrame,
    search: Search,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``search(block, batches)`` on ``table`` for each block of ``queries``; return the hits.

    A block may exceed ``block_bytes`` by less than one query. Its per-task hits, in ``schema``,
    are reduced by ``merge`` and written out before the next block is broadcast.
    """
    spark = table.sparkSession
    scan_df = table.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
    path = new_scratch_path(spark, "hits")
    for block in _split_into_blocks(queries, block_bytes):
        block_bc = spark.sparkContext.broadcast(block.toArrow())
        hits = merge(
            scan_df.mapInArrow(
                partial(_search_broadcast_block, search, block_bc), schema
            )
        )
        hits.write.mode("append").parquet(path)
        block_bc.destroy()
    return spark.read.schema(hits.schema).parquet(path)


def _search_broadcast_block(
    search: Search, block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return search(block.value, batches)


def _split_into_blocks(queries: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Yield blocks of about ``block_bytes``, or one empty block if there are no queries."""
    row_size = row_bytes(queries.schema)
    queries, metrics = checkpoint_with_metrics(queries, total=F.sum(row_size))
    if (metrics["total"] or 0) <= block_bytes:
        yield queries
        return
    with_size = queries.withColumn("_size", row_size)
    numbered = number_rows(with_size, queries.columns[:1], "_number", {"_end": "_size"})
    path = new_scratch_path(queries.sparkSession, "queries")
    blocks = numbered.selectExpr(
        *queries.columns, f"(_end - _size) DIV {block_bytes} AS block"
    )
    blocks.write.partitionBy("block").parquet(path)
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield queries.sparkSession.read.schema(queries.schema).parquet(
            f"{path}/block={block_id}"
        )


class TopKAccumulator:
    """Track the top ``k`` ids for each of several queries, breaking ties by the smaller id.

    Ids are deduplicated, keeping the best score. All scores must be above ``sentinel_score``.
    """

    def __init__(self, num_queries: int, k: int, sentinel_score: float):
        self._lowest = sentinel_score
        self._scores = np.full((num_queries, k), sentinel_score)
        self._ids = np.zeros((num_queries, k), np.int64)

    def floors(self) -> np.ndarray:
        """Return each query's score threshold for entering the top ``k``."""
        return self._scores[:, -1]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the given hits into the top ``k`` of their queries."""
        thresholds = self._scores[queries, -1]
        last_ids = self._ids[queries, -1]
        qualifies = (scores > thresholds) | (scores == thresholds) & (ids < last_ids)
        hits = queries[qualifies], ids[qualifies], scores[qualifies]
        queries, ids, scores = map(
            np.concatenate, zip(self._held(np.unique(hits[0])), hits)
        )

        order = np.lexsort((-scores, ids, queries))
        is_duplicate = (np.diff(queries[order]) == 0) & (np.diff(ids[order]) == 0)
        order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
        order = order[np.lexsort((-scores[order], queries[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order, ranks = (array[ranks < self._ids.shape[1]] for array in (order, ranks))
        self._ids[queries[order], ranks] = ids[order]
        self._scores[queries[order], ranks] = scores[order]

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every retained hit."""
        return self._held(np.arange(len(self._ids)))

    def _held(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, ranks = np.nonzero(self._scores[queries] > self._lowest)
        indices = queries[rows], ranks
        return indices[0], self._ids[indices], self._scores[indices]
