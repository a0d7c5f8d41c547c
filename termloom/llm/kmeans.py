"""Exact k-means over integer vectors, rescanning only the vectors that may change clusters.

Vectors are packed into blocks, checkpointed and partitioned once, and never rewritten. Each
iteration joins the blocks to their :mod:`~termloom.llm.gap_heaps` (eight bytes per vector) and
checkpoints the updated heaps. Only per-cluster totals are collected. All decisions use integer
arithmetic, so the result is independent of partitioning and task retries.
"""

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.gap_heaps import MAX_BLOCK_SIZE, GapHeaps, centroid_drift
from termloom.llm.vectors import is_finite, to_matrix, quantise
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import checkpoint, stage
from termloom.plans.sizes import shuffle_partitions

_ASSIGNMENTS = "vec_id long, cluster int, distance long"
_STATE = "block long, heaps array<array<long>>, totals array<long>, rescanned long"
_CELLS_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class Clustering:
    """The final integer ``centroids`` and a ``(vec_id, cluster, distance)`` row per vector.

    ``rescanned`` holds the number of vectors compared with all centroids in each assignment step.
    """

    centroids: np.ndarray
    assignments: DataFrame
    rescanned: list[int]


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    k: int,
    iterations: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> Clustering:
    """Run Lloyd's algorithm on ``(vec_id, embedding)`` rows, quantised to ``floor(scale * x)``.

    Centroids are initialised to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``,
    in that order. Each iteration assigns every vector to the nearest centroid, breaking ties by the
    lower index, and updates each centroid to the floor of its cluster's mean. Empty clusters keep
    their centroid. A final assignment step follows. ``distance`` is the squared Euclidean distance.

    Vectors that are null, not of length ``dimension``, or have a null or non-finite component are
    dropped. Duplicate rows are each counted and assigned. During initialisation, null ids sort last
    and rows that share an id are ordered by vector. With fewer than ``k`` vectors there is one
    cluster per vector, and none for an empty table. Other columns are ignored. The job fails if
    components are large enough that a distance could overflow 64 bits; lower ``scale`` in that case.
    """
    if min(dimension, k, scale) < 1 or iterations < 0:
        raise ValueError(
            "dimension, k and scale must be positive, and iterations not negative"
        )
    spark = vectors.sparkSession
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    rows = rows.filter((F.size("vector") == dimension) & is_finite("vector"))
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    initial_vectors = [
        row.vector
        for row in rows.orderBy(sample_key.asc_nulls_last(), "vector").take(k)
    ]
    centroids = quantise(
        np.reshape(initial_vectors, (len(initial_vectors), dimension)), scale
    )
    if not initial_vectors:
        return Clustering(centroids, spark.createDataFrame([], _ASSIGNMENTS), [])

    block_size = min(max(_CELLS_PER_BLOCK // max(dimension, k), 1), MAX_BLOCK_SIZE)
    packed = rows.mapInArrow(
        partial(_pack_blocks, scale, block_size), "ids array<long>, points binary"
    )
    packed = checkpoint(packed.withColumn("block", F.monotonically_increasing_id()))
    blocks = packed.repartition(
        shuffle_partitions(spark), "block"
    ).sortWithinPartitions("block")
    try:
        # Joins can only use a cached table's partitioning once the cache is materialised.
        blocks.persist().count()
        return _run_lloyd_iterations(blocks, centroids, iterations)
    finally:
        blocks.unpersist()


def with_cluster_figures(clustering: Clustering) -> DataFrame:
    """Add ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` columns to the assignments.

    Inertia is the sum of ``distance`` per cluster or overall, and is null if it overflows 64 bits.
    The digest is computed over the centroid's comma-separated decimal components.
    """
    assignments = clustering.assignments
    sums = (
        assignments.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(38)")))
        .collect()
    )
    total_inertia = sum(int(inertia) for _, inertia in sums)

    def build_stats_row(cluster: int, inertia: int) -> tuple:
        centroid_csv = ",".join(map(str, clustering.centroids[cluster]))
        inertias = (
            value if value.bit_length() < 64 else None
            for value in (int(inertia), total_inertia)
        )
        return cluster, *inertias, hashlib.sha256(centroid_csv.encode()).hexdigest()

    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    stats = assignments.sparkSession.createDataFrame(
        [build_stats_row(*row) for row in sums], schema
    )
    return join_lookup(assignments, stats, "cluster")


def _run_lloyd_iterations(
    blocks: DataFrame, centroids: np.ndarray, iterations: int
) -> Clustering:
    points = blocks.drop("ids")
    drifts = np.zeros(len(centroids), np.int64)
    state = checkpoint(points.mapInArrow(partial(_init_assignments, centroids), _STATE))
    rescanned = []
    while True:
        totals, n_rescanned = _totals(state, len(centroids))
        rescanned.append(n_rescanned)
        sums, counts = totals[:, :-1], totals[:, -1:]
        new_centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), centroids
        ).astype(np.int64)
        if len(rescanned) > iterations or np.array_equal(new_centroids, centroids):
            break
        drifts = drifts + centroid_drift(centroids, new_centroids)
        centroids = new_centroids
        update_state = partial(_update_assignments, centroids, drifts)
        state = checkpoint(_beside(points, state).mapInArrow(update_state, _STATE))
    assignments = _beside(blocks, state).mapInArrow(
        partial(_unpack_assignments, centroids), _ASSIGNMENTS
    )
    return Clustering(centroids, stage(assignments), rescanned)


def _beside(blocks: DataFrame, state: DataFrame) -> DataFrame:
    """Sort-merge join the heap state to the blocks without shuffling the blocks."""
    return blocks.join(state.hint("merge"), "block")


def _totals(state: DataFrame, k: int) -> tuple[np.ndarray, int]:
    """Sum ``totals`` and ``rescanned`` across all blocks without overflow."""
    exploded = state.select(F.posexplode(F.array_append("totals", F.col("rescanned"))))
    sums = (
        exploded.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38)"))).collect()
    )
    *totals, rescanned = (int(total) for _, total in sorted(sums))
    return np.array(totals, object).reshape(k, -1), rescanned


def _pack_blocks(
    scale: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        points = quantise(to_matrix(rows["vector"]), scale)
        buffer = io.BytesIO()
        np.save(buffer, points.astype(np.min_scalar_type(-1 - np.abs(points).max())))
        ids = pa.ListArray.from_arrays([0, len(rows)], rows["id"])
        yield pa.record_batch({"ids": ids, "points": [buffer.getvalue()]})


def _init_assignments(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        block = GapHeaps.scanned(_load_points(row), centroids)
        yield _serialize_state(row, block, len(block.points))


def _update_assignments(
    centroids: np.ndarray, drifts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        block = _load_heaps(row)
        yield _serialize_state(row, block, block.advance(centroids, drifts))


def _unpack_assignments(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        block = _load_heaps(row)
        ids = row["ids"].values
        clusters = block.clusters()
        distances = ((block.points - centroids[clusters]) ** 2).sum(axis=1)
        yield pa.record_batch(
            {"vec_id": ids, "cluster": clusters, "distance": distances}
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _load_points(row: pa.StructScalar) -> np.ndarray:
    return np.load(io.BytesIO(row["points"].as_py()))


def _load_heaps(row: pa.StructScalar) -> GapHeaps:
    heaps = [heap.values.to_numpy().tolist() for heap in row["heaps"]]
    totals = row["totals"].values.to_numpy().reshape(len(heaps), -1).copy()
    return GapHeaps(_load_points(row), heaps, totals)


def _serialize_state(
    row: pa.StructScalar, block: GapHeaps, rescanned: int
) -> pa.RecordBatch:
    columns = {
        "block": [row["block"].as_py()],
        "heaps": pa.array([block.heaps], pa.list_(pa.list_(pa.int64()))),
        "totals": [block.totals.ravel()],
        "rescanned": [rescanned],
    }
    return pa.record_batch(columns)
