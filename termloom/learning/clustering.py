"""Spherical k-means over document vectors.

MLlib's k-means initialises centroids from single documents, which share no terms with most other
short documents, and it may leave clusters empty. This implementation starts from an even split
and reseeds empty clusters.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.errors import NotConvergedError
from termloom.learning.blocks import Block, BlockMatrix, append_scalar_row
from termloom.learning.term_arrays import TermState
from termloom.plans.scratch import checkpoint

_MAX_PASSES = 500

# A document counts as reassigned only if its cosine similarity improves by more than this.
_MIN_GAIN = 1e-7
_SAME_DIRECTION_COSINE = 1 - 1e-12


@dataclass(frozen=True)
class Clustering:
    """Assignments ``(doc_id, cluster_id, cosine)`` and centroids ``(cluster_id, term_id, weight)``.

    Centroids have unit length.
    """

    documents: DataFrame
    centres: DataFrame


def cluster_documents(
    vectors: DataFrame, k: int = 5, tolerance: float = 0.008
) -> Clustering:
    """Group documents into ``k`` clusters, numbered from 1 in order of their minimum ``doc_id``.

    Iterates until the fraction of documents with a closer centroid than their assigned one is at
    most ``tolerance``. Returns fewer clusters only if there are too few distinct vectors.
    """
    with BlockMatrix(vectors, 2 * k) as matrix:
        _fit(matrix, k, tolerance)
        schema = "doc_id long, place long, cosine double"
        assignments = checkpoint(matrix.map(_cluster_assignments, "last_two", schema))
    centres = matrix.terms.table("centres")

    min_doc_ids = (
        assignments.groupBy("place").agg(F.min("doc_id").alias("doc_id")).collect()
    )
    order = [row.place for row in sorted(min_doc_ids, key=lambda row: row.doc_id)]
    cluster_id = F.array_position(
        F.lit(order).cast("array<long>"), F.col("place").cast("long")
    )
    cluster_id = cluster_id.cast("int").alias("cluster_id")
    weights = centres.selectExpr("term_id", "posexplode(numbers) AS (place, weight)")
    return Clustering(
        assignments.select("doc_id", cluster_id, "cosine"),
        weights.filter("weight != 0").select(cluster_id, "term_id", "weight"),
    )


def _fit(matrix: BlockMatrix, k: int, tolerance: float) -> None:
    """Run k-means to convergence and store the centroids in ``centres``.

    ``last_two`` stacks them with the previous centroids, which determined the assignments.
    """
    array_name, check_convergence = None, False
    for _ in range(_MAX_PASSES):
        matrix.total(partial(_reassign_clusters, k), array_name, k + 1)
        *squared_norms, n_moved = matrix.terms.measure(_squared_norms_and_move_count)
        if check_convergence and n_moved <= tolerance * matrix.n_rows:
            return
        matrix.terms.change(partial(_update_centroids, np.sqrt(squared_norms)))
        array_name, check_convergence = "last_two", array_name is not None
        for empty_cluster in np.flatnonzero(np.equal(squared_norms, 0)):
            if not _reseed_empty_cluster(matrix, empty_cluster):
                break
            check_convergence = False
    raise NotConvergedError(f"clusters still change after {_MAX_PASSES} passes")


def _reassign_clusters(k: int, block: Block, last_two: np.ndarray | None) -> np.ndarray:
    """Return the vector sum of each new cluster and the number of reassigned documents."""
    nearest, n_moved = block.row_ids % k, 0
    if last_two is not None:
        cosines, previous = np.split(block.project(last_two), 2)
        nearest = cosines.argmax(axis=0)
        assigned = _assigned_cosines(cosines, previous.argmax(axis=0))
        n_moved = np.count_nonzero(cosines.max(axis=0) - assigned > _MIN_GAIN)
    return append_scalar_row(
        block.combine(nearest == np.arange(k)[:, np.newaxis]), n_moved
    )


def _squared_norms_and_move_count(terms: TermState) -> np.ndarray:
    return np.append(np.sum(terms.sums[:-1] ** 2, axis=1), terms.sums[-1].sum())


def _update_centroids(lengths: np.ndarray, terms: TermState) -> None:
    centres = terms.sums[:-1] / np.where(lengths > 0, lengths, 1)[:, np.newaxis]
    terms.last_two = np.vstack([centres, getattr(terms, "centres", centres)])
    terms.centres = centres


def _reseed_empty_cluster(matrix: BlockMatrix, cluster: int) -> bool:
    """Reseed ``cluster`` with the document farthest from its nearest centroid.

    Returns False if every document already coincides with a centroid.
    """
    schema = "cosine double, doc_id long, term_ids array<long>, weights array<double>"
    outlier = (
        matrix.map(_find_farthest_document, "centres", schema)
        .orderBy("cosine", "doc_id")
        .first()
    )
    if outlier is None or outlier.cosine >= _SAME_DIRECTION_COSINE:
        return False

    def set_centroid(terms: TermState) -> None:
        _, dst, src = np.intersect1d(terms.ids, outlier.term_ids, return_indices=True)
        terms.centres[cluster, dst] = terms.last_two[cluster, dst] = np.take(
            outlier.weights, src
        )

    matrix.terms.change(set_centroid)
    return True


def _find_farthest_document(block: Block, centres: np.ndarray) -> dict:
    max_cosines = block.project(centres).max(axis=0)
    row = np.lexsort((block.row_ids, max_cosines))[0]
    row_mask = block.rows == row
    return {
        "cosine": max_cosines[[row]],
        "doc_id": block.row_ids[[row]],
        "term_ids": [block.term_ids[block.columns[row_mask]]],
        "weights": [block.weights[row_mask]],
    }


def _cluster_assignments(block: Block, last_two: np.ndarray) -> dict:
    cosines, previous = np.split(block.project(last_two), 2)
    labels = previous.argmax(axis=0)
    return {
        "doc_id": block.row_ids,
        "place": labels,
        "cosine": _assigned_cosines(cosines, labels),
    }


def _assigned_cosines(cosines: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return cosines[labels, np.arange(len(labels))]
