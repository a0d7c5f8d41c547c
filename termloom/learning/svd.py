"""Truncated singular value decomposition (SVD) and latent semantic analysis."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.errors import NotConvergedError
from termloom.learning.blocks import Block, BlockMatrix
from termloom.learning.term_arrays import TermArrays, TermState, list_column

_OVERSAMPLING = 10
_BLOCKS_BEFORE_RESTART = 8
_MAX_PASSES = 200

# Eigenvalues below this fraction of the largest are treated as zero.
_RANK_CUTOFF = 1e-12


@dataclass(frozen=True)
class LatentSpace:
    """The result of latent semantic analysis.

    ``loadings`` is ``(component, term_id, singular_value, loading)`` and ``documents`` is
    ``(doc_id, coordinates)``.
    """

    singular_values: np.ndarray
    loadings: DataFrame
    documents: DataFrame


def latent_semantic_analysis(
    vectors: DataFrame, k: int = 10, tolerance: float = 0.01
) -> LatentSpace:
    """Compute the top ``k`` components of the uncentred vectors, or fewer if the rank is lower."""
    with BlockMatrix(vectors, svd_width(k)) as matrix:
        values = truncated_svd(matrix.terms, matrix.gram, k, tolerance)
    documents = matrix.map(
        _project_documents, "directions", "doc_id long, coordinates array<double>"
    )

    value = (
        F.lit(values.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("singular_value")
    )
    terms = matrix.terms.table("directions")
    loadings = terms.selectExpr(
        "term_id", "posexplode(numbers) AS (pos, loading)"
    ).select(F.expr("pos + 1 AS component"), "term_id", value, "loading")
    return LatentSpace(values, loadings, documents)


def svd_width(k: int) -> int:
    """Return the number of vectors per pass of :func:`truncated_svd`, including oversampling."""
    return k + _OVERSAMPLING


def truncated_svd(
    terms: TermArrays, gram: Callable[[str, int], None], k: int, tolerance: float
) -> np.ndarray:
    """Return the top ``k`` singular values and store the right singular vectors in ``directions``.

    ``gram`` makes one pass over the data, like :meth:`BlockMatrix.gram`. Block Lanczos (Musco and
    Musco, 2015) needs about ten such passes where single-vector Lanczos needs a hundred. It stops
    once every residual norm is at most ``tolerance`` times its squared singular value. Signs are
    chosen so that each vector's largest-magnitude entry is positive.
    """
    width = svd_width(k)
    dot_products = terms.measure(partial(_init_random_directions, width))
    if not dot_products.any():
        return np.empty(0)

    for _ in range(_MAX_PASSES):
        # Orthonormalise twice for full numerical accuracy.
        dot_products = terms.measure(
            partial(_combine_new_directions, _orthonormal_coefficients(dot_products))
        )
        coeffs = _orthonormal_coefficients(dot_products)
        terms.change(partial(_combine_new_directions, coeffs))
        gram("fresh", len(coeffs))

        eigvals, coeffs = np.linalg.eigh(terms.measure(_extend_basis))
        eigvals = eigvals[::-1]
        coeffs = np.ascontiguousarray(coeffs.T[::-1])
        dot_products = terms.measure(
            partial(_compute_residuals, eigvals, coeffs, width)
        )
        noise_floor = _RANK_CUTOFF * eigvals[0]
        if (
            np.sqrt(dot_products.diagonal()[:k])
            <= tolerance * eigvals[:k] + noise_floor
        ).all():
            rank = int((eigvals[:k] > noise_floor).sum())
            max_pos, max_neg = terms.measure(_direction_extremes, np.maximum)[:, :rank]
            terms.change(
                partial(_finalize_directions, np.where(max_pos < max_neg, -1, 1))
            )
            return np.sqrt(eigvals[:rank])
    raise NotConvergedError(f"singular vectors still move after {_MAX_PASSES} passes")


def _init_random_directions(width: int, terms: TermState) -> np.ndarray:
    """Initialise pseudorandom directions from term ids alone, using the SplitMix64 mixer."""
    bits = (
        terms.ids.view(np.uint64) * np.uint64(width)
        + np.arange(width, dtype=np.uint64)[:, None]
    )
    for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        bits = (bits ^ bits >> np.uint64(30)) * np.uint64(factor) + np.uint64(1)
    terms.fresh = bits.view(np.int64) / 2.0**63
    terms.basis = terms.images = terms.directions = np.empty((0, len(terms.ids)))
    return _direction_dot_products(terms)


def _direction_dot_products(terms: TermState) -> np.ndarray:
    """Return the dot products of the new directions with each other, then with the basis."""
    return np.hstack([terms.fresh @ terms.fresh.T, terms.fresh @ terms.basis.T])


def _orthonormal_coefficients(dot_products: np.ndarray) -> np.ndarray:
    """Return coefficients that orthonormalise the new directions against the existing basis."""
    gram, projections = np.hsplit(dot_products, [len(dot_products)])
    eigvals, eigvecs = np.linalg.eigh(gram - projections @ projections.T)
    nonzero = eigvals > _RANK_CUTOFF * eigvals.max(initial=0.0)
    whitening = (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])).T
    return np.hstack([whitening, -whitening @ projections])


def _combine_new_directions(mixes: np.ndarray, terms: TermState) -> np.ndarray:
    new_coeffs, basis_coeffs = np.hsplit(mixes, [len(terms.fresh)])
    terms.fresh = new_coeffs @ terms.fresh + basis_coeffs @ terms.basis
    return _direction_dot_products(terms)


def _extend_basis(terms: TermState) -> np.ndarray:
    terms.basis = np.vstack([terms.basis, terms.fresh])
    terms.images = np.vstack([terms.images, terms.sums])
    return terms.basis @ terms.images.T


def _compute_residuals(
    squares: np.ndarray, mixes: np.ndarray, width: int, terms: TermState
) -> np.ndarray:
    terms.directions = mixes[:width] @ terms.basis
    terms.fresh = (
        mixes[:width] @ terms.images - squares[:width, np.newaxis] * terms.directions
    )
    if len(terms.basis) >= _BLOCKS_BEFORE_RESTART * width:
        top_eigvecs = mixes[: 2 * width]
        terms.basis, terms.images = (
            top_eigvecs @ terms.basis,
            top_eigvecs @ terms.images,
        )
    return _direction_dot_products(terms)


def _direction_extremes(terms: TermState) -> np.ndarray:
    return np.stack([terms.directions.max(axis=1), -terms.directions.min(axis=1)])


def _finalize_directions(signs: np.ndarray, terms: TermState) -> None:
    terms.directions = terms.directions[: len(signs)] * signs[:, np.newaxis]
    del terms.basis, terms.images, terms.fresh, terms.sums


def _project_documents(block: Block, directions: np.ndarray) -> dict:
    return {
        "doc_id": block.row_ids,
        "coordinates": list_column(block.project(directions).T),
    }
