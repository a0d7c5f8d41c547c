"""PageRank over the term adjacency graph (TextRank; Mihalcea and Tarau, 2004)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from termloom.errors import NotConvergedError
from termloom.learning.blocks import Block, BlockMatrix
from termloom.learning.term_arrays import TermState

_MAX_PASSES = 500


def term_centrality(
    neighbours: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Return PageRank as ``(term_id, degree, score)`` from ``(term_id, next_term_id)`` edges.

    Edges are undirected and unweighted. Scores sum to 1, each with a relative error of at most
    ``tolerance``. This bound holds once every absolute residual is at most ``tolerance`` times the
    teleport term, because the inverse of the system matrix is non-negative.
    """
    edges = neighbours.filter("term_id != next_term_id").selectExpr(
        "least(term_id, next_term_id) AS low", "greatest(term_id, next_term_id) AS high"
    )
    incidence = edges.distinct().selectExpr(
        "low", "array(low, high) AS term_ids", "array(1D, 1D) AS weights"
    )
    with BlockMatrix(incidence, 2, id_column="low") as matrix:
        _solve_conjugate_gradient(matrix, damping, tolerance)
    results = matrix.terms.table("results")
    return results.selectExpr(
        "term_id", "bigint(numbers[0]) AS degree", "numbers[1] AS score"
    )


def _column_sums(block: Block, _: None) -> np.ndarray:
    return block.combine(np.ones((1, len(block.row_ids))))


def _solve_conjugate_gradient(
    matrix: BlockMatrix, damping: float, tolerance: float
) -> None:
    """Solve (D - damping A) y = teleport by preconditioned conjugate gradient; y = score / degree.

    D and A are the degree and adjacency matrices. The Gram matrix of the incidence matrix is D + A.
    """
    teleport = (1 - damping) / max(matrix.n_terms, 1)
    initial_guess = 1 / max(matrix.n_entries, 1)

    def evaluate_solution(state: TermState) -> np.ndarray:
        state.results = np.vstack([state.degrees, state.degrees * state.shares])
        n_unconverged = np.sum(np.abs(state.residual) > tolerance * teleport)
        return np.array([np.sum(state.residual**2 / state.degrees), n_unconverged])

    def initialize_state(state: TermState) -> np.ndarray:
        state.degrees, state.shares, state.direction = state.sums, initial_guess, 0.0
        state.residual = teleport - (1 - damping) * state.degrees * initial_guess
        return evaluate_solution(state)

    def update_direction(beta: float, state: TermState) -> None:
        state.direction = state.residual / state.degrees + beta * state.direction

    def compute_curvature(state: TermState) -> np.ndarray:
        state.image = (
            1 + damping
        ) * state.degrees * state.direction - damping * state.sums
        return np.sum(state.direction * state.image)

    def update_solution(step_size: float, state: TermState) -> np.ndarray:
        state.shares = state.shares + step_size * state.direction
        state.residual = state.residual - step_size * state.image
        return evaluate_solution(state)

    matrix.total(_column_sums, None, 1)
    (rho, n_unconverged), prev_rho = matrix.terms.measure(initialize_state), np.inf
    for _ in range(_MAX_PASSES):
        if not n_unconverged:
            return
        matrix.terms.change(partial(update_direction, rho / prev_rho))
        matrix.gram("direction", 1)
        step_size, prev_rho = rho / matrix.terms.measure(compute_curvature), rho
        rho, n_unconverged = matrix.terms.measure(partial(update_solution, step_size))
    raise NotConvergedError(f"scores still move after {_MAX_PASSES} passes")
