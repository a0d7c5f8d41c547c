"""Latent Dirichlet allocation over the count matrix.

Short documents carry little co-occurrence signal, so randomly initialised topics, as in MLlib, stay
close to noise for many iterations. Here topics are initialised from the matrix's leading singular
vectors and refined by collapsed variational updates (Asuncion et al., 2009).
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.learning.blocks import Block, BlockMatrix, append_scalar_row
from termloom.learning.svd import svd_width, truncated_svd
from termloom.learning.term_arrays import TermState, list_column

_UPDATES_PER_DOCUMENT = 8
_INIT_TOLERANCE = 0.05

# Added to each term's document frequency, as a multiple of the mean, so that rare terms do not
# dominate the initialisation.
_RARE_TERM_DAMPING = 4


@dataclass(frozen=True)
class Topics:
    """Fitted distributions: ``(topic, term_id, probability)`` and ``(doc_id, topic, probability)``.

    Topics are numbered from 1.
    """

    terms: DataFrame
    documents: DataFrame


def fit_topics(
    cells: DataFrame,
    k: int = 5,
    topic_prior: float = 0.1,
    term_prior: float = 0.1,
    min_gain: float = 0.002,
) -> Topics:
    """Fit ``k`` topics until a pass improves per-token log-likelihood by less than ``min_gain``.

    The priors are the pseudo-counts of each topic in a document and of each term in a topic.
    """
    entries = F.collect_list(F.struct("term_id", "freq")).alias("entries")
    vectors = cells.repartition("doc_id").groupBy("doc_id").agg(entries)
    vectors = vectors.selectExpr(
        "doc_id", "entries.term_id AS term_ids", "entries.freq AS weights"
    )
    with BlockMatrix(vectors, svd_width(k)) as matrix:
        _init_topic_counts(matrix, k)
        _update_topics(matrix, term_prior)
        prev_log_likelihood, gain = -np.inf, np.inf
        while matrix.n_terms and gain >= min_gain:
            matrix.total(partial(_counts_and_likelihood, topic_prior), "topics", k + 1)
            log_likelihood = _update_topics(matrix, term_prior)
            prev_log_likelihood, gain = (
                log_likelihood,
                log_likelihood - prev_log_likelihood,
            )
    terms = matrix.terms.table("topics")
    mixtures = matrix.map(
        partial(_topic_mixtures, topic_prior),
        "topics",
        "doc_id long, numbers array<double>",
    )
    return Topics(
        _explode_by_topic(terms).select("topic", "term_id", "probability"),
        _explode_by_topic(mixtures),
    )


def _explode_by_topic(df: DataFrame) -> DataFrame:
    exploded = df.select(
        df.columns[0], F.posexplode("numbers").alias("topic", "probability")
    )
    return exploded.withColumn("topic", F.expr("topic + 1"))


def _update_topics(matrix: BlockMatrix, term_prior: float) -> float:
    """Update ``topics`` from the latest summed counts and return the per-token log-likelihood."""
    *token_counts, log_likelihood = matrix.terms.measure(
        lambda terms: terms.sums.sum(axis=1)
    )
    totals = np.vstack(token_counts) + term_prior * matrix.n_terms

    def update(terms: TermState) -> None:
        terms.topics = (terms.sums[:-1] + term_prior) / totals

    matrix.terms.change(update)
    return log_likelihood / max(sum(token_counts), 1)


def _normalize(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def _init_topic_counts(matrix: BlockMatrix, k: int) -> None:
    """Initialise per-topic term counts from a spectral split of the documents into ``k`` groups."""
    damping = _RARE_TERM_DAMPING * matrix.n_entries / max(matrix.n_terms, 1)

    def set_scale(terms: TermState) -> None:
        terms.scale = (terms.sums + damping) ** -0.5

    def apply_scale(source: str, target: str, terms: TermState) -> None:
        setattr(terms, target, getattr(terms, source) * terms.scale)

    def apply_gram(array_name: str, width: int) -> None:
        matrix.terms.change(partial(apply_scale, array_name, "scaled"))
        matrix.total(_presence_gram, "scaled", width)
        matrix.terms.change(partial(apply_scale, "sums", "sums"))

    matrix.total(_document_frequency, None, 1)
    matrix.terms.change(set_scale)
    vertices = _simplex_vertices(
        truncated_svd(matrix.terms, apply_gram, k, _INIT_TOLERANCE), k, matrix.n_rows
    )
    matrix.terms.change(partial(apply_scale, "directions", "scaled"))
    matrix.total(partial(_spectral_split_counts, vertices), "scaled", k + 1)


def _simplex_vertices(singular_values: np.ndarray, k: int, n_docs: int) -> np.ndarray:
    """Return one simplex vertex per topic, as coefficients of the singular vectors.

    The first vector only reflects term frequency and is excluded. The rest are scaled to equal
    variance.
    """
    simplex = np.linalg.qr(np.eye(k) - 1 / k).Q[:, : k - 1]
    padded = np.hstack([np.zeros((k, 1)), simplex])[:, : len(singular_values)]
    return padded * np.sqrt(n_docs) / singular_values


def _to_presence_block(block: Block) -> Block:
    """Return the block with its counts binarised and each row L2-normalised."""
    return replace(block, weights=(np.bincount(block.rows) ** -0.5)[block.rows])


def _document_frequency(block: Block, _: None) -> np.ndarray:
    return np.bincount(block.columns)[np.newaxis]


def _presence_gram(block: Block, directions: np.ndarray) -> np.ndarray:
    presence_block = _to_presence_block(block)
    return presence_block.combine(presence_block.project(directions))


def _spectral_split_counts(
    corners: np.ndarray, block: Block, directions: np.ndarray
) -> np.ndarray:
    logits = corners @ _to_presence_block(block).project(directions)
    return append_scalar_row(
        block.combine(_normalize(np.exp(logits - logits.max(axis=0)), axis=0)), 0
    )


def _infer_topics(
    block: Block, topics: np.ndarray, topic_prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's expected count per topic and each document's topic mixture."""
    likelihoods = topics[:, block.columns]
    posteriors = _normalize(likelihoods, axis=0)
    for _ in range(_UPDATES_PER_DOCUMENT):
        counts = np.stack(
            [np.bincount(block.rows, p * block.weights) for p in posteriors]
        )
        # Each token is conditioned on the rest of its document, so subtract its own contribution.
        posteriors = _normalize(
            likelihoods * (counts[:, block.rows] - posteriors + topic_prior), axis=0
        )
    return posteriors * block.weights, _normalize(counts + topic_prior, axis=0)


def _counts_and_likelihood(
    topic_prior: float, block: Block, topics: np.ndarray
) -> np.ndarray:
    expected_counts, mixtures = _infer_topics(block, topics, topic_prior)
    counts = np.stack(
        [np.bincount(block.columns, weights) for weights in expected_counts]
    )
    token_probs = (topics[:, block.columns] * mixtures[:, block.rows]).sum(axis=0)
    return append_scalar_row(counts, block.weights @ np.log(token_probs))


def _topic_mixtures(topic_prior: float, block: Block, topics: np.ndarray) -> dict:
    mixtures = _infer_topics(block, topics, topic_prior)[1]
    return {"doc_id": block.row_ids, "numbers": list_column(mixtures.T)}
