"""Dense term embeddings from co-occurrence counts.

The embeddings factorise the positive pointwise mutual information (PPMI) matrix of terms and their
contexts, which skip-gram training approximates (Levy and Goldberg, 2014). Unlike skip-gram, this
gives the same result on any number of executors, reads the corpus once, and then works on a table
bounded by the vocabulary size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from termloom.functions.arrays import array_sum
from termloom.functions.scores import round_score
from termloom.learning.svd import latent_semantic_analysis
from termloom.operators.lexicon import Lexicon
from termloom.operators.neighbours import term_neighbours
from termloom.operators.pruning import filter_by_terms
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint, stage
from termloom.plans.sizes import shuffle_partitions

# Context counts are raised to this power to reduce PMI's bias towards rare contexts.
_CONTEXT_SMOOTHING = 0.75
_SVD_TOLERANCE = 0.05
_PROBES_AT_ONCE = 1024
_CANDIDATES_AT_ONCE = 8192


def fit_term_embeddings(
    lines: DataFrame, lexicon: Lexicon, dimensions: int = 32, reach: int = 4
) -> DataFrame:
    """Return a unit-length embedding ``(term_id, vector)`` for every term in the corpus.

    Co-occurrences within a window of ``reach`` terms are weighted by inverse distance. A term that
    is always alone in its line, or has no positive PMI with any context, gets the zero vector.
    """
    pairs = term_neighbours(lines, lexicon, reach, keep_last=True).groupBy(
        F.least("term_id", "next_term_id").alias("low"),
        F.when(
            F.isnotnull("next_term_id"), F.greatest("term_id", "next_term_id")
        ).alias("high"),
    )
    pairs = checkpoint(
        pairs.agg(F.expr("sum(copies / distance) AS together"))
    ).selectExpr("stack(2, low, high, high, low) AS (term_id, context_id)", "together")
    corpus_terms = pairs.select("term_id").dropna().distinct()
    counts = pairs.dropna()
    marginals = checkpoint_lookup_table(
        counts.groupBy("term_id").agg(F.sum("together").alias("total"))
    )
    contexts = marginals.renamed(term_id="context_id", total="context_total")
    smoothed_total = marginals.rows.agg(
        F.sum(F.pow("total", _CONTEXT_SMOOTHING))
    ).scalar()
    expected_count = (
        F.col("total") * F.pow("context_total", _CONTEXT_SMOOTHING) / smoothed_total
    )
    pmi = F.log(F.col("together") / expected_count)

    # Treat each term as a document of its contexts, bounded by the vocabulary size. A frequent term
    # co-occurs with nearly all others, but only the few with positive PMI are collected.
    entries = join_lookup(
        join_lookup(counts, marginals, "term_id"), contexts, "context_id"
    )
    row = F.collect_list(F.struct("context_id", "weight")).alias("row")
    ppmi_vectors = (
        entries.withColumn("weight", pmi)
        .filter("weight > 0")
        .groupBy("term_id")
        .agg(row)
        .selectExpr(
            "term_id AS doc_id", "row.context_id AS term_ids", "row.weight AS weights"
        )
    )
    space = latent_semantic_analysis(ppmi_vectors, dimensions, _SVD_TOLERANCE)

    # Symmetric weighting: terms and contexts are each scaled by the singular values' square roots.
    sqrt_values = F.lit(np.sqrt(space.singular_values).tolist()).cast("array<double>")
    scaled = F.zip_with(
        "coordinates", sqrt_values, lambda coordinate, root: coordinate / root
    )
    term_vectors = space.documents.withColumn("numbers", scaled)
    norm = F.sqrt(array_sum(F.expr("transform(numbers, x -> x * x)")))
    vector_sql = "transform(numbers, x -> float(if(norm > 0, x / norm, 0))) AS vector"
    embeddings = term_vectors.withColumn("norm", norm).selectExpr(
        "doc_id AS term_id", vector_sql
    )
    zeros = F.array_repeat(F.lit(0).cast("float"), len(space.singular_values))
    all_terms = corpus_terms.join(embeddings, "term_id", "left")
    return all_terms.withColumn("vector", F.coalesce("vector", zeros))


def find_related_terms(
    embeddings: DataFrame, query_terms: DataFrame, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query term, excluding the term itself.

    Returns ``(term_id, rank, related_term_id, cosine)``. Each task compares one block of queries
    with one tile of the vocabulary and emits only its top matches, so both can be of any size.
    """
    candidates = checkpoint(embeddings.select("term_id", "vector"))
    queries = stage(filter_by_terms(candidates, query_terms))
    n_buckets = {
        "block": max(math.ceil(queries.count() / _PROBES_AT_ONCE), 1),
        "tile": max(math.ceil(candidates.count() / _CANDIDATES_AT_ONCE), 1),
    }

    def group_by_bucket(
        rows: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        rows = rows.withColumn(
            hash_col, F.pmod(F.xxhash64("term_id"), F.lit(n_buckets[hash_col]))
        )
        rows = rows.withColumn(
            replica_col,
            F.explode(F.expr(f"sequence(0L, {n_buckets[replica_col] - 1})")),
        )
        return rows.repartition(
            shuffle_partitions(rows.sparkSession), *n_buckets
        ).groupBy(*n_buckets)

    def find_nearest(block: pa.Table, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("term_id")
        has_pairs = len(block) and len(tile)
        cosines = (
            _to_dense_matrix(block) @ _to_dense_matrix(tile).T
            if has_pairs
            else np.empty((len(block), len(tile)))
        )
        top_indices = np.argsort(-cosines.round(9), axis=1, kind="stable")[:, : k + 1]
        return pa.table(
            {
                "term_id": np.repeat(block["term_id"].to_numpy(), top_indices.shape[1]),
                "related_term_id": tile["term_id"].to_numpy()[top_indices].ravel(),
                "cosine": np.take_along_axis(cosines, top_indices, axis=1).ravel(),
            }
        )

    cogrouped = group_by_bucket(queries, "block", "tile").cogroup(
        group_by_bucket(candidates, "tile", "block")
    )
    matches = cogrouped.applyInArrow(
        find_nearest, "term_id long, related_term_id long, cosine double"
    )
    related = matches.filter("term_id != related_term_id AND cosine > 0")
    top_k = top_per_group(
        related, "term_id", [round_score("cosine").desc(), "related_term_id"], k
    )
    return top_k.select("term_id", "rank", "related_term_id", "cosine")


def _to_dense_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)
