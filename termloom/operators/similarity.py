"""Exact all-pairs cosine similarity search over documents, without a cross join."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.arrays import with_optimizer_barrier
from termloom.functions.scores import round_score
from termloom.operators.prefix_filter import Tile, min_shared_mass
from termloom.operators.weighting import with_idf
from termloom.plans.joins import (
    LookupTable,
    self_join_by_bucket,
    join_lookup,
    checkpoint_lookup_table,
)
from termloom.plans.scratch import checkpoint, stage
from termloom.plans.sizes import shuffle_partitions, compute_task_count

# A document with more prefix terms than this is matched on single terms instead of term pairs.
MAX_LEADING_TERMS = 32

_ENTRIES_PER_GROUP = 250_000

# A group is split into tiles if it has too many entries, or too many vectors with the same prefix.
_ENTRIES_PER_TILE = 1_000_000
_ALIKE_PER_TILE = 2048


def similar_document_pairs(cells: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Return ``(doc_id_a, doc_id_b, cosine, n_shared)`` for all pairs that reach ``min_cosine``.

    Duplicates are expanded into pairs only in this final step. If a text has too many duplicates
    for their pairs to be useful, call :func:`find_similar_distinct_vectors` directly.
    """
    pairs, duplicates = find_similar_distinct_vectors(cells, min_cosine)
    for side in ("doc_id_a", "doc_id_b"):
        members = duplicates.renamed(original=side, doc_id="copy")
        # Repartition before each fan-out, or a pair of large groups would end up in a single task.
        pairs = pairs.repartition(
            shuffle_partitions(cells.sparkSession), "doc_id_a", "doc_id_b"
        )
        pairs = join_lookup(pairs, members, side, "left").withColumn(
            side, F.coalesce("copy", side)
        )
        pairs = pairs.drop("copy", "n_terms")
    cross_group = pairs.selectExpr(
        *_ordered_pair_exprs("doc_id_a", "doc_id_b"), "cosine", "n_shared"
    )
    within_group = self_join_by_bucket(duplicates.rows, ["original"], "doc_id")
    return cross_group.union(
        within_group.selectExpr("a.doc_id", "b.doc_id", "1D", "a.n_terms")
    )


def find_similar_distinct_vectors(
    cells: DataFrame, min_cosine: float = 0.9
) -> tuple[DataFrame, LookupTable]:
    """Return similar pairs of distinct vectors, and ``(doc_id, n_terms, original)`` for duplicates.

    Vectors are deduplicated before the search, keeping the lowest document id as the ``original``.

    The search extends prefix filtering (Bayardo et al., 2007) to two terms. Terms are ordered
    rarest first, and mass means squared weight. If p and q are the first two terms a vector shares
    with another, only p and the terms from q onward contribute to their cosine, so these must hold
    ``min_cosine`` squared of its mass. Few pairs (p, q) pass that test, both terms are rare, and
    only documents that share such a pair are compared.

    The terms that can be p are a vector's prefix (or leading) terms. A wide vector, one with a long
    prefix, would generate too many pairs, so it is matched with all others on p alone.

    Candidate pairs grow faster than the corpus, so they are never shuffled. Terms are hashed into
    groups, each vector is replicated to the groups of its prefix terms, and each candidate is
    verified by the task that generates it.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vectors = checkpoint_lookup_table(_build_rarest_first_vectors(cells))
    duplicates = checkpoint_lookup_table(_find_duplicate_vectors(vectors.rows))
    originals = join_lookup(vectors.rows, duplicates, "doc_id", "left", skewed=False)
    originals = originals.filter("coalesce(original, doc_id) = doc_id")

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from Tile(pa.concat_batches(list(batches)), min_cosine).close_pairs()

    id_type = cells.schema["doc_id"].dataType.simpleString()
    tiles = _assign_tiles(originals, min_shared_mass(min_cosine)).groupBy(
        "group", "low", "high"
    )
    scored = tiles.applyInArrow(
        search_tile, f"a {id_type}, b {id_type}, cosine double, n_shared long"
    )
    similar = scored.filter(round_score("cosine") >= min_cosine)
    pairs = similar.selectExpr(*_ordered_pair_exprs("a", "b"), "cosine", "n_shared")
    return stage(pairs.dropDuplicates(["doc_id_a", "doc_id_b"])), duplicates


def _ordered_pair_exprs(column: str, other: str) -> tuple[str, str]:
    return (
        f"least({column}, {other}) AS doc_id_a",
        f"greatest({column}, {other}) AS doc_id_b",
    )


def _find_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return the documents whose vector is identical to another document's.

    Candidates are found by digest, then compared in full with their original. A vector that only
    has a hash collision is not a duplicate, and is searched like any other.
    """
    vector = F.struct("term_ids", "weights")
    digests = vectors.select(
        "doc_id", vector.alias("vector"), _digest(vector).alias("digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    candidates = checkpoint(
        join_lookup(digests, groups.filter("n > 1").drop("n"), "digest")
    )
    originals = candidates.filter("doc_id = original").selectExpr(
        "original", "vector AS copied"
    )
    confirmed = join_lookup(candidates, originals, "original").filter("vector = copied")
    return confirmed.selectExpr(
        "doc_id", "size(vector.term_ids) AS n_terms", "original"
    )


def _digest(vector: Column) -> Column:
    return F.xxhash64(vector)


def _build_rarest_first_vectors(cells: DataFrame) -> DataFrame:
    """Build unit vectors, rarest term first, with each term's suffix mass in ``rests``."""
    suffix_window = Window.partitionBy("doc_id").orderBy("idf", "term_id")
    entries = with_idf(cells, cells).withColumn("weight", F.expr("freq * idf"))
    entries = entries.withColumn(
        "rest", F.sum(F.expr("weight * weight")).over(suffix_window)
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("idf", "term_id", "weight", "rest")), asc=False
    )
    vectors = entries.groupBy("doc_id").agg(
        ordered.alias("entries"), F.max("rest").alias("mass")
    )
    return vectors.filter("mass > 0").selectExpr(
        "doc_id",
        "entries.term_id AS term_ids",
        "transform(entries.weight, weight -> weight / sqrt(mass)) AS weights",
        "transform(entries.rest, rest -> rest / mass) AS rests",
    )


def _assign_tiles(vectors: DataFrame, min_mass: float) -> DataFrame:
    """Build the :class:`Tile` input rows for each ``group`` and tile pair (``low``, ``high``)."""
    spark = vectors.sparkSession
    prefix_length = F.size(
        F.filter("rests", lambda suffix_mass: suffix_mass >= min_mass)
    )
    sized = vectors.select(
        "doc_id",
        "term_ids",
        "weights",
        with_optimizer_barrier(prefix_length).alias("n"),
    )
    (n_entries,) = sized.selectExpr(
        f"sum(least(n, {MAX_LEADING_TERMS}) * size(weights))"
    ).first()
    n_groups = compute_task_count(spark, n_entries, _ENTRIES_PER_GROUP)

    groups = F.expr(
        f"transform(slice(term_ids, 1, n), term -> pmod(xxhash64(term), {n_groups}))"
    )
    indices = "filter(sequence(0, n - 1), at -> groups[at] = it)"
    bucketed = sized.withColumn("groups", with_optimizer_barrier(groups)).selectExpr(
        "doc_id",
        "term_ids",
        "weights",
        f"n > {MAX_LEADING_TERMS} AS wide",
        f"inline(transform(array_distinct(groups), it -> (it, {indices}))) AS (group, firsts)",
    )

    prefix_stats = bucketed.groupBy(
        "group", F.expr("hash(slice(term_ids, firsts[0] + 1, 2))")
    ).agg(F.count("*").alias("n"), F.sum(F.size("term_ids")).alias("entries"))
    n_tiles = f"ceil(greatest(sum(entries) / {_ENTRIES_PER_TILE}, max(n) / {_ALIKE_PER_TILE}))"
    tiled = (
        join_lookup(
            bucketed,
            prefix_stats.groupBy("group").agg(F.expr(n_tiles).alias("tiles")),
            "group",
        )
        .withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
        .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
    )
    n_tasks = max(n_groups, shuffle_partitions(spark))
    return tiled.drop("tiles", "other").repartition(n_tasks, "group", "low", "high")
