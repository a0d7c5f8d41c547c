"""Approximate nearest neighbours for every document, at a cost linear in the number of cells."""

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.scores import round_score
from termloom.operators.vectors import build_unit_vectors, explode_vectors, with_cosine
from termloom.operators.weighting import with_idf
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint, checkpoint_with_metrics
from termloom.plans.sizes import compute_task_count

log = logging.getLogger(__name__)

# The audit's confidence bound is this many standard errors above the observed shortfall.
_STANDARD_ERRORS = 4
_ROUNDING_TOLERANCE = 1e-9

# Each retry builds pair keys from this many additional terms per document.
_PAIRED_TERMS_STEP = 8

# Partial cosines can misrank close candidates, so a few extra are scored exactly.
_EXTRA_CANDIDATES = 2

# Small enough for a task to aggregate in memory.
_MATCHES_PER_TASK = 3_000_000


def related_documents(
    cells: DataFrame,
    k: int = 5,
    min_quality: float = 0.9,
    first_audit: int = 256,
    max_paired_terms: int = 32,
) -> DataFrame:
    """Return ``(doc_id, rank, related_doc_id, cosine)`` for up to ``k`` neighbours per document.

    A document is compared only with its terms' champion lists (the few documents in which each term
    has the highest weight), so the cost is linear in the number of cells. The cosines are exact.
    The search is retried with longer champion lists, and with pairs of up to ``max_paired_terms``
    terms as extra blocking keys, until the sum of all cosines reaches ``min_quality`` of the
    optimum. In the limit it becomes an exact search.

    The overall shortfall is bounded, at four standard errors, by an audit: an exact search for a
    random sample of ``first_audit`` documents. Whenever that bound is inconclusive, the sample size
    is quadrupled, up to the whole corpus.
    """
    vectors = checkpoint_lookup_table(
        build_unit_vectors(with_idf(cells, cells), by_weight=True)
    )
    n_docs = vectors.rows.count()
    sample_size = first_audit
    depth, paired_terms = k + 1, 0
    while True:
        suggestions = _suggest_related_documents(vectors, k, depth, paired_terms)
        related, metrics = checkpoint_with_metrics(
            suggestions, total=F.expr("coalesce(sum(cosine), 0)")
        )
        if depth >= n_docs:
            return related
        max_shortfall = (
            metrics["total"] / n_docs * (1 / min_quality - 1) + _ROUNDING_TOLERANCE
        )
        while True:
            shortfall, margin = _estimate_mean_shortfall(
                related, vectors, k, sample_size, n_docs
            )
            if abs(shortfall - max_shortfall) >= margin:
                break
            sample_size *= 4
        log.info(
            "champion depth %d falls short by %.4f +- %.4f", depth, shortfall, margin
        )
        if shortfall <= max_shortfall:
            return related
        depth = depth * 2
        paired_terms = min(paired_terms + _PAIRED_TERMS_STEP, max_paired_terms)


def _suggest_related_documents(
    vectors: LookupTable, k: int, depth: int, paired_terms: int
) -> DataFrame:
    keys = _build_blocking_keys(vectors.rows, paired_terms)
    top_docs = top_per_group(keys, "key", [F.desc("weight"), "doc_id"], depth).drop(
        "rank"
    )
    champions = checkpoint_lookup_table(top_docs).renamed(
        doc_id="related_doc_id", weight="related_weight"
    )
    # Whole vectors are cheaper to shuffle than their keys, and all later steps group by document.
    n_tasks = compute_task_count(
        keys.sparkSession, keys.count() * depth, _MATCHES_PER_TASK
    )
    keys = _build_blocking_keys(
        vectors.rows.repartition(n_tasks, "doc_id"), paired_terms
    )
    matches = join_lookup(
        _prune_blocking_keys(keys, champions.rows, depth), champions, "key"
    )
    candidates = _partial_cosines(matches, depth + _EXTRA_CANDIDATES).drop(
        "score", "rank"
    )
    scored = with_cosine(candidates, vectors, "doc_id", "related_doc_id")
    ranked = top_per_group(
        scored, "doc_id", [round_score("cosine").desc(), "related_doc_id"], k
    )
    return ranked.select("doc_id", "rank", "related_doc_id", "cosine")


def _build_blocking_keys(vectors: DataFrame, paired_terms: int) -> DataFrame:
    keys = explode_vectors(vectors).selectExpr("doc_id", "term_id AS key", "weight")
    if paired_terms:
        keys = keys.unionByName(_build_term_pair_keys(vectors, paired_terms))
    return keys.filter("weight > 0")


def _prune_blocking_keys(
    keys: DataFrame, champions: DataFrame, depth: int
) -> DataFrame:
    """Drop a document's keys whose top champion scores below another key's full champion list."""
    ranges = champions.groupBy("key").agg(
        F.expr("max(related_weight) AS best"),
        F.expr(f"if(count(*) = {depth}, min(related_weight), 0) AS last"),
    )
    lower_bound = F.max(F.expr("weight * last")).over(Window.partitionBy("doc_id"))
    with_bounds = join_lookup(keys, ranges, "key").withColumn("assured", lower_bound)
    return with_bounds.filter("weight * best >= assured").select(keys.columns)


def _build_term_pair_keys(vectors: DataFrame, n_terms: int) -> DataFrame:
    """Build a key for each pair among a vector's last (highest-weighted) ``n_terms`` terms."""
    indices = f"sequence(greatest(size(weights) - {n_terms}, 0), size(weights) - 1)"
    return (
        vectors.selectExpr("*", f"explode({indices}) AS p")
        .selectExpr("*", "explode(sequence(p, size(weights) - 1)) AS q")
        .filter("p < q")
        .selectExpr(
            "doc_id",
            "xxhash64(term_ids[p]) ^ xxhash64(term_ids[q]) AS key",
            "(weights[p] + weights[q]) / sqrt(2) AS weight",
        )
    )


def _partial_cosines(matches: DataFrame, k: int) -> DataFrame:
    """Return each document's top ``k`` candidates by ``score``, summed over their matched keys."""
    pairs = matches.filter("doc_id != related_doc_id").groupBy(
        "doc_id", "related_doc_id"
    )
    scores = pairs.agg(F.expr("sum(weight * related_weight) AS score"))
    return top_per_group(scores, "doc_id", [F.desc("score"), "related_doc_id"], k)


def _estimate_mean_shortfall(
    related: DataFrame, vectors: LookupTable, k: int, sample_size: int, n_docs: int
) -> tuple[float, float]:
    """Estimate the mean gap between exact and suggested top-k cosine sums, and its error margin."""
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(n_docs)) < sample_size
    suggested = related.filter(is_sampled)
    sums = suggested.groupBy("doc_id").agg(
        F.sum("cosine").alias("found"),
        F.expr(f"max(if(rank = {k}, cosine, 0)) AS last"),
    )
    sample = checkpoint(
        vectors.rows.filter(is_sampled).join(sums, "doc_id", "left").fillna(0)
    )
    candidates = _find_audit_candidates(sample, vectors.rows).union(
        suggested.select("doc_id", "related_doc_id")
    )
    scored = with_cosine(candidates.distinct(), vectors, "related_doc_id", "doc_id")
    exact_top_k = top_per_group(scored, "doc_id", [F.desc("cosine")], k).groupBy(
        "doc_id"
    )
    joined = sample.join(
        exact_top_k.agg(F.sum("cosine").alias("best")), "doc_id", "left"
    )
    shortfall = F.coalesce("best", F.lit(0.0)) - F.col("found")
    n, mean, stddev = joined.agg(
        F.count("*"), F.avg(shortfall), F.stddev(shortfall)
    ).first()
    if n == n_docs:
        return mean, 0.0
    # Add one worst-case document (k / n) to account for rare outliers that the sample missed.
    return (
        (mean, _STANDARD_ERRORS * stddev / math.sqrt(n) + k / n)
        if n > 1
        else (0.0, math.inf)
    )


def _find_audit_candidates(sample: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return ``(doc_id, related_doc_id)`` pairs that may beat a sampled document's ``last`` cosine.

    A term contributes at most its weight times its maximum weight in the corpus. Terms whose upper
    bounds sum to less than ``last`` can be skipped if that slack is added to the scores (MaxScore;
    Turtle and Flood, 1995). This misses no candidates and avoids the longest posting lists.
    """
    postings = explode_vectors(vectors).toDF(
        "related_doc_id", "term_id", "related_weight"
    )
    max_weights = postings.groupBy("term_id").agg(F.max("related_weight").alias("peak"))
    entries = explode_vectors(sample).filter("weight > 0").join(max_weights, "term_id")
    max_score = F.expr("weight * peak")
    doc_window = Window.partitionBy("doc_id")
    entries = entries.withColumn(
        "reach", F.sum(max_score).over(doc_window.orderBy(max_score))
    )
    slack = F.max(F.expr("if(reach < last, reach, 0)")).over(doc_window)
    essential_terms = entries.withColumn("slack", slack).filter("reach >= last")
    matches = join_lookup(postings, essential_terms, "term_id").filter(
        "doc_id != related_doc_id"
    )
    pairs = matches.groupBy("doc_id", "related_doc_id")
    pairs = pairs.agg(
        F.expr("sum(weight * related_weight) + max(slack - last) AS lead")
    )
    return pairs.filter("lead >= 0").drop("lead")
