"""Estimates from mergeable sketches: one pass over the data, and only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.categories import build_document_label_lookup
from termloom.operators.corpus import select_article_lines, filter_visible
from termloom.operators.lexicon import Lexicon
from termloom.operators.weighting import with_idf
from termloom.operators.words import explode_terms, explode_words, remove_stopwords
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import checkpoint

PERCENTILES = (1, 25, 50, 75, 90, 99)

# Number of map tasks whose sketches each reducer merges before the final merge.
_TASKS_PER_MERGE = 256


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)


def approx_vocabulary_size(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Return ``(category, n_words, distinct_words)``, plus a corpus total with a null category.

    Uses HyperLogLog with 2 ** ``precision`` registers; 14 gives a standard error of 0.8%.
    """
    words = explode_words(
        select_article_lines(lines).select(
            "category", "text", _merge_group().alias("part")
        )
    )
    partials = words.groupBy("category", "part").agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_agg(F.xxhash64("word"), precision).alias("hll"),
    )
    merge_exprs = [
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
        F.hll_union_agg("hll").alias("hll"),
    ]
    categories = checkpoint(partials.groupBy("category").agg(*merge_exprs))
    sketches = categories.unionByName(
        categories.agg(*merge_exprs), allowMissingColumns=True
    )
    return sketches.selectExpr(
        "category", "n_words", "hll_sketch_estimate(hll) AS distinct_words"
    )


def approx_document_frequency(
    lines: DataFrame, lexicon: Lexicon, precision: int = 13
) -> DataFrame:
    """Return ``(term_id, total_freq, doc_freq)`` with exact totals and HyperLogLog document counts.

    Precision 13 gives a standard error of 1.2%. Sketches of rare terms stay small and nearly exact.
    """
    keyed = select_article_lines(lines).select(
        F.xxhash64("doc_key").alias("document"), "text"
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("document", precision))
    terms = explode_terms(keyed, lexicon).groupBy("term_id")
    return terms.agg(
        F.count("*").alias("total_freq"),
        F.least(estimate, F.count("*")).alias("doc_freq"),
    )


def approx_frequent_words(
    lines: DataFrame, lexicon: Lexicon, min_share: float = 0.001
) -> DataFrame:
    """Return ``(word, total_freq)`` for all words with at least ``min_share`` of the occurrences.

    Stop words are excluded. A frequent-items sketch bounds the count error to a quarter of that
    share, so no word below half of it is reported.
    """
    words = explode_words(
        filter_visible(lines).select("text", _merge_group().alias("part"))
    )
    max_tracked = math.ceil(12 / min_share)
    partials = remove_stopwords(words, lexicon).groupBy("part")
    partials = partials.agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
    )
    # Group by a constant so an empty corpus yields no rows; merging zero sketches would fail.
    merged = partials.groupBy(F.lit(True)).agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_words = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    counts = merged.selectExpr("n", f"inline({top_words}) AS (word, total_freq)")
    return counts.filter(F.col("total_freq") >= 0.75 * min_share * F.col("n")).drop("n")


def approx_tfidf_quantiles(
    cells: DataFrame,
    categories: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``(category, pct, n_cells, tfidf)`` with rank error at most ``n_cells / accuracy``."""
    labelled = with_idf(
        join_lookup(cells, build_document_label_lookup(cells, categories), "doc_id"),
        cells,
    )
    weights = labelled.withColumn("weight", F.expr("freq / n_terms * idf"))
    quantiles = F.percentile_approx(
        "weight", [pct / 100 for pct in percentiles], accuracy
    )
    summary = weights.groupBy("category").agg(
        F.count("*").alias("n_cells"),
        F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    exploded = summary.select(
        "category", "n_cells", F.explode("quantiles").alias("pct", "tfidf")
    )
    return exploded.select("category", "pct", "n_cells", "tfidf")
