"""TF, IDF and TF-IDF.

TF divides a count by the document's matrix row count rather than its token count, so it can exceed
1. IDF is ln(document count / the term's row count) without smoothing, so it can be zero, or
negative if the matrix has duplicate entries. Saved weights are 32-bit floats; analyses use doubles.

Both denominators use an aggregate and join instead of a window to avoid skew: a single term or the
null document may account for a large share of the matrix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import round_score
from termloom.operators.corpus import select_article_lines
from termloom.operators.lexicon import Lexicon
from termloom.operators.pruning import MIN_TOTAL
from termloom.operators.statistics import (
    doc_term_counts,
    document_count,
    document_frequency,
)
from termloom.operators.words import explode_terms
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import stage


def idf_per_term(matrix: DataFrame) -> DataFrame:
    """Return ``(term_id, idf)`` in double precision."""
    idf = F.log(document_count(matrix).scalar() / F.col("doc_freq"))
    return document_frequency(matrix).select("term_id", idf.alias("idf"))


def with_tf(df: DataFrame, doc_sizes: DataFrame | LookupTable) -> DataFrame:
    """Add ``tf`` as a double, given ``doc_sizes`` with columns ``(doc_id, n_terms)``."""
    joined = join_lookup(df, doc_sizes, "doc_id", match_nulls=True)
    return joined.withColumn("tf", F.expr("freq / n_terms")).drop("n_terms")


def with_idf(df: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add each term's ``idf`` computed from ``matrix``, or null if the term is absent from it."""
    return join_lookup(df, idf_per_term(matrix), "term_id", "left")


def with_tf_and_idf(
    df: DataFrame, matrix: DataFrame, doc_freqs: LookupTable | None = None
) -> DataFrame:
    """Add ``tf`` and ``idf`` as doubles, keeping only rows whose ids appear in ``matrix``.

    A single aggregation provides both document sizes and the document count. Pass ``doc_freqs``
    to reuse the matrix's precomputed ``(term_id, doc_freq)``.
    """
    doc_sizes = _document_sizes(matrix)
    doc_freqs = doc_freqs or checkpoint_lookup_table(
        document_frequency(matrix), fact_counts="doc_freq"
    )
    idf = F.log(doc_sizes.rows.agg(F.count("*")).scalar() / F.col("doc_freq"))
    joined = join_lookup(with_tf(df, doc_sizes), doc_freqs, "term_id")
    return joined.withColumn("idf", idf).drop("doc_freq")


def _document_sizes(matrix: DataFrame) -> LookupTable:
    return checkpoint_lookup_table(doc_term_counts(matrix), fact_counts="n_terms")


def build_frequent_term_lookup(matrix: DataFrame, min_total: int) -> LookupTable:
    """Return ``(term_id, total_freq, doc_freq)`` for terms seen at least ``min_total`` times."""
    term_stats = matrix.groupBy("term_id").agg(
        F.sum("freq").alias("total_freq"), F.count("*").alias("doc_freq")
    )
    return checkpoint_lookup_table(
        term_stats.filter(F.col("total_freq") >= min_total), fact_counts="doc_freq"
    )


def with_tfidf(weights: DataFrame) -> DataFrame:
    """Add ``tfidf`` by casting ``tf`` and ``idf`` to float and multiplying in 32-bit precision."""
    return weights.withColumn("tfidf", F.expr("float(tf) * float(idf)"))


def term_frequency(matrix: DataFrame) -> DataFrame:
    """Return ``(term_id, doc_id, tf)`` for every row, with ``tf`` as a 32-bit float."""
    weights = with_tf(matrix, _document_sizes(matrix))
    return weights.selectExpr("term_id", "doc_id", "float(tf) AS tf")


def inverse_document_frequency(matrix: DataFrame) -> DataFrame:
    """Return ``(term_id, doc_id, idf)`` for every row, with ``idf`` as a double."""
    return with_idf(matrix, matrix).select("term_id", "doc_id", "idf")


def tfidf_factors(matrix: DataFrame) -> DataFrame:
    """Add ``tf`` (float), ``idf`` (double) and ``tfidf`` (float) to every row."""
    weights = with_tfidf(with_tf_and_idf(matrix, matrix))
    return weights.withColumn("tf", F.expr("float(tf)"))


def tfidf(matrix: DataFrame) -> DataFrame:
    """``(term_id, doc_id, tfidf)`` for every row, as a 32-bit float."""
    return tfidf_factors(matrix).select("term_id", "doc_id", "tfidf")


def pruned_tfidf(counts: DataFrame, min_total: int = MIN_TOTAL) -> DataFrame:
    """Prune rare terms from newly computed counts and return ``(term_id, doc_id, freq, tfidf)``.

    Pruning removes whole terms, so one aggregation yields both the retained terms and their
    document frequencies. The counts are reused, so they are staged to avoid rescanning the text.
    """
    matrix = stage(counts)
    frequent_terms = build_frequent_term_lookup(matrix, min_total)
    pruned = join_lookup(matrix, frequent_terms, "term_id", "left_semi")
    weights = with_tfidf(with_tf_and_idf(matrix, pruned, frequent_terms))
    return weights.select("term_id", "doc_id", "freq", "tfidf")


def frozen_tfidf(lines: DataFrame, lexicon: Lexicon, archive: DataFrame) -> DataFrame:
    """Return ``(doc_key, term_id, tf, tfidf)`` for new articles, using IDF from ``archive``."""
    occurrences = explode_terms(select_article_lines(lines), lexicon).withColumnRenamed(
        "doc_key", "doc_id"
    )
    counts = stage(
        occurrences.groupBy("term_id", "doc_id").agg(F.count("*").alias("freq"))
    )
    weights = with_tfidf(with_idf(with_tf(counts, _document_sizes(counts)), archive))
    return weights.selectExpr(
        "doc_id AS doc_key", "term_id", "float(tf) AS tf", "tfidf"
    )


def get_latest_weights(saved_weights: DataFrame) -> DataFrame:
    """Return the latest ``weight`` by ``line_id`` for each kind, term and document."""
    grouped = saved_weights.groupBy("kind", "term_id", "doc_id")
    return grouped.agg(F.max_by("weight", "line_id").alias("weight"))


def join_weights(matrix: DataFrame, saved_weights: DataFrame) -> DataFrame:
    """Add each row's latest saved ``tf`` and ``idf`` and their product, or null where missing.

    ``saved_weights`` has columns ``(line_id, kind, term_id, doc_id, weight)``. Both kinds are first
    pivoted into one row per term and document, so the matrix is joined only once.
    """
    latest_by_kind = [
        F.max_by("weight", F.when(F.col("kind") == kind, F.col("line_id"))).alias(kind)
        for kind in ("tf", "idf")
    ]
    weights = saved_weights.groupBy("term_id", "doc_id").agg(*latest_by_kind)
    return with_tfidf(
        join_lookup(matrix, weights, ["term_id", "doc_id"], "left", match_nulls=True)
    )


def with_weight(df: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add the double-precision TF-IDF ``weight`` to ``df``, which is all or part of ``matrix``."""
    return (
        with_tf_and_idf(df, matrix)
        .withColumn("weight", F.expr("tf * idf"))
        .drop("tf", "idf")
    )


def with_term_text(df: DataFrame, term_dictionary: DataFrame) -> DataFrame:
    """Add ``term`` by joining ``term_id`` to the dictionary line number, or null if unmatched."""
    return join_lookup(
        df, term_dictionary.selectExpr("line_no AS term_id", "term"), "term_id", "left"
    )


def document_keywords(
    matrix: DataFrame, term_dictionary: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``(doc_id, rank, term_id, term, tfidf)`` for each document's top ``k`` terms."""
    order_by = [round_score("weight").desc(), "term_id"]
    top_terms = top_per_group(with_weight(matrix, matrix), "doc_id", order_by, k)
    keywords = with_term_text(top_terms, term_dictionary)
    return keywords.selectExpr("doc_id", "rank", "term_id", "term", "weight AS tfidf")
