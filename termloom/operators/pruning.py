"""Frequency-based pruning of uninformative terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.statistics import (
    document_count,
    document_frequency,
    term_totals,
)
from termloom.plans.joins import join_lookup, checkpoint_lookup_table

MIN_TOTAL = 3
SWEEP_THRESHOLDS = (1, 2, 3, 5, 10, 20, 50, 100, 1000)


def frequent_terms(matrix: DataFrame, min_total: int = MIN_TOTAL) -> DataFrame:
    """Return ``(term_id, total_freq)`` for terms occurring at least ``min_total`` times overall."""
    return term_totals(matrix).filter(F.col("total_freq") >= min_total)


def filter_by_terms(matrix: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the rows whose ``term_id`` is in ``terms``, unchanged and including duplicates."""
    return join_lookup(
        matrix, terms.select("term_id").distinct(), "term_id", "left_semi"
    )


def prune_rare_terms(matrix: DataFrame, min_total: int = MIN_TOTAL) -> DataFrame:
    """Drop all rows of the terms that occur fewer than ``min_total`` times overall."""
    return filter_by_terms(matrix, frequent_terms(matrix, min_total))


def prune_by_document_frequency(
    cells: DataFrame, min_docs: int = 3, max_share: float = 0.5
) -> DataFrame:
    """Keep the terms found in at least ``min_docs`` and at most ``max_share`` of all documents."""
    max_docs = document_count(cells).scalar() * max_share
    retained_terms = document_frequency(cells).filter(
        F.col("doc_freq").between(min_docs, max_docs)
    )
    return filter_by_terms(cells, retained_terms)


def threshold_sweep(
    matrix: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the terms, documents, rows and tokens that pruning at each ``min_total`` would retain.

    A document is retained if its most frequent term is, so two passes cover all thresholds.
    """
    terms = checkpoint_lookup_table(
        matrix.groupBy("term_id").agg(
            F.sum("freq").alias("total"), F.count("*").alias("n_rows")
        )
    )
    with_totals = join_lookup(matrix, terms, "term_id")
    documents = with_totals.groupBy("doc_id").agg(F.max("total").alias("total"))
    counts = terms.rows.selectExpr(
        "total", "1 AS n_terms", "n_rows", "total AS n_tokens"
    )
    counts = counts.unionByName(
        documents.withColumn("n_docs", F.lit(1)), allowMissingColumns=True
    )

    def count_retained(threshold: int) -> Column:
        sums = (
            F.expr(
                f"coalesce(sum({name}) FILTER (WHERE total >= {threshold}), 0) AS {name}"
            )
            for name in ("n_terms", "n_docs", "n_rows", "n_tokens")
        )
        return F.struct(F.lit(threshold).alias("min_total"), *sums)

    return counts.agg(F.array(*map(count_retained, thresholds)).alias("sweep")).select(
        F.inline("sweep")
    )
