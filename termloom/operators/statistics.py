"""Count matrix aggregates per term, per document and overall. Null ids count as one document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_totals(matrix: DataFrame) -> DataFrame:
    """Return ``(term_id, total_freq)``, summing each term's occurrences across all documents."""
    return matrix.groupBy("term_id").agg(F.sum("freq").alias("total_freq"))


def document_frequency(matrix: DataFrame) -> DataFrame:
    """Return ``(term_id, doc_freq)`` row counts, equal to document counts if cells are unique."""
    return matrix.groupBy("term_id").agg(F.count("*").alias("doc_freq"))


def doc_term_counts(matrix: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_terms)`` row counts, used as the denominator of term frequency."""
    return matrix.groupBy("doc_id").agg(F.count("*").alias("n_terms"))


def document_count(matrix: DataFrame) -> DataFrame:
    """Count distinct documents as a single ``n_docs`` row, for use with ``.scalar()``."""
    return matrix.select("doc_id").distinct().agg(F.count("*").alias("n_docs"))


def count_rows_per_cell(matrix: DataFrame) -> DataFrame:
    """Return ``(term_id, doc_id, n_rows, freq)`` with each cell's row count and total frequency."""
    return matrix.groupBy("term_id", "doc_id").agg(
        F.count("*").alias("n_rows"), F.sum("freq").alias("freq")
    )


def term_statistics(matrix: DataFrame, min_total: int) -> DataFrame:
    """Return per-term ``total_freq``, rows (``doc_freq``), distinct ``n_docs``, ``is_frequent``."""
    terms = count_rows_per_cell(matrix).groupBy("term_id")
    return terms.agg(
        F.sum("freq").alias("total_freq"),
        F.sum("n_rows").alias("doc_freq"),
        F.count("*").alias("n_docs"),
        (F.sum("freq") >= min_total).alias("is_frequent"),
    )


def document_lengths(matrix: DataFrame) -> DataFrame:
    """Return each document's row count (``n_terms``), ``n_distinct_terms`` and ``n_tokens``."""
    documents = count_rows_per_cell(matrix).groupBy("doc_id")
    return documents.agg(
        F.sum("n_rows").alias("n_terms"),
        F.count("*").alias("n_distinct_terms"),
        F.sum("freq").alias("n_tokens"),
    )


def corpus_size(matrix: DataFrame) -> DataFrame:
    """Return one row with document, term, row, distinct cell and token counts, plus density."""
    n_terms = matrix.select("term_id").distinct().agg(F.count("*"))
    sizes = count_rows_per_cell(matrix).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_cells"),
        F.coalesce(F.sum("freq"), F.lit(0)).alias("n_tokens"),
    )
    sizes = sizes.select(
        document_count(matrix).scalar().alias("n_docs"),
        n_terms.scalar().alias("n_terms"),
        "*",
    )
    return sizes.withColumn(
        "density", F.expr("try_divide(n_cells, double(n_docs) * n_terms)")
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum ``(run_name, term_id, total_freq)`` per term, and count distinct runs as ``n_runs``."""
    return totals.groupBy("term_id").agg(
        F.sum("total_freq").alias("total_freq"),
        F.count_distinct("run_name").alias("n_runs"),
    )
