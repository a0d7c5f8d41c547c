"""Consistency checks across the corpus, the lexicon and the term-document matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import tokens_of
from termloom.operators.corpus import select_article_lines, filter_visible
from termloom.operators.lexicon import Lexicon, build_entry_ids
from termloom.operators.statistics import count_rows_per_cell
from termloom.operators.words import explode_terms, normalize
from termloom.plans.joins import join_lookup


def reconcile_documents(lines: DataFrame, doc_dictionary: DataFrame) -> DataFrame:
    """Reconcile corpus files against the document dictionary.

    Returns ``(doc_key, doc_id, n_files, status)``, where ``status`` is ``matched``, ``unlisted``
    or ``no_file``.
    """
    files = select_article_lines(lines.select("path").distinct())
    file_counts = files.groupBy("doc_key").agg(F.count("*").alias("n_files"))
    joined = file_counts.join(
        build_entry_ids(doc_dictionary, "doc_key", "doc_id"), "doc_key", "full"
    )
    status = (
        F.when(F.col("doc_id").isNull(), "unlisted")
        .when(F.col("n_files").isNull(), "no_file")
        .otherwise("matched")
    )
    return joined.select("doc_key", "doc_id", "n_files", status.alias("status")).fillna(
        0, "n_files"
    )


def token_funnel(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute stop, in-vocabulary and unknown word counts and vocabulary coverage per category.

    The outer explode keeps a row for lines without tokens, so lines are counted in the same pass.
    """
    tokens = F.posexplode_outer(tokens_of("text")).alias("place", "token")
    words = normalize(select_article_lines(lines).select("category", tokens))
    by_category = join_lookup(words, lexicon.listed_words, "word", "left").groupBy(
        "category"
    )
    funnel = by_category.agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS n_lines"),
        F.expr("count(place) AS n_words"),
        F.expr("count_if(is_stop) AS n_stop"),
        F.expr("count_if(NOT is_stop) AS n_counted"),
        F.expr("count(place) - count(is_stop) AS n_unknown"),
    )
    return funnel.withColumn(
        "coverage", F.expr("try_divide(n_counted, n_counted + n_unknown)")
    )


def audit_term_dictionary(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(line_no, term, status, total_freq)`` for every line of the term dictionary.

    The status is ``unreadable``, ``superseded`` by a later line, ``stop_word``, ``unused`` or
    ``used``, whichever applies first.
    """
    occurrences = explode_terms(filter_visible(lines), lexicon).selectExpr(
        "term_id AS line_no"
    )
    totals = occurrences.groupBy("line_no").agg(F.count("*").alias("total_freq"))
    term_lookup = lexicon.listed_words.renamed(word="term")
    entries = join_lookup(lexicon.term_dictionary, term_lookup, "term", "left")
    entries = entries.join(totals, "line_no", "left")
    status = (
        F.when(F.col("term").isNull(), "unreadable")
        .when(F.col("line_no") < F.col("term_id"), "superseded")
        .when(F.col("is_stop"), "stop_word")
        .when(F.col("total_freq").isNull(), "unused")
        .otherwise("used")
    )
    audit = entries.select("line_no", "term", status.alias("status"), "total_freq")
    return audit.fillna(0, "total_freq")


def check_matrix_integrity(matrix: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return cells that have duplicate rows or are flagged ``unknown_term`` or ``unknown_doc``."""
    terms = lexicon.term_dictionary.selectExpr(
        "line_no AS term_id", "false AS unknown_term"
    )
    documents = lexicon.doc_dictionary.selectExpr(
        "line_no AS doc_id", "false AS unknown_doc"
    )
    cells = join_lookup(
        count_rows_per_cell(matrix).drop("freq"), terms, "term_id", "left"
    )
    # No skew handling is needed: after aggregation, a document has at most one row per term.
    flagged = join_lookup(cells, documents, "doc_id", "left", skewed=False)
    flagged = flagged.fillna(True, ["unknown_term", "unknown_doc"])
    return flagged.filter("n_rows > 1 OR unknown_term OR unknown_doc")
