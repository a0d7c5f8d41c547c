"""Core pipeline: count terms, prune rare terms, find the top terms and compute TF-IDF.

Matrices are written unordered unless ``sort`` is set, which sorts them lexicographically by key at
the cost of a shuffle. With ``text_ids``, a saved matrix may have string ids instead of numeric ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import DEFAULT_STRIP_PATTERN
from termloom.jobs.output import Output
from termloom.operators import counting, pruning, ranking, weighting
from termloom.operators.lexicon import Lexicon
from termloom.operators.pruning import MIN_TOTAL
from termloom.operators.ranking import TOP_TERMS
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import checkpoint, stage
from termloom.sources.layouts import COUNTS, PRUNED, TFIDF, TOTALS, WEIGHTS
from termloom.sources.saved_text import validate_and_sum_counts, write_text


def count_corpus(
    lines: DataFrame,
    lexicon: Lexicon,
    output: str,
    strip_pattern: str = DEFAULT_STRIP_PATTERN,
    sort: bool = False,
) -> DataFrame:
    """Write a corpus's count matrix as ``term_id doc_id<TAB>freq`` lines."""
    output_dir = Output(lines.sparkSession, output)
    matrix = counting.term_document_matrix(lines, lexicon, strip_pattern)
    return output_dir.write_matrix(matrix, COUNTS, sort)


def count_stems(
    lines: DataFrame, lexicon: Lexicon, output: str, sort: bool = False
) -> DataFrame:
    """Write the count matrix of a corpus's word stems as ``term_id doc_id<TAB>freq`` lines."""
    output_dir = Output(lines.sparkSession, output)
    return output_dir.write_matrix(
        counting.stemmed_term_document_matrix(lines, lexicon), COUNTS, sort
    )


def prune_matrix(
    saved: DataFrame,
    output: str,
    min_total: int = MIN_TOTAL,
    strict: bool = False,
    sort: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Drop rare terms from a count matrix and write it as ``term_id<TAB>doc_id freq`` lines.

    Totals for the remaining terms are written to ``_totals``.
    """
    output_dir = Output(saved.sparkSession, output)
    matrix = output_dir.screen(
        saved, COUNTS.with_text_ids() if text_ids else COUNTS, strict
    ).rows
    frequent_terms = checkpoint_lookup_table(pruning.frequent_terms(matrix, min_total))
    write_text(frequent_terms.rows, output_dir.side("totals"), TOTALS)
    return output_dir.write_matrix(
        join_lookup(matrix, frequent_terms, "term_id", "left_semi"), PRUNED, sort
    )


def rank_matrix(
    saved: DataFrame,
    output: str,
    k: int = TOP_TERMS,
    strict: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Write the top terms of a count or pruned matrix by frequency, as ``term_id<TAB>total``.

    Totals for all terms are written to ``_totals``. With ``text_ids``, document ids may be strings.
    Term ids stay numeric and are used to break ties.
    """
    output_dir = Output(saved.sparkSession, output)
    layout = COUNTS.with_text_ids("doc_id") if text_ids else COUNTS
    totals = output_dir.keep_rejected(
        validate_and_sum_counts(saved, layout, strict)
    ).rows
    write_text(totals, output_dir.side("totals"), TOTALS)
    top_terms = ranking.top_k(totals, k)
    output_dir.write_text(top_terms, TOTALS)
    return top_terms


def weigh_matrix(
    saved: DataFrame,
    output: str,
    strict: bool = False,
    sort: bool = False,
    text_ids: bool = False,
) -> DataFrame:
    """Write a TF-IDF weight for each line of a pruned matrix as ``term_id<TAB>doc_id<TAB>tfidf``.

    The TF and IDF factors are written to ``_tf`` and ``_idf`` as ``term_id doc_id<TAB>weight``.
    """
    output_dir = Output(saved.sparkSession, output)
    matrix = output_dir.screen(
        saved, PRUNED.with_text_ids() if text_ids else PRUNED, strict
    ).rows
    weights = stage(weighting.tfidf_factors(matrix).select(*TFIDF.columns, "tf", "idf"))
    for factor in ("tf", "idf"):
        write_text(
            weights.withColumnRenamed(factor, "weight"),
            output_dir.side(factor),
            WEIGHTS,
        )
    return output_dir.write_matrix(weights, TFIDF, sort)


def weigh_corpus(
    lines: DataFrame,
    lexicon: Lexicon,
    output: str,
    min_total: int = MIN_TOTAL,
    sort: bool = False,
) -> DataFrame:
    """Compute pruned TF-IDF directly from a corpus and write ``term_id<TAB>doc_id<TAB>tfidf``."""
    output_dir = Output(lines.sparkSession, output)
    counts = counting.term_document_matrix(lines, lexicon)
    return output_dir.write_matrix(
        weighting.pruned_tfidf(counts, min_total), TFIDF, sort
    )


def rank_corpus(
    lines: DataFrame,
    lexicon: Lexicon,
    output: str,
    k: int = TOP_TERMS,
    min_total: int = MIN_TOTAL,
) -> DataFrame:
    """Write a corpus's top terms by frequency as ``term_id<TAB>total``; no matrix is built."""
    output_dir = Output(lines.sparkSession, output)
    totals = counting.corpus_term_totals(lines, lexicon).filter(
        F.col("total_freq") >= min_total
    )
    top_terms = checkpoint(ranking.top_k(totals, k))
    output_dir.write_text(top_terms, TOTALS)
    return top_terms


def weigh_documents(
    documents: DataFrame, output: str, min_total: int = MIN_TOTAL
) -> DataFrame:
    """Compute pruned TF-IDF for ``(doc_id, text)`` rows without dictionaries and write a table."""
    output_dir = Output(documents.sparkSession, output)
    weights = weighting.pruned_tfidf(
        counting.open_vocabulary_matrix(documents), min_total
    )
    return output_dir.write_table(weights.withColumnRenamed("term_id", "term"))
