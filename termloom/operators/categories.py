"""Term statistics per category. A document's category is its key up to the first dot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import round_score
from termloom.operators.ranking import TOP_TERMS, frequency_order
from termloom.operators.statistics import doc_term_counts
from termloom.operators.weighting import with_idf, with_term_text
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint

# Chi-square critical value for p = 0.001 with one degree of freedom.
CHI_SQUARE_CRITICAL = 10.828


def document_categories(doc_dictionary: DataFrame) -> DataFrame:
    """Return ``(doc_id, category)`` for dictionary entries with a non-empty category."""
    categories = doc_dictionary.selectExpr(
        "line_no AS doc_id", "substring_index(doc_key, '.', 1) AS category"
    )
    return categories.filter("category != ''")


def build_document_label_lookup(cells: DataFrame, categories: DataFrame) -> LookupTable:
    """Build a ``(doc_id, n_terms, category)`` lookup to get a cell's TF and label in one join."""
    return checkpoint_lookup_table(
        join_lookup(doc_term_counts(cells), categories, "doc_id", skewed=False)
    )


def _category_sizes(doc_lookup: LookupTable) -> DataFrame:
    return doc_lookup.rows.groupBy("category").agg(F.count("*").alias("n_docs"))


def category_top_terms(
    matrix: DataFrame,
    categories: DataFrame,
    term_dictionary: DataFrame,
    k: int = TOP_TERMS,
) -> DataFrame:
    """Return each category's ``k`` most frequent terms, with their ``share`` of its tokens."""
    grouped = join_lookup(matrix, categories, "doc_id").groupBy("category", "term_id")
    term_totals = checkpoint(grouped.agg(F.sum("freq").alias("total_freq")))
    token_counts = term_totals.groupBy("category").agg(
        F.sum("total_freq").alias("n_tokens")
    )
    top_terms = join_lookup(
        top_per_group(term_totals, "category", frequency_order(), k),
        token_counts,
        "category",
    )
    return with_term_text(top_terms, term_dictionary).selectExpr(
        "category",
        "rank",
        "term_id",
        "term",
        "total_freq",
        "total_freq / n_tokens AS share",
    )


def category_mean_tfidf(
    cells: DataFrame, categories: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Return each category's top ``k`` terms by mean TF-IDF over all of its documents.

    A term's IDF is constant across documents, so it is applied to the summed TF, not to each cell.
    """
    doc_lookup = build_document_label_lookup(cells, categories)
    labelled = join_lookup(cells, doc_lookup, "doc_id")
    tf_sums = labelled.groupBy("category", "term_id").agg(
        F.expr("sum(freq / n_terms) AS tf")
    )
    term_stats = join_lookup(
        with_idf(tf_sums, cells), _category_sizes(doc_lookup), "category"
    )
    means = term_stats.selectExpr(
        "category", "term_id", "tf * idf / n_docs AS mean_tfidf"
    )
    top_terms = top_per_group(
        means, "category", [round_score("mean_tfidf").desc(), "term_id"], k
    )
    return top_terms.select("category", "rank", "term_id", "mean_tfidf")


def category_chi_square(
    cells: DataFrame,
    categories: DataFrame,
    min_docs: int = 3,
    min_chi_square: float = CHI_SQUARE_CRITICAL,
) -> DataFrame:
    """Find terms that are significantly overrepresented in a category.

    Returns ``(category, term_id, doc_freq, chi_square)``.
    """
    doc_lookup = build_document_label_lookup(cells, categories)
    grouped = join_lookup(cells, doc_lookup, "doc_id").groupBy("category", "term_id")
    doc_freqs = checkpoint(grouped.agg(F.count("*").alias("doc_freq")))
    total_doc_freqs = doc_freqs.groupBy("term_id").agg(
        F.sum("doc_freq").alias("with_term")
    )
    category_sizes = _category_sizes(doc_lookup).withColumn(
        "n", doc_lookup.rows.agg(F.count("*")).scalar()
    )

    candidates = doc_freqs.filter(F.col("doc_freq") >= min_docs)
    marginals = join_lookup(
        join_lookup(candidates, total_doc_freqs, "term_id"), category_sizes, "category"
    )
    # ad - bc of the 2x2 contingency table. Decimals avoid 64-bit overflow on a large corpus.
    determinant = (
        "CAST(doc_freq AS DECIMAL(18)) * n - CAST(with_term AS DECIMAL(18)) * n_docs"
    )
    denominator = "double(n_docs) * (n - n_docs) * with_term * (n - with_term)"
    scored = marginals.withColumn("excess", F.expr(f"double({determinant})")).filter(
        "excess > 0"
    )
    scored = scored.withColumn(
        "chi_square", F.expr(f"try_divide(n * excess * excess, {denominator})")
    )
    significant = scored.filter(F.col("chi_square") >= min_chi_square)
    return significant.select("category", "term_id", "doc_freq", "chi_square")
