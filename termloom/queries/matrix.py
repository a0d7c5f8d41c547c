"""Statistics, ranking, pruning and weighting queries on the typed count matrix."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import exporting
from termloom.operators import fixed_point, pruning, ranking, statistics, weighting
from termloom.queries import sql
from termloom.queries.inputs import QueryInputs
from termloom.sources.layouts import TOTALS


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's total frequency across all documents."""
    return statistics.term_totals(QueryInputs(spark, data_dir).matrix())


TERM_TOTALS_SQL = (
    "SELECT term_id, sum(freq)::BIGINT AS total_freq FROM matrix_cells GROUP BY ALL"
)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's row count, used as the IDF denominator."""
    return statistics.document_frequency(QueryInputs(spark, data_dir).matrix())


DOCUMENT_FREQUENCY_SQL = (
    "SELECT term_id, count(*) AS doc_freq FROM matrix_cells GROUP BY ALL"
)


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's token, row and document counts, and whether pruning would keep it."""
    return statistics.term_statistics(
        QueryInputs(spark, data_dir).matrix(), pruning.MIN_TOTAL
    )


TERM_STATISTICS_SQL = """
    SELECT term_id, sum(freq)::BIGINT AS total_freq, count(*) AS doc_freq,
        count(DISTINCT [doc_id]) AS n_docs, total_freq >= 3 AS is_frequent
    FROM matrix_cells GROUP BY term_id"""


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct terms and tokens in each document."""
    return statistics.document_lengths(QueryInputs(spark, data_dir).matrix())


DOC_TERM_COUNTS_SQL = """
    SELECT doc_id, count(*) AS n_terms, count(DISTINCT term_id) AS n_distinct_terms,
        sum(freq)::BIGINT AS n_tokens
    FROM matrix_cells GROUP BY doc_id"""


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix's document, term, row, cell and token counts, and its density."""
    return statistics.corpus_size(QueryInputs(spark, data_dir).matrix())


CORPUS_SIZE_SQL = """
    SELECT count(DISTINCT [doc_id]) AS n_docs, count(DISTINCT term_id) AS n_terms,
        count(*) AS n_rows, count(DISTINCT [term_id, doc_id]) AS n_cells,
        coalesce(sum(freq), 0)::BIGINT AS n_tokens, n_cells / nullif(n_docs * n_terms, 0) AS density
    FROM matrix_cells"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms in the typed matrix."""
    return ranking.top_terms(QueryInputs(spark, data_dir).matrix())


TOP_K_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_freq DESC, term_id)::INT AS rank, *
    FROM ({TERM_TOTALS_SQL}) QUALIFY rank <= 10"""


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by frequency and save them with their cumulative share of tokens."""
    data = QueryInputs(spark, data_dir)
    return exporting.export_ranked_totals(data.matrix(), data.output("ranked"))


SORT_BY_FREQUENCY_SQL = f"""
    SELECT row_number() OVER ranked AS rank, *,
        sum(total_freq) OVER ranked / sum(total_freq) OVER () AS cumulative_share
    FROM ({TERM_TOTALS_SQL}) WINDOW ranked AS (ORDER BY total_freq DESC, term_id)"""


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that meet the pruning threshold, with their total frequencies."""
    return pruning.frequent_terms(QueryInputs(spark, data_dir).matrix())


FREQUENT_TERMS_SQL = f"{TERM_TOTALS_SQL} HAVING total_freq >= 3"


def keep_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the matrix to terms that appear in a saved totals file."""
    data = QueryInputs(spark, data_dir)
    return pruning.filter_by_terms(data.matrix(), data.parsed("total_lines", TOTALS))


KEEP_TERMS_SQL = f"WITH {sql.SAVED_LINES_CTE} FROM matrix_cells SEMI JOIN saved_totals USING (term_id)"


def prune_by_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep cells whose term occurs in at least three documents and at most half of the corpus."""
    return pruning.prune_by_document_frequency(QueryInputs(spark, data_dir).cells())


PRUNE_BY_DOCUMENT_FREQUENCY_SQL = f"""
    WITH {sql.CELLS_CTE} SELECT term_id, doc_id, freq FROM sized WHERE doc_freq BETWEEN 3 AND n / 2"""


def prune_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the pruned matrix at several thresholds."""
    return pruning.threshold_sweep(QueryInputs(spark, data_dir).matrix())


PRUNE_THRESHOLD_SWEEP_SQL = """
    SELECT min_total, count(DISTINCT term_id) AS n_terms,
        count(DISTINCT [doc_id]) FILTER (freq IS NOT NULL) AS n_docs, count(freq) AS n_rows,
        coalesce(sum(freq), 0)::BIGINT AS n_tokens
    FROM unnest([1, 2, 3, 5, 10, 20, 50, 100, 1000]) AS thresholds(min_total)
    LEFT JOIN (SELECT *, sum(freq) OVER (PARTITION BY term_id) AS total FROM matrix_cells)
        ON total >= min_total
    GROUP BY min_total"""


def prune_to_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternately drop rare terms and nearly empty documents until both thresholds are met."""
    return fixed_point.prune_to_fixed_point(QueryInputs(spark, data_dir).cells())


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF as each row's frequency divided by its document's row count."""
    return weighting.term_frequency(QueryInputs(spark, data_dir).matrix())


TERM_FREQUENCY_SQL = f"""
    WITH {sql.float_weights_cte("matrix_cells")} SELECT term_id, doc_id, tf FROM products"""


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with the unsmoothed IDF of its term."""
    return weighting.inverse_document_frequency(QueryInputs(spark, data_dir).matrix())


INVERSE_DOCUMENT_FREQUENCY_SQL = f"""
    WITH {sql.float_weights_cte("matrix_cells")} SELECT term_id, doc_id, idf FROM products"""


def tfidf_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with TF, IDF and their 32-bit product to show how its weight is derived."""
    return weighting.tfidf_factors(QueryInputs(spark, data_dir).matrix())


TFIDF_PRODUCT_SQL = f"""WITH {sql.float_weights_cte("matrix_cells")} FROM products"""


def tfidf_with_frozen_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article TF-IDF with the archive's IDF, so weights are comparable across the two."""
    data = QueryInputs(spark, data_dir)
    return weighting.frozen_tfidf(data.corpus(), data.lexicon, data.matrix())


TFIDF_WITH_FROZEN_IDF_SQL = f"""
    WITH {sql.CORPUS_CTES}, {sql.float_weights_cte("matrix_cells")}
    SELECT doc_key, term_id, (freq / count(*) OVER (PARTITION BY doc_key))::FLOAT AS tf,
        tf * idf::FLOAT AS tfidf
    FROM (SELECT doc_key, term_id, count(*) AS freq FROM terms GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT term_id, idf FROM products) USING (term_id)"""


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each document as an L2-normalised sparse TF-IDF vector."""
    data = QueryInputs(spark, data_dir)
    return exporting.export_vectors(data.matrix(), data.output("vectors"))


DOCUMENT_VECTORS_SQL = f"""
    WITH {sql.CELLS_CTE}
    SELECT doc_id, list(term_id ORDER BY term_id) AS term_ids, list(w ORDER BY term_id) AS weights
    FROM unit GROUP BY doc_id"""


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF for each document."""
    data = QueryInputs(spark, data_dir)
    return weighting.document_keywords(data.cells(), data.table("term_dictionary"))


DOCUMENT_KEYWORDS_SQL = f"""
    WITH {sql.CELLS_CTE}
    SELECT doc_id, row_number() OVER ranked::INT AS rank, term_id, term, weight AS tfidf
    FROM weights LEFT JOIN spellings USING (term_id)
    WINDOW ranked AS (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term_id)
    QUALIFY rank <= 5"""
