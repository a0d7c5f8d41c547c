"""Core pipeline queries, from articles to count matrix, pruned matrix, top terms and TF-IDF."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.text import PUNCTUATION_PATTERN
from termloom.jobs import core, full_run, named_run
from termloom.queries import sql
from termloom.queries.inputs import QueryInputs


def term_document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term occurrences per article and save the sparse matrix."""
    data = QueryInputs(spark, data_dir)
    return core.count_corpus(data.corpus(), data.lexicon, data.output("counts"))


TERM_DOCUMENT_MATRIX_SQL = f"WITH {sql.CORPUS_CTES} FROM counts"


def cleaned_term_document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms with punctuation stripped, so words next to commas and quotes also match."""
    data = QueryInputs(spark, data_dir)
    return core.count_corpus(
        data.corpus(), data.lexicon, data.output("clean"), PUNCTUATION_PATTERN
    )


CLEANED_TERM_DOCUMENT_MATRIX_SQL = f"""
    WITH {sql.corpus_ctes(strip_pattern="[^A-Za-z0-9£]")} FROM counts"""


def stemmed_term_document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word stems, so inflected forms match a stemmed vocabulary."""
    data = QueryInputs(spark, data_dir)
    return core.count_stems(data.corpus(), data.lexicon, data.output("stems"))


def prune_rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop terms with fewer than three occurrences from the saved counts and save the result."""
    data = QueryInputs(spark, data_dir)
    return core.prune_matrix(data.table("count_lines"), data.output("pruned"))


PRUNE_RARE_TERMS_SQL = f"""
    WITH {sql.SAVED_LINES_CTE}
    SELECT term_id, doc_id, freq FROM saved_counts
    QUALIFY sum(freq) OVER (PARTITION BY term_id) >= 3"""


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and save the ten most frequent terms in the saved count matrix."""
    data = QueryInputs(spark, data_dir)
    return core.rank_matrix(data.table("count_lines"), data.output("top"))


TOP_TERMS_SQL = f"""
    WITH {sql.SAVED_LINES_CTE}
    SELECT row_number() OVER (ORDER BY sum(freq) DESC, term_id)::INT AS rank, term_id,
        sum(freq)::BIGINT AS total_freq
    FROM saved_counts GROUP BY term_id QUALIFY rank <= 10"""


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save TF, IDF and TF-IDF for each cell of the saved pruned matrix."""
    data = QueryInputs(spark, data_dir)
    return core.weigh_matrix(data.table("pruned_lines"), data.output("tfidf"))


TFIDF_SQL = f"""
    WITH {sql.SAVED_LINES_CTE}, {sql.float_weights_cte("saved_pruned")}
    SELECT term_id, doc_id, tfidf FROM products"""


def corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and prune terms from the raw articles, then compute and save TF-IDF weights."""
    data = QueryInputs(spark, data_dir)
    return core.weigh_corpus(data.corpus(), data.lexicon, data.output("tfidf"))


CORPUS_TFIDF_SQL = f"""
    WITH {sql.CORPUS_CTES}, {sql.PRUNED_COUNTS_CTE}, {sql.float_weights_cte("kept")}
    SELECT term_id, doc_id, tfidf FROM products"""


def corpus_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms in the raw articles, including the term text."""
    data = QueryInputs(spark, data_dir)
    return core.rank_corpus(data.corpus(), data.lexicon, data.output("top"))


CORPUS_TOP_TERMS_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT row_number() OVER (ORDER BY count(*) DESC, term_id)::INT AS rank, term_id, word AS term,
        count(*) AS total_freq
    FROM terms GROUP BY term_id, word HAVING count(*) >= 3 QUALIFY rank <= 10"""


def full_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages, stopping and resuming after pruning, and summarise their outputs."""
    data = QueryInputs(spark, data_dir)
    lines = data.corpus()
    output_dir = data.output("run")
    full_run.run_stages(lines, data.lexicon, output_dir, stop_after="pruned")
    full_run.run_stages(lines, data.lexicon, output_dir)
    return full_run.describe_stages(spark, output_dir)


FULL_RUN_WITH_RESTART_SQL = f"""
    WITH {sql.CORPUS_CTES}, {sql.PRUNED_COUNTS_CTE}, {sql.float_weights_cte("kept")},
    written AS (
        SELECT 'counts' AS stage, term_id, freq::DOUBLE AS value FROM counts
        UNION ALL SELECT 'pruned', term_id, freq FROM kept
        UNION ALL SELECT 'tfidf', term_id, tfidf::VARCHAR::DOUBLE FROM products
        UNION ALL (
            SELECT 'top_terms', term_id, sum(freq) AS total FROM kept
            GROUP BY term_id ORDER BY total DESC, term_id LIMIT 10
        )
    )
    SELECT stage, count(value) AS n_rows, count(DISTINCT term_id) AS n_terms,
        coalesce(sum(value), 0) AS value_sum
    FROM unnest(['counts', 'pruned', 'top_terms', 'tfidf']) AS stages(stage)
    LEFT JOIN written USING (stage) GROUP BY stage"""


def named_matrix_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pruning, ranking and TF-IDF on the saved count matrix, treating document IDs as names."""
    data = QueryInputs(spark, data_dir)
    return named_run.run_named_matrix(data.table("count_lines"), data.output("run"))


NAMED_MATRIX_RUN_SQL = f"""
    WITH {sql.SAVED_LINES_CTE},
    kept AS (
        SELECT n[1] AS term_id, f[2] AS doc_id, n[3] AS freq FROM numbers
        WHERE table_name = 'count_lines' AND starts_with(line, f[1])
            AND n[1] IS NOT NULL AND n[3] IS NOT NULL
        QUALIFY sum(freq) OVER (PARTITION BY term_id) >= 3
    ), {sql.float_weights_cte("kept")},
    cells AS (
        SELECT row_number() OVER (ORDER BY term_id::VARCHAR, doc_id, freq) AS pos, term_id,
            doc_id AS doc_name, freq, tfidf
        FROM products
    )
    SELECT 'tfidf' AS stage, * FROM cells
    UNION ALL SELECT 'pruned', * REPLACE (NULL AS tfidf) FROM cells
    UNION ALL SELECT 'top_terms', row_number() OVER (ORDER BY sum(freq) DESC, term_id) AS pos,
        term_id, NULL, sum(freq)::BIGINT, NULL
    FROM kept GROUP BY term_id QUALIFY pos <= 10"""


def table_corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pruned TF-IDF for the multilingual documents table, which has no dictionaries."""
    data = QueryInputs(spark, data_dir)
    return core.weigh_documents(data.documents(), data.output("tfidf"))


TABLE_CORPUS_TFIDF_SQL = f"""
    WITH counts AS (
        SELECT term_id, doc_id, count(*) AS freq
        FROM (SELECT doc_id, unnest({sql.split_words_sql("text")}) AS term_id FROM documents)
        WHERE regexp_full_match(term_id, '[a-z0-9£]+') AND term_id NOT IN string_split(
            'the of and to in is a that it for de la en le les der die und el los', ' ')
        GROUP BY ALL
    ), {sql.PRUNED_COUNTS_CTE}, {sql.float_weights_cte("kept")}
    SELECT term_id AS term, doc_id, freq, tfidf FROM products"""
