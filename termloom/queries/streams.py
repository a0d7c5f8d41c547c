"""Streaming queries. Each runs until it has processed all available files in its source table."""

from pyspark.sql import DataFrame, SparkSession

from termloom.queries import sql
from termloom.queries.core import TERM_DOCUMENT_MATRIX_SQL, TOP_TERMS_SQL
from termloom.queries.inputs import QueryInputs
from termloom.streaming import articles, files, matrices


def stream_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each line into a corpus table exactly once, handling duplicates and late data."""
    data = QueryInputs(spark, data_dir)
    job = articles.CorpusIngest(spark, data.output("ingest"))
    return job.catch_up(data.stream("article_lines"))


STREAM_CORPUS_INGEST_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT DISTINCT path, line_no, category, doc_key, text, written_at FROM lines"""


def stream_term_document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the term-document count matrix from a stream of lines."""
    data = QueryInputs(spark, data_dir)
    job = articles.MatrixStream(spark, data.output("matrix"), data.lexicon)
    return job.catch_up(data.stream("article_lines"))


STREAM_TERM_DOCUMENT_MATRIX_SQL = TERM_DOCUMENT_MATRIX_SQL


def stream_prune_rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer incoming matrix cells and emit them once their term's total frequency reaches 3."""
    data = QueryInputs(spark, data_dir)
    job = matrices.PruningStream(spark, data.output("pruned"))
    return job.catch_up(data.stream("matrix_cells"))


STREAM_PRUNE_RARE_TERMS_SQL = (
    "FROM matrix_cells QUALIFY sum(freq) OVER (PARTITION BY term_id) >= 3"
)


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ten most frequent terms from a stream of matrix lines."""
    data = QueryInputs(spark, data_dir)
    job = matrices.TopTermsStream(spark, data.output("top"))
    return job.catch_up(data.stream("count_lines"))


STREAM_TOP_TERMS_SQL = TOP_TERMS_SQL


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each term's document frequency and IDF from a stream of lines."""
    data = QueryInputs(spark, data_dir)
    job = articles.DocumentFrequencyStream(
        spark, data.output("frequencies"), data.lexicon
    )
    return job.catch_up(data.stream("article_lines"))


STREAM_DOCUMENT_FREQUENCY_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT term_id, count(DISTINCT doc_key) AS doc_freq,
        ln((SELECT count(DISTINCT doc_key) FROM terms) / doc_freq) AS idf
    FROM terms GROUP BY term_id"""


def stream_windowed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms over sliding seven-day windows, excluding lines more than a day late."""
    data = QueryInputs(spark, data_dir)
    job = articles.WindowedCountsStream(spark, data.output("windows"), data.lexicon)
    return job.catch_up(data.stream("article_lines"))


STREAM_WINDOWED_TERM_COUNTS_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT make_timestamp(epoch_us(written_at))::DATE - back::INT AS window_start, term_id,
        count(*) AS freq
    FROM (SELECT *, unnest(range(7)) AS back FROM terms)
    WHERE epoch_us(loaded_at) - epoch_us(written_at) <= 86_400_000_000 GROUP BY ALL"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert once a document's lines so far contain all terms of a saved search."""
    data = QueryInputs(spark, data_dir)
    searches = data.table("saved_searches")
    job = articles.SearchAlertStream(
        spark, data.output("alerts"), data.lexicon, searches
    )
    return job.catch_up(data.stream("article_lines"))


STREAM_SEARCH_ALERTS_SQL = f"""
    WITH {sql.CORPUS_CTES},
    wanted AS (
        SELECT search_id, term_id, count(*) OVER (PARTITION BY search_id) AS n_needed
        FROM (SELECT search_id, unnest({sql.split_words_sql("text")}) AS word FROM saved_searches)
        JOIN vocabulary USING (word) GROUP BY search_id, term_id
    )
    SELECT search_id, doc_key FROM wanted JOIN terms USING (term_id)
    GROUP BY search_id, doc_key, n_needed HAVING count(DISTINCT term_id) = n_needed"""


def stream_changed_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain term totals from a change feed of file inserts, updates and deletes."""
    data = QueryInputs(spark, data_dir)
    job = files.ChangedTotalsStream(spark, data.output("totals"), data.lexicon)
    return job.catch_up(data.stream("file_changes"))


STREAM_CHANGED_TERM_TOTALS_SQL = f"""
    WITH {sql.LATEST_CHANGES_CTE}, {sql.corpus_ctes("(FROM winners WHERE NOT deleted)")}
    SELECT term_id, count(*) AS total_freq, count(DISTINCT path) AS n_files
    FROM terms GROUP BY term_id"""
