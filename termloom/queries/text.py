"""Queries for each text processing step from corpus lines to counts, and for term trends."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import corpus, counting, trends, words
from termloom.queries import sql
from termloom.queries.inputs import QueryInputs

_LINE = ["path", "line_no", "text"]


def exclude_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out corpus lines in directories reserved for auxiliary files."""
    return corpus.exclude_directories(
        QueryInputs(spark, data_dir).table("article_lines").select(_LINE)
    )


EXCLUDE_DIRECTORIES_SQL = """
    SELECT path, line_no, text FROM article_lines WHERE string_split(path, '/')[-2] <> '_ignore'"""


def doc_key_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's category, document key, line count and whether it is hidden from jobs."""
    return corpus.list_files(QueryInputs(spark, data_dir).table("article_lines"))


DOC_KEY_FROM_PATH_SQL = """
    SELECT path, string_split(path, '/')[-2] AS category,
        category || '.' || split_part(string_split(path, '/')[-1], '.', 1) AS doc_key,
        regexp_matches(path, '(^|/)[_.]') AS is_hidden, count(DISTINCT line_no) AS n_lines
    FROM article_lines GROUP BY path"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into tokens with their positions, including lines in hidden files."""
    return words.tokenize(QueryInputs(spark, data_dir).corpus().select(_LINE))


TOKENIZE_SQL = r"""
    SELECT path, line_no, generate_subscripts(tokens, 1)::INT AS pos, unnest(tokens) AS token
    FROM (SELECT *, regexp_extract_all(text, '[^ \t\n\r\f]+') AS tokens FROM article_lines)"""


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with the normalized word used for lookups."""
    return words.normalize(tokenize(spark, data_dir))


NORMALIZE_TOKENS_SQL = f"""
    SELECT *, lower(regexp_replace(token, '/[^A-Z0-9£]/ig', '', 'g')) AS word
    FROM ({TOKENIZE_SQL})"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each line, preserving word order, and count the words removed."""
    data = QueryInputs(spark, data_dir)
    return words.strip_stopwords(
        corpus.filter_visible(data.corpus()).select(_LINE), data.lexicon
    )


REMOVE_STOPWORDS_SQL = f"""
    WITH {sql.CORPUS_CTES},
    listed AS (SELECT *, (SELECT coalesce(list(word), []) FROM stop_list) AS stops FROM lines)
    SELECT path, line_no, coalesce(list_filter(word_list, lambda w: w NOT IN stops), []) AS words,
        coalesce(len(list_filter(word_list, lambda w: w IN stops)), 0)::INT AS n_removed
    FROM listed"""


def encode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each term occurrence as a term id and a document id, with its position."""
    data = QueryInputs(spark, data_dir)
    occurrences = words.encode_corpus(data.corpus(), data.lexicon)
    return occurrences.select("path", "line_no", "pos", "term_id", "doc_id")


ENCODE_TERMS_SQL = (
    f"WITH {sql.CORPUS_CTES} SELECT path, line_no, pos, term_id, doc_id FROM terms"
)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's document id, which is null if the document is not in the dictionary."""
    data = QueryInputs(spark, data_dir)
    lines = words.encode_documents(
        corpus.select_article_lines(data.table("article_lines")), data.lexicon
    )
    return lines.select("path", "line_no", "doc_key", "doc_id")


ENCODE_DOCUMENTS_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT path, line_no, doc_key, doc_id FROM lines LEFT JOIN doc_ids USING (doc_key)"""


def count_terms_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count matrix as a lazy DataFrame for downstream use, without writing it."""
    data = QueryInputs(spark, data_dir)
    return counting.term_document_matrix(data.corpus(), data.lexicon)


TERM_DOC_COUNTS_SQL = f"WITH {sql.CORPUS_CTES} FROM counts"


def build_hashed_term_document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-hash the documents table into a fixed-width count matrix, without a vocabulary."""
    return counting.hashed_term_document_matrix(
        QueryInputs(spark, data_dir).documents()
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten terms by week-over-week growth."""
    data = QueryInputs(spark, data_dir)
    return trends.trending_terms(data.corpus(), data.lexicon)


TRENDING_TERMS_SQL = f"""
    WITH {sql.CORPUS_CTES},
    weekly AS (
        SELECT date_trunc('week', make_timestamp(epoch_us(written_at)))::DATE AS week_start,
            term_id, count(*) AS freq
        FROM terms WHERE written_at IS NOT NULL GROUP BY ALL
    ),
    compared AS (
        SELECT w.*, coalesce(p.freq, 0) AS previous_freq,
            (w.freq + 1) / (previous_freq + 1) AS growth
        FROM weekly w
        LEFT JOIN weekly p ON p.term_id = w.term_id AND p.week_start = w.week_start - 7
        WHERE w.freq >= 3
    )
    SELECT week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, term_id)::INT AS rank,
        term_id, freq, previous_freq, growth
    FROM compared QUALIFY rank <= 10"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new words per day to show how quickly a fixed vocabulary becomes stale."""
    return trends.vocabulary_growth(QueryInputs(spark, data_dir).corpus())


VOCABULARY_GROWTH_SQL = f"""
    WITH {sql.CORPUS_CTES},
    dated AS (
        SELECT word, make_timestamp(epoch_us(written_at))::DATE AS written_date,
            min(written_date) OVER (PARTITION BY word) AS first_date
        FROM words WHERE written_at IS NOT NULL
    )
    SELECT written_date, count(*) AS n_words,
        count(DISTINCT word) FILTER (written_date = first_date) AS n_new,
        sum(n_new) OVER (ORDER BY written_date)::BIGINT AS vocabulary_size
    FROM dated GROUP BY written_date"""
