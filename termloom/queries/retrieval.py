"""Document and passage retrieval by term, saved search and similarity."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import exporting
from termloom.operators import concordance, related, search, similarity, summaries
from termloom.queries import sql
from termloom.queries.inputs import QueryInputs


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each term's postings (document IDs and counts) in sorted blocks of 128."""
    data = QueryInputs(spark, data_dir)
    return exporting.export_index(data.matrix(), data.output("index"))


INVERTED_INDEX_SQL = f"""
    WITH {sql.CELLS_CTE}
    SELECT term_id, block_no, list(doc_id ORDER BY doc_id) AS doc_ids,
        list(freq ORDER BY doc_id) AS freqs, doc_freq
    FROM (
        SELECT *, (row_number() OVER postings + 127) // 128 AS block_no FROM sized
        WINDOW postings AS (PARTITION BY term_id ORDER BY doc_id)
    ) GROUP BY ALL"""


def tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents per saved search by summed TF-IDF."""
    data = QueryInputs(spark, data_dir)
    query_terms = search.search_terms(data.table("saved_searches"), data.lexicon)
    return search.tfidf_search(data.cells(), query_terms)


_BEST_DOCUMENTS = f"""
    wanted AS (
        SELECT DISTINCT search_id, term_id
        FROM (SELECT search_id, unnest({sql.split_words_sql("text")}) AS word FROM saved_searches)
        JOIN vocabulary USING (word)
    ),
    scores AS (
        SELECT search_id, doc_id, sum(weight) AS score
        FROM wanted JOIN postings USING (term_id) GROUP BY ALL
    )
    SELECT search_id, row_number() OVER ranked::INT AS rank, doc_id, score FROM scores
    WINDOW ranked AS (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_id)
    QUALIFY rank <= 10"""

TFIDF_SEARCH_SQL = f"WITH {sql.CORPUS_CTES}, {sql.CELLS_CTE}, postings AS (FROM weights), {_BEST_DOCUMENTS}"


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents per saved search by BM25, which favours short documents less."""
    data = QueryInputs(spark, data_dir)
    query_terms = search.search_terms(data.table("saved_searches"), data.lexicon)
    return search.bm25_search(data.cells(), query_terms)


BM25_SEARCH_SQL = f"""
    WITH {sql.CORPUS_CTES}, {sql.CELLS_CTE},
    postings AS (
        SELECT *, sum(freq) OVER (PARTITION BY doc_id) / (sum(freq) OVER () / n) AS relative_length,
            ln(1 + (n - doc_freq + 0.5e0) / (doc_freq + 0.5e0)) * 2.2 * freq
                / (freq + 1.2 * (0.25 + 0.75 * relative_length)) AS weight
        FROM sized
    ), {_BEST_DOCUMENTS}"""


def phrase_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exact phrase matches for each saved search, with surrounding context."""
    data = QueryInputs(spark, data_dir)
    return concordance.concordance(data.corpus(), data.table("saved_searches"))


_DISTINCT_CORPUS = sql.corpus_ctes(
    "(SELECT DISTINCT path, line_no, text FROM article_lines)"
)

PHRASE_CONCORDANCE_SQL = rf"""
    WITH {_DISTINCT_CORPUS},
    phrases AS (SELECT search_id, {sql.split_words_sql("text")} AS phrase FROM saved_searches),
    parts AS (
        SELECT search_id, len(phrase) AS n, unnest(phrase) AS word,
            generate_subscripts(phrase, 1) AS place
        FROM phrases
    ),
    matches AS (
        SELECT search_id, path, line_no, (pos - place + 1)::INT AS start, n
        FROM words JOIN parts USING (word) GROUP BY ALL HAVING count(*) = n
    )
    SELECT search_id, path, line_no, start AS pos, array_to_string(
        regexp_extract_all(text, '[^ \t\n\r\f]+')[greatest(start - 5, 1):start + n + 4], ' '
    ) AS snippet
    FROM matches JOIN lines USING (path, line_no)"""


def article_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top three lines by TF-IDF cosine similarity to the full article."""
    data = QueryInputs(spark, data_dir)
    return summaries.summarise_documents(data.corpus(), data.lexicon)


ARTICLE_SUMMARIES_SQL = f"""
    WITH {_DISTINCT_CORPUS},
    rarity AS (
        SELECT term_id,
            ln((SELECT count(DISTINCT doc_key) FROM terms) / count(DISTINCT doc_key)) AS idf
        FROM terms GROUP BY term_id
    ),
    in_lines AS (
        SELECT doc_key, path, line_no, term_id, count(*) * any_value(idf) AS part
        FROM terms JOIN rarity USING (term_id) WHERE idf > 0 GROUP BY ALL
    ),
    in_documents AS (SELECT doc_key, term_id, sum(part) AS whole FROM in_lines GROUP BY ALL),
    norms AS (SELECT doc_key, sqrt(sum(whole * whole)) AS norm FROM in_documents GROUP BY ALL),
    scores AS (
        SELECT doc_key, path, line_no, sum(part * whole / norm) / sqrt(sum(part * part)) AS score
        FROM in_lines JOIN in_documents USING (doc_key, term_id) JOIN norms USING (doc_key)
        GROUP BY ALL
    )
    SELECT doc_key, row_number() OVER ranked::INT AS rank, path, line_no, text, score
    FROM scores JOIN lines USING (doc_key, path, line_no)
    WINDOW ranked AS (PARTITION BY doc_key ORDER BY round(score, 9) DESC, path, line_no)
    QUALIFY rank <= 3"""


def similar_document_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate document pairs with a cosine similarity of at least 0.9."""
    return similarity.similar_document_pairs(QueryInputs(spark, data_dir).cells())


SIMILAR_DOCUMENT_PAIRS_SQL = f"""
    WITH {sql.CELLS_CTE}
    SELECT a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, sum(a.w * b.w) AS cosine,
        count(*) AS n_shared
    FROM unit a JOIN unit b ON a.term_id = b.term_id AND a.doc_id < b.doc_id
    GROUP BY ALL HAVING round(cosine, 9) >= 0.9"""


def approx_related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related documents for each document."""
    return related.related_documents(QueryInputs(spark, data_dir).cells())
