"""Queries that audit word lists and maintain stored dictionaries, corpora and matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs import exporting, migrating
from termloom.jobs.updating import StoredCorpus, StoredDocDictionary, StoredMatrix
from termloom.operators import audits, dictionaries
from termloom.operators.lexicon import build_entry_ids
from termloom.queries import sql
from termloom.queries.inputs import QueryInputs


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents as matched, unlisted (merged when counted) or missing a file."""
    data = QueryInputs(spark, data_dir)
    return audits.reconcile_documents(
        data.table("article_lines"), data.table("doc_dictionary")
    )


RECONCILE_DOCUMENTS_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT doc_key, doc_id, count(DISTINCT path) AS n_files,
        if(doc_id IS NULL, 'unlisted', if(n_files = 0, 'no_file', 'matched')) AS status
    FROM lines FULL JOIN doc_ids USING (doc_key) GROUP BY doc_key, doc_id"""


def token_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of stop words, out-of-vocabulary words and counted words per category."""
    data = QueryInputs(spark, data_dir)
    return audits.token_funnel(data.corpus(), data.lexicon)


TOKEN_FUNNEL_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT category, n_lines, count(word) AS n_words,
        count(word) FILTER (word IN (FROM stop_list)) AS n_stop, count(term_id) AS n_counted,
        n_words - count(word) FILTER (word IN (FROM stop_list)) - n_counted AS n_unknown,
        n_counted / nullif(count(word) FILTER (word NOT IN (FROM stop_list)), 0) AS coverage
    FROM (SELECT category, count(*) AS n_lines FROM lines GROUP BY category)
    LEFT JOIN words USING (category) LEFT JOIN vocabulary USING (word)
    GROUP BY category, n_lines"""


def audit_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify vocabulary entries as used, unused, unreadable, superseded or stop words."""
    data = QueryInputs(spark, data_dir)
    return audits.audit_term_dictionary(data.corpus(), data.lexicon)


AUDIT_TERM_DICTIONARY_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT line_no, term, CASE
        WHEN term IS NULL THEN 'unreadable'
        WHEN line_no < max(line_no) OVER (PARTITION BY term) THEN 'superseded'
        WHEN term IN (FROM stop_list) THEN 'stop_word'
        WHEN total IS NULL THEN 'unused' ELSE 'used'
    END AS status, coalesce(total, 0) AS total_freq
    FROM term_dictionary
    LEFT JOIN (SELECT term_id, count(*) AS total FROM terms GROUP BY ALL) ON term_id = line_no"""


def check_matrix_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matrix cells that are duplicated or reference ids missing from the dictionaries."""
    data = QueryInputs(spark, data_dir)
    return audits.check_matrix_integrity(data.matrix(), data.lexicon)


CHECK_MATRIX_INTEGRITY_SQL = """
    SELECT term_id, doc_id, count(*) AS n_rows, count(t.line_no) = 0 AS unknown_term,
        count(d.line_no) = 0 AS unknown_doc
    FROM matrix_cells
    LEFT JOIN term_dictionary t ON t.line_no = term_id
    LEFT JOIN doc_dictionary d ON d.line_no = doc_id
    GROUP BY term_id, doc_id HAVING n_rows > 1 OR unknown_term OR unknown_doc"""


def out_of_vocabulary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring out-of-vocabulary words as candidates for the next vocabulary version."""
    data = QueryInputs(spark, data_dir)
    return dictionaries.out_of_vocabulary_words(data.corpus(), data.lexicon)


OUT_OF_VOCABULARY_WORDS_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT word, count(*) AS total_freq, count(DISTINCT doc_key) AS n_docs
    FROM words ANTI JOIN stop_list USING (word) ANTI JOIN vocabulary USING (word)
    GROUP BY word HAVING total_freq >= 3"""


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stop words for each language: words that occur in at least half of its documents."""
    return dictionaries.stopword_candidates(QueryInputs(spark, data_dir).documents())


STOPWORD_CANDIDATES_SQL = f"""
    WITH worded AS (
        SELECT lang, list_distinct({sql.split_words_sql("text")}) AS words,
            count(*) OVER (PARTITION BY lang) AS n_docs
        FROM documents WHERE len(words) > 0
    )
    SELECT lang, word, count(*) AS doc_freq, doc_freq / n_docs AS doc_share
    FROM (SELECT lang, n_docs, unnest(words) AS word FROM worded)
    GROUP BY lang, word, n_docs HAVING 2 * doc_freq >= n_docs"""


def build_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a term dictionary from the corpus, for users without an existing one."""
    data = QueryInputs(spark, data_dir)
    return exporting.export_term_dictionary(
        data.corpus(), data.lexicon, data.output("terms")
    )


BUILD_TERM_DICTIONARY_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT row_number() OVER (ORDER BY word) AS term_id, word AS term, count(*) AS total_freq
    FROM words ANTI JOIN stop_list USING (word) WHERE regexp_full_match(word, '[a-z0-9£]+')
    GROUP BY word HAVING total_freq >= 3"""


def migrate_matrix_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap the typed matrix to the term ids of a vocabulary rebuilt from the corpus."""
    data = QueryInputs(spark, data_dir)
    output = data.output("migrated")
    return migrating.migrate_vocabulary(
        data.matrix(), data.corpus(), data.lexicon, output
    )


MIGRATE_MATRIX_VOCABULARY_SQL = f"""
    SELECT built.term_id, doc_id, term, sum(freq)::BIGINT AS freq
    FROM matrix_cells JOIN term_dictionary ON line_no = matrix_cells.term_id
    JOIN ({BUILD_TERM_DICTIONARY_SQL}) AS built USING (term) GROUP BY ALL"""


def extend_doc_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new ids to unlisted documents in a stored copy of the dictionary."""
    data = QueryInputs(spark, data_dir)
    existing_docs = data.table("doc_dictionary")
    stored = StoredDocDictionary(spark, data.output("docs"))
    stored.initialize(existing_docs)
    stored.extend(data.table("article_lines"))
    is_existing = F.col("doc_id") <= existing_docs.agg(F.max("line_no")).scalar()
    entries = build_entry_ids(stored.read(), "doc_key", "doc_id")
    return entries.withColumn("is_new", F.when(is_existing, False).otherwise(True))


EXTEND_DOC_DICTIONARY_SQL = f"""
    WITH {sql.CORPUS_CTES}
    SELECT doc_key, doc_id, false AS is_new FROM doc_ids
    UNION ALL
    SELECT doc_key, (SELECT coalesce(max(line_no), 0) FROM doc_dictionary)
        + row_number() OVER (ORDER BY doc_key), true
    FROM lines ANTI JOIN doc_ids USING (doc_key) GROUP BY doc_key"""


def merge_count_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert saved count lines into a stored matrix and return each cell's old and new counts."""
    data = QueryInputs(spark, data_dir)
    stored = StoredMatrix(spark, data.output("matrix"))
    stored.initialize(data.matrix())
    stored.merge(data.table("count_lines"), batch="count_lines")
    return stored.read_with_old_counts()


MERGE_COUNT_MATRICES_SQL = f"""
    WITH {sql.SAVED_LINES_CTE}
    SELECT term_id, doc_id, sum(stored)::BIGINT AS old_freq, sum(freq)::BIGINT AS freq FROM (
        SELECT term_id, doc_id, freq AS stored, freq FROM matrix_cells
        UNION ALL SELECT term_id, doc_id, 0, freq FROM saved_counts
    ) GROUP BY ALL"""


def apply_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply file inserts, updates and deletes to a stored corpus."""
    data = QueryInputs(spark, data_dir)
    stored = StoredCorpus(spark, data.output("corpus"))
    stored.initialize(data.table("article_lines"))
    stored.apply(data.table("file_changes"))
    return stored.read()


APPLY_FILE_CHANGES_SQL = rf"""
    WITH {sql.LATEST_CHANGES_CTE},
    rewritten AS (
        SELECT *, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS ls
        FROM winners WHERE NOT deleted AND text <> ''
    )
    SELECT DISTINCT path, line_no, text, NULL::BIGINT AS change_id
    FROM article_lines ANTI JOIN winners USING (path)
    UNION ALL SELECT path, generate_subscripts(ls, 1), unnest(ls), change_id FROM rewritten"""


def refresh_term_document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus's count matrix, then recount the documents affected by file changes."""
    data = QueryInputs(spark, data_dir)
    lines = data.corpus()
    stored = StoredMatrix(spark, data.output("matrix"))
    stored.count(lines, data.lexicon)
    stored.refresh(lines, data.table("file_changes"), data.lexicon)
    return stored.read()


REFRESH_TERM_DOCUMENT_MATRIX_SQL = f"""
    WITH {sql.LATEST_CHANGES_CTE},
    current_lines AS (
        SELECT path, text FROM article_lines ANTI JOIN winners USING (path)
        UNION ALL SELECT path, text FROM winners WHERE NOT deleted
    ), {sql.corpus_ctes("current_lines")}
    FROM counts"""
