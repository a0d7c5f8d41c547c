"""Common table expressions shared by the queries' DuckDB statements."""


def split_words_sql(text_col: str, strip_pattern: str = "/[^A-Z0-9£]/ig") -> str:
    """Build a SQL expression that tokenises ``text_col`` into a list of lowercase words."""
    tokens_expr = rf"regexp_extract_all({text_col}, '[^ \t\n\r\f]+')"
    word_expr = f"lower(regexp_replace(token, '{strip_pattern}', '', 'g'))"
    return f"list_transform({tokens_expr}, lambda token: {word_expr})"


def corpus_ctes(
    source: str = "article_lines", strip_pattern: str = "/[^A-Z0-9£]/ig"
) -> str:
    """Build the CTEs that compute term-document ``counts`` from the lines in ``source``."""
    return f"""
    lines AS (
        SELECT *, string_split(path, '/')[-2] AS category,
            category || '.' || split_part(string_split(path, '/')[-1], '.', 1) AS doc_key,
            {split_words_sql("text", strip_pattern)} AS word_list
        FROM {source} WHERE NOT regexp_matches(path, '(^|/)[_.]')
    ),
    words AS (
        SELECT * EXCLUDE (text, word_list), unnest(word_list) AS word,
            generate_subscripts(word_list, 1)::INT AS pos
        FROM lines
    ),
    stop_list AS (SELECT DISTINCT term AS word FROM stop_words WHERE term IS NOT NULL),
    vocabulary AS (
        SELECT term AS word, max(line_no) AS term_id FROM term_dictionary
        WHERE term NOT IN (FROM stop_list) GROUP BY term
    ),
    doc_ids AS (
        SELECT doc_key, max(line_no) AS doc_id FROM doc_dictionary
        WHERE doc_key IS NOT NULL GROUP BY doc_key
    ),
    terms AS (FROM words JOIN vocabulary USING (word) LEFT JOIN doc_ids USING (doc_key)),
    counts AS (SELECT term_id, doc_id, count(*) AS freq FROM terms GROUP BY ALL)"""


def float_weights_cte(matrix: str) -> str:
    """Build the ``products`` CTE, adding tf, idf and tfidf to ``matrix`` at storage precision."""
    return f"""
    weighted AS (
        SELECT *, (freq / count(*) OVER (PARTITION BY doc_id))::FLOAT AS tf,
            ln((SELECT count(*) FROM (SELECT DISTINCT doc_id FROM {matrix}))
                / count(*) OVER (PARTITION BY term_id)) AS idf
        FROM {matrix}
    ),
    products AS (SELECT *, tf * idf::FLOAT AS tfidf FROM weighted)"""


CORPUS_CTES = corpus_ctes()

PRUNED_COUNTS_CTE = (
    "kept AS (FROM counts QUALIFY sum(freq) OVER (PARTITION BY term_id) >= 3)"
)

LATEST_CHANGES_CTE = """
    winners AS (
        FROM file_changes
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) = 1
    )"""

CELLS_CTE = """
    cells AS (
        SELECT term_id, doc_id, sum(freq)::BIGINT AS freq FROM matrix_cells
        WHERE doc_id IS NOT NULL GROUP BY ALL
    ),
    corpus AS (SELECT count(DISTINCT doc_id) AS n FROM cells),
    sized AS (
        SELECT *, count(*) OVER (PARTITION BY term_id) AS doc_freq,
            count(*) OVER (PARTITION BY doc_id) AS n_terms, (FROM corpus) AS n
        FROM cells
    ),
    weights AS (SELECT *, freq / n_terms * ln(n / doc_freq) AS weight FROM sized),
    unit AS (
        SELECT term_id, doc_id, weight / sqrt(sum(weight * weight) OVER document) AS w FROM weights
        WINDOW document AS (PARTITION BY doc_id) QUALIFY max(weight) OVER document > 0
    ),
    categories AS (
        SELECT line_no AS doc_id, split_part(doc_key, '.', 1) AS category FROM doc_dictionary
        WHERE category <> ''
    ),
    spellings AS (SELECT line_no AS term_id, term FROM term_dictionary)"""

SAVED_LINES_CTE = r"""
    saved AS (
        SELECT 'count_lines' AS table_name, * FROM count_lines
        UNION ALL BY NAME SELECT 'pruned_lines' AS table_name, * FROM pruned_lines
        UNION ALL BY NAME SELECT 'weight_lines' AS table_name, * FROM weight_lines
        UNION ALL BY NAME SELECT 'total_lines' AS table_name, * FROM total_lines
    ),
    fields AS (SELECT *, regexp_extract_all(line, '[^ \t\x0b\f]+') AS f FROM saved),
    numbers AS (
        SELECT *, list_transform(
            f, lambda x: if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL)
        ) AS n
        FROM fields
    ),
    judged AS (
        SELECT *, CASE
            WHEN line IS NULL OR len(f) = 0 THEN 'blank'
            WHEN NOT starts_with(line, f[1]) THEN 'indented'
            WHEN len(f) < if(table_name = 'total_lines', 2, 3) THEN 'too_few_fields'
            WHEN table_name = 'pruned_lines' AND NOT starts_with(line, f[1] || chr(9) || f[2])
                THEN 'bad_separator'
            WHEN n[1] IS NULL OR (n[2] IS NULL AND (table_name = 'total_lines' OR f[2] <> 'null'))
                OR (table_name IN ('count_lines', 'pruned_lines') AND n[3] IS NULL)
                OR (table_name = 'weight_lines' AND NOT regexp_full_match(
                    f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'bad_number'
        END AS reason
        FROM numbers
    ),
    triples AS (
        SELECT *, n[1] AS term_id, n[2] AS doc_id, n[3] AS freq FROM judged WHERE reason IS NULL
    ),
    saved_counts AS (FROM triples WHERE table_name = 'count_lines'),
    saved_pruned AS (FROM triples WHERE table_name = 'pruned_lines'),
    saved_totals AS (
        SELECT run_name, term_id, n[2] AS total_freq FROM triples WHERE table_name = 'total_lines'
    ),
    saved_weights AS (
        SELECT kind, term_id, doc_id, arg_max(f[3], line_id)::FLOAT AS weight FROM triples
        WHERE table_name = 'weight_lines' GROUP BY ALL
    )"""
