"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from termloom.operators import sketches
from termloom.queries import estimates, sql
from tests.support import to_multiset, make_df, make_lexicon, fetch_sql_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def index_by_first_column(rows):
    return {row[0]: tuple(row[1:]) for row in rows}


def test_vocabulary_size(spark, data_dir):
    query = "SELECT category, count(*), count(DISTINCT word) FROM words GROUP BY ROLLUP (category)"
    exact = index_by_first_column(
        fetch_sql_rows(data_dir, f"WITH {sql.CORPUS_CTES} {query}")
    )
    approx = index_by_first_column(
        estimates.approx_vocabulary_size(spark, data_dir).collect()
    )
    assert approx.keys() == exact.keys()
    assert all(
        approx[c][0] == n and is_close(approx[c][1], size)
        for c, (n, size) in exact.items()
    )


def test_document_frequency(spark, data_dir):
    query = (
        "SELECT term_id, count(*), count(DISTINCT doc_key) FROM terms GROUP BY term_id"
    )
    exact = index_by_first_column(
        fetch_sql_rows(data_dir, f"WITH {sql.CORPUS_CTES} {query}")
    )
    approx = index_by_first_column(
        estimates.approx_document_frequency(spark, data_dir).collect()
    )
    assert approx.keys() == exact.keys()
    assert all(
        approx[t][0] == n and is_close(approx[t][1], n_docs)
        for t, (n, n_docs) in exact.items()
    )


def assert_frequent_words(approx, exact):
    total = sum(exact.values())
    assert {word for word, n in exact.items() if n >= total / 1000} <= approx.keys()
    assert all(exact[w] >= total / 2000 >= abs(n - exact[w]) for w, n in approx.items())


def test_frequent_words(spark, data_dir):
    query = "SELECT word, count(*) FROM words ANTI JOIN stop_list USING (word) GROUP BY word"
    exact = dict(fetch_sql_rows(data_dir, f"WITH {sql.CORPUS_CTES} {query}"))
    assert_frequent_words(
        dict(estimates.approx_frequent_words(spark, data_dir).collect()), exact
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 3)
    word_expr = (
        "concat('w', if(id % 2 = 0, id, -floor(sqrt(pmod(xxhash64(id), 640000)))))"
    )
    lines = spark.range(0, 400_000, 1, 8).selectExpr(
        "concat('a/', id) AS path", f"{word_expr} AS text"
    )
    exact = dict(lines.groupBy("text").count().collect())
    frequent_words = sketches.approx_frequent_words(lines, make_lexicon(spark))
    assert_frequent_words(dict(frequent_words.collect()), exact)
    assert is_close(
        sketches.approx_vocabulary_size(lines).first().distinct_words, len(exact)
    )


def test_quantiles(spark, data_dir):
    query = "SELECT category, list(weight ORDER BY weight) FROM weights NATURAL JOIN categories"
    exact = dict(
        fetch_sql_rows(data_dir, f"WITH {sql.CELLS_CTE} {query} GROUP BY category")
    )
    approx = estimates.approx_tfidf_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in approx) == to_multiset(
        (c, p) for c in exact for p in sketches.PERCENTILES
    )
    for category, pct, n_cells, value in approx:
        min_rank = bisect_left(exact[category], value - 1e-12) + 1
        max_rank = bisect_right(exact[category], value + 1e-12)
        assert n_cells == len(exact[category]) and min_rank <= max_rank
        tolerance = 1 + n_cells / 1000
        assert min_rank - tolerance <= n_cells * pct / 100 <= max_rank + tolerance


def test_corpus_without_words(spark):
    lines = make_df(spark, [("a/1", 1, " "), ("a/1", 2, None)], "article_lines")
    assert to_multiset(sketches.approx_vocabulary_size(lines)) == to_multiset(
        [(None, 0, 0)]
    )
    assert sketches.approx_frequent_words(lines, make_lexicon(spark)).collect() == []
