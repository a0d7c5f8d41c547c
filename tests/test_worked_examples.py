"""Test queries on small synthetic datasets against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from math import log

import pyarrow.parquet as pq
import pytest

from termloom.queries.catalog import all_queries
from termloom.sources.tables import SCHEMAS
from tests.support import make_arrow_table

SUNDAY_NIGHT = datetime(2024, 1, 7, 23, 59, 59, tzinfo=timezone.utc)
MONDAY, TWO_WEEKS_ON = (datetime(2024, 1, day, tzinfo=timezone.utc) for day in (8, 22))

# Term IDs: x is 5 and y is 2. Cells with a non-null doc_id: document 1 {2: 1, 5: 3}, documents 2
# and 3 {2: 2} and document 9 {2: 1, 77: 1, 78: 2}. This gives 4 documents with a mean length of 3.
ARCHIVE = {
    "stop_words": [(1, "the"), (2, None), (3, "Y")],
    "term_dictionary": [(1, "x"), (2, "y"), (3, "the"), (4, None), (5, "x"), (6, "Z")],
    "doc_dictionary": [
        (1, "a.1"),
        (2, "a.2"),
        (3, "b"),
        (4, ""),
        (5, None),
        (6, "a.1"),
    ],
    "saved_searches": [(1, "X x y"), (2, "the z"), (3, None)],
    "matrix_cells": [
        *[(5, 1, 1), (5, 1, 2), (2, 1, 1), (2, 2, 2), (2, 3, 2)],
        *[(2, 9, 1), (77, 9, 1), (78, 9, 2), (2, None, 4), (77, None, 1)],
    ],
    "article_lines": [
        ("a/1.txt", 1, "x y X y x y z", SUNDAY_NIGHT),
        ("old/a/1.b", 1, "x x the x", MONDAY),
        ("a/7", 1, "y the y the y z", MONDAY),
        ("a/7", 2, "y the y the y new", TWO_WEEKS_ON),
        ("a/7", 3, "z x, x,", None),
        ("c/1", 1, None, MONDAY),
        ("c/1", 1, None, MONDAY),
        ("_ignore/1", 1, "x x x", MONDAY),
        ("_ignore/_Ignore/_ignore", 1, "z", MONDAY),
    ],
    "documents": [
        (1, "The b b £1 c", "en"),
        (2, "the B £1 £1 d, c", "en"),
        (3, "the £1", "en"),
        (4, "d, d,", "en"),
        (5, " ", "en"),
        (6, None, "en"),
        (7, "É", None),
    ],
    "weight_lines": [
        (9, "tf", "1 null\t0"),
        (3, "tf", "1 null\t0.5"),
        (12, "tf", "1 null\t0,7"),
        (4, "idf", "+1 null -2.5E-1 more"),
        (5, "idf", " 1 2\t1"),
        (6, "idf", None),
    ],
}


def make_unit_count_cells(**doc_ids_by_term):
    return [
        (int(term[1:]), doc_id, 1)
        for term, doc_ids in doc_ids_by_term.items()
        for doc_id in doc_ids
    ]


TABLE_OVERRIDES = {
    # N = 12 documents. Only terms 1 and 2 reach the critical value 10.828; term 3 is too rare.
    "category_chi_square": {
        "doc_dictionary": list(enumerate([*"aaabbbbbbbcc", ""], 1)),
        "matrix_cells": make_unit_count_cells(
            t1=[1, 2, 3, 13, None],
            t2=range(4, 11),
            t3=[11, 12],
            t4=[1, 2, 3, 4],
            t5=range(4, 13),
        ),
    },
    "prune_by_document_frequency": {
        "matrix_cells": make_unit_count_cells(
            t2=[7, 7, 8, None], t3=[1, 1, 2, 6], t4=range(1, 5), t5=range(1, 6)
        )
    },
}

BM25_IDF_X = log(1 + 3.5 / 1.5)
BM25_IDF_Y = log(1 + 0.5 / 4.5)

EXPECTED = {
    "exclude_directories": [
        row[:3] for row in ARCHIVE["article_lines"] if row[0] != "_ignore/1"
    ],
    "weights_scan": [("tf", 1, None, 0.0), ("idf", 1, None, -0.25)],
    "term_statistics": [
        (2, 10, 5, 5, True),
        (5, 3, 2, 1, True),
        (77, 2, 2, 2, False),
        (78, 2, 1, 1, False),
    ],
    "bm25_search": [
        (1, 1, 1, BM25_IDF_X * 6.6 / 4.5 + BM25_IDF_Y * 2.2 / 2.5),
        (1, 2, 2, BM25_IDF_Y * 4.4 / 2.9),
        (1, 3, 3, BM25_IDF_Y * 4.4 / 2.9),
        (1, 4, 9, BM25_IDF_Y * 2.2 / 2.5),
    ],
    "tfidf_search": [(1, 1, 1, 1.5 * log(4)), (1, 2, 2, 0), (1, 3, 3, 0), (1, 4, 9, 0)],
    "category_top_terms": [
        ("a", 1, 2, "y", 3, 0.5),
        ("a", 2, 5, "x", 3, 0.5),
        ("b", 1, 2, "y", 2, 1),
    ],
    "category_mean_tfidf": [
        ("a", 1, 5, 1.5 * log(4) / 2),
        ("a", 2, 2, 0),
        ("b", 1, 2, 0),
    ],
    "category_chi_square": [("a", 1, 3, 12.0), ("b", 2, 7, 12.0)],
    "bigram_collocations": [(5, 2, 3, 3 * 6 / (4 * 3))],
    "trending_terms": [
        (date(2024, 1, 1), 1, 2, 3, 0, 4.0),
        (date(2024, 1, 1), 2, 5, 3, 0, 4.0),
        (date(2024, 1, 8), 1, 2, 3, 3, 1.0),
        (date(2024, 1, 8), 2, 5, 3, 3, 1.0),
        (date(2024, 1, 22), 1, 2, 3, 0, 4.0),
    ],
    "vocabulary_growth": [
        (date(2024, 1, 7), 7, 3, 3),
        (date(2024, 1, 8), 10, 1, 4),
        (date(2024, 1, 22), 6, 1, 5),
    ],
    "token_funnel": [("a", 5, 26, 5, 15, 6, 15 / 21), ("c", 2, 0, 0, 0, 0, None)],
    "audit_term_dictionary": [
        (1, "x", "superseded", 0),
        (2, "y", "used", 9),
        (3, "the", "stop_word", 0),
        (4, None, "unreadable", 0),
        (5, "x", "used", 6),
        (6, "Z", "unused", 0),
    ],
    "reconcile_documents": [
        ("a.1", 6, 2, "matched"),
        ("a.7", None, 1, "unlisted"),
        ("c.1", None, 1, "unlisted"),
        ("a.2", 2, 0, "no_file"),
        ("b", 3, 0, "no_file"),
        ("", 4, 0, "no_file"),
    ],
    "check_matrix_integrity": [
        (5, 1, 2, False, False),
        (2, 9, 1, False, True),
        (77, 9, 1, True, True),
        (78, 9, 1, True, True),
        (2, None, 1, False, True),
        (77, None, 1, True, True),
    ],
    "out_of_vocabulary_words": [("z", 3, 2)],
    "stopword_candidates": [
        *[("en", word, 3, 0.75) for word in ("the", "£1")],
        *[("en", word, 2, 0.5) for word in ("b", "c", "d,")],
        (None, "é", 1, 1.0),
    ],
    "prune_by_document_frequency": [
        (3, 1, 2),
        *make_unit_count_cells(t3=[2, 6], t4=range(1, 5)),
    ],
    "document_keywords": [
        (1, 1, 5, "x", 1.5 * log(4)),
        (1, 2, 2, "y", 0),
        (2, 1, 2, "y", 0),
        (3, 1, 2, "y", 0),
        (9, 1, 78, None, 2 / 3 * log(4)),
        (9, 2, 77, None, 1 / 3 * log(4)),
        (9, 3, 2, "y", 0),
    ],
    "tfidf_with_frozen_idf": [
        ("a.1", 5, 3, 3 * log(5 / 2)),
        ("a.1", 2, 1.5, 0),
        ("a.7", 2, 6, 0),
    ],
    "table_corpus_tfidf": [
        ("b", 1, 2, log(3 / 2)),
        ("b", 2, 1, log(3 / 2) / 2),
        ("£1", 1, 1, 0),
        ("£1", 2, 2, 0),
        ("£1", 3, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, data_dir):
        for table, rows in (ARCHIVE | TABLE_OVERRIDES.get(name, {})).items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[table]), data_dir / f"{table}.parquet"
            )
        return all_queries()[name](spark, str(data_dir)).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(name, results):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: str(row[:2]))

    expected = [pytest.approx(row) for row in sort_rows(EXPECTED[name])]
    assert sort_rows(results[name].result()) == expected
