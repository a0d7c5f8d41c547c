import os
from datetime import datetime, timezone
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from termloom.errors import BadLinesError, ConcurrentWriteError
from termloom.jobs.updating import StoredCorpus, StoredDocDictionary, StoredMatrix
from termloom.operators.counting import term_document_matrix
from termloom.sources import storage, stored_tables
from termloom.sources.stored_tables import AppendTable, CountTable, KeyedTable
from tests.support import to_multiset, make_df, make_lexicon, get_physical_plan

KEY_COUNT_SCHEMA = "key long, n long"


def make_timestamp(day):
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def fail_before_commit(monkeypatch, action):
    """Run ``action`` and interrupt it after it writes its data but before it commits."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_small_file", raise_interrupt)
        action()


def test_upsert_updates_inserts_and_deletes_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"])
    assert table.read().collect() == []
    initial_rows = [(1, 1), (1, 2), (2, 2), (None, 3), (5, 5)]
    table.append(make_df(spark, initial_rows, KEY_COUNT_SCHEMA))
    table.upsert(
        make_df(spark, [(1, 9), (None, 0), (4, 4)], KEY_COUNT_SCHEMA),
        "a/b, c",
        delete_if="n = 0",
    )
    table.upsert(make_df(spark, [(4, 0), (2, 7)], KEY_COUNT_SCHEMA), delete_if="n = 0")
    table.upsert(make_df(spark, [(5, 0)], KEY_COUNT_SCHEMA), "a/b, c")
    assert to_multiset(table.read()) == to_multiset([(1, 9), (2, 7), (5, 5)])
    assert to_multiset(table.read(before="a/b, c")) == to_multiset(initial_rows)

    lookup_keys = make_df(spark, [(1,), (None,), (4,), (5,)], "key long")
    assert to_multiset(table.read_matching(lookup_keys, ["key"])) == to_multiset(
        [(1, 9), (5, 5)]
    )
    assert to_multiset(
        table.read_matching(lookup_keys, ["key"], before="a/b, c")
    ) == to_multiset(initial_rows) - to_multiset([(2, 2)])


def test_compaction_preserves_counts_and_commit_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_MERGE", 3)
    table = CountTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"])
    for label, rows in {"a": [(1, 1), (2, 2)], "b": [(2, -2)], "c": [(1, 4)]}.items():
        table.append(make_df(spark, rows, KEY_COUNT_SCHEMA), label)
    table.append(make_df(spark, [(1, 100)], KEY_COUNT_SCHEMA), "b")
    assert to_multiset(table.read()) == to_multiset([(1, 5)])
    assert to_multiset(table.read(before="c")) == to_multiset([(1, 1)])
    superseded = table.superseded_folders()
    assert len(superseded) == 3
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_many_small_upserts_keep_folder_count_and_scan_size_bounded(
    spark, tmp_path, monkeypatch
):
    def get_input_bytes(df):
        return sum(os.path.getsize(urlparse(file).path) for file in df.inputFiles())

    monkeypatch.setattr(stored_tables, "ROWS_PER_BUCKET", 10_000)
    monkeypatch.setattr(
        storage, "paths_in", lambda *_: pytest.fail("a folder was listed")
    )
    table = KeyedTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"], bucket_by="key")
    table.append(spark.range(200_000).selectExpr("id AS key", "id AS n"))
    base_bytes = get_input_bytes(table.read())
    scans = []
    original_scan = table._scan
    table._scan = lambda *folders: scans.append(original_scan(*folders)) or scans[-1]
    for batch_id in range(100):
        table.upsert(
            spark.sql(f"SELECT {batch_id}L AS key, -1L AS n"), f"batch-{batch_id}"
        )
        assert (
            len(table.log.latest().folders) < 12 and len(list(tmp_path.glob("v*"))) < 36
        )
        if batch_id % 33 == 0:
            lookup_keys = make_df(spark, [(batch_id // 2,), (500,)], "key long")
            assert to_multiset(
                table.read_matching(lookup_keys, ["key"])
            ) == to_multiset([(batch_id // 2, -1), (500, 500)])
            assert get_input_bytes(scans[-1]) < base_bytes / 12
    reopened = AppendTable(spark, str(tmp_path), KEY_COUNT_SCHEMA)
    assert [reopened.has(f"batch-{batch_id}") for batch_id in (0, 57, 99, 100)] == [
        1,
        1,
        1,
        0,
    ]


def test_unchanged_counts_are_read_without_shuffle(spark, tmp_path):
    table = CountTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"])
    table.append(
        make_df(spark, [(1, 1), (1, 1), (2, 2), (None, 3), (4, 0)], KEY_COUNT_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(table.read())
    table.append(make_df(spark, [(2, -2), (None, 1), (5, 5)], KEY_COUNT_SCHEMA))
    assert to_multiset(table.read()) == to_multiset([(1, 2), (None, 4), (5, 5)])
    assert (
        "LeftAnti"
        in get_physical_plan(table.read()).partition("Exchange hashpartitioning")[0]
    )


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(stored_tables, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"], bucket_by="key")
    table.append(spark.range(1500).selectExpr("id AS key", "id AS n"))
    lookup_keys = make_df(spark, [(7,), (8,)], "key long")
    assert len(table.read_matching(lookup_keys, ["key"]).inputFiles()) <= 2
    assert len(table.read().inputFiles()) == 16
    for change in [(7, 0), (8, 1)]:
        table.upsert(make_df(spark, [change], KEY_COUNT_SCHEMA), delete_if="n = 0")
    assert len(table.log.latest().folders) == 2
    assert to_multiset(table.read_matching(lookup_keys, ["key"])) == to_multiset(
        [(8, 1)]
    )


def test_small_matrix_or_corpus_update_scans_one_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "ROWS_PER_BUCKET", 100)
    matrix = StoredMatrix(spark, f"{tmp_path}/m")
    corpus = StoredCorpus(spark, f"{tmp_path}/c")
    matrix.initialize(make_df(spark, [(n % 3, n, 1) for n in range(800)]))
    corpus.initialize(
        make_df(spark, [(f"a/{n}", 1, "x") for n in range(800)], "article_lines")
    )
    files_per_scan = []
    original_scan = AppendTable._scan

    def record_scan(*args):
        files_per_scan.append(len(original_scan(*args).inputFiles()))
        return original_scan(*args)

    monkeypatch.setattr(AppendTable, "_scan", record_scan)
    matrix.merge(make_df(spark, [(1, "1 7\t4")], "count_lines"), "monday")
    corpus.apply(
        make_df(spark, [(1, "a/7", False, "new", make_timestamp(9))], "file_changes")
    )
    assert files_per_scan == [1, 1]
    assert to_multiset(matrix.read().filter("freq > 1")) == to_multiset([(1, 7, 5)])
    assert to_multiset(corpus.read().filter("text != 'x'")) == to_multiset(
        [("a/7", 1, "new", 1)]
    )
    assert matrix.read().count() == corpus.read().count() == 800


def test_concurrent_write_is_rejected(spark, tmp_path):
    slow_writer, fast_writer = (
        AppendTable(spark, str(tmp_path), KEY_COUNT_SCHEMA) for _ in range(2)
    )
    slow_writer._tidy = (
        lambda df: fast_writer.append(make_df(spark, [(1, 1)], KEY_COUNT_SCHEMA)) or df
    )
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(make_df(spark, [(2, 2)], KEY_COUNT_SCHEMA))
    assert to_multiset(slow_writer.read()) == to_multiset([(1, 1)])


def test_batch_is_merged_exactly_once_despite_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    matrix = StoredMatrix(spark, str(tmp_path))
    matrix.initialize(make_df(spark, [(1, 1, 1), (1, 1, 2), (2, None, 1), (3, 3, 3)]))
    initial_rows = to_multiset([(1, 1, 3), (2, None, 1), (3, 3, 3)])
    # The last line is intentionally malformed.
    batch = make_df(
        spark,
        enumerate(["1 1\t1", "2 null\t5", "4 4\t4", "4 4\t4", "4"]),
        "count_lines",
    )

    with pytest.raises(BadLinesError):
        matrix.merge(batch, "monday", strict=True)
    fail_before_commit(monkeypatch, lambda: matrix.merge(batch, "monday"))
    assert to_multiset(matrix.read()) == initial_rows
    for _ in range(2):
        StoredMatrix(spark, str(tmp_path)).merge(batch, "monday")
        assert to_multiset(matrix.read()) == to_multiset(
            [(1, 1, 4), (2, None, 6), (3, 3, 3), (4, 4, 8)]
        )
    assert to_multiset(matrix.rejected.read()) == to_multiset(
        [("monday", "4", "too_few_fields")]
    )


def test_stale_and_duplicate_file_changes_are_ignored(spark, tmp_path):
    corpus = StoredCorpus(spark, str(tmp_path))
    lines = [
        ("a/1", 1, "x"),
        ("a/1", 2, "x"),
        ("a/2", 1, "y"),
        ("a/3", 5, None),
        ("a/3", 5, None),
    ]
    corpus.initialize(make_df(spark, lines, "article_lines"))
    newer = [
        (1, "a/1", False, "new\n", make_timestamp(9)),
        (2, "a/2", True, None, make_timestamp(9)),
    ]
    older = [
        (3, "a/1", True, None, make_timestamp(1)),
        (4, "a/2", False, "back again", make_timestamp(1)),
    ]
    for changes in (newer, older, newer):
        corpus.apply(make_df(spark, changes, "file_changes"))
        assert to_multiset(corpus.read()) == to_multiset(
            [("a/1", 1, "new", 1), ("a/3", 5, None, None)]
        )
    assert corpus.table.log.latest().version == 1


def test_matrix_matches_full_recompute_after_stale_changes(spark, tmp_path):
    lexicon = make_lexicon(spark, terms=["x", "new", "old"], documents=["a.1", "a.2"])
    corpus = StoredCorpus(spark, f"{tmp_path}/c")
    matrix = StoredMatrix(spark, f"{tmp_path}/m")
    corpus.initialize(
        make_df(spark, [(f"a/{n}", 1, "x") for n in range(1, 5)], "article_lines")
    )
    matrix.count(corpus.read(), lexicon)
    newer = [(n, f"a/{n}", n == 2, "new", make_timestamp(9)) for n in (1, 2, 3)]
    older = [(n + 3, f"a/{n}", n == 1, "old", make_timestamp(1)) for n in (1, 2, 3)]
    for rows in (newer, older, newer):
        corpus.apply(changes := make_df(spark, rows, "file_changes"))
        matrix.refresh(corpus.read(), changes, lexicon)
        assert to_multiset(matrix.read()) == to_multiset(
            [(2, 1, 1), (2, None, 1), (1, None, 1)]
        )
    assert to_multiset(matrix.read()) == to_multiset(
        term_document_matrix(corpus.read(), lexicon)
    )


def test_refresh_is_atomic_and_skips_unchanged_documents(spark, tmp_path, monkeypatch):
    lexicon = make_lexicon(spark, terms=["x", "y", "z"], documents=["a.1", "a.2"])
    rows = [
        ("a/1.txt", 1, "x y"),
        ("b/a/1.b", 1, "x"),
        ("a/2.txt", 1, "z"),
        ("a/8", 1, "y"),
    ]
    lines = make_df(spark, rows + [("a/9", 1, "y y")], "article_lines")
    changes = [
        (1, "a/1.txt", False, "z\nz x", make_timestamp(1)),
        (2, "a/9", True, None, make_timestamp(1)),
    ]
    changes = make_df(spark, changes, "file_changes")
    matrix = StoredMatrix(spark, str(tmp_path))
    matrix.count(lines, lexicon)
    initial_rows = to_multiset(matrix.read())

    # Alter the text of a document outside the change set to detect whether it is recounted.
    lines = lines.withColumn("text", F.expr("if(path = 'a/2.txt', 'x x x', text)"))
    fail_before_commit(monkeypatch, lambda: matrix.refresh(lines, changes, lexicon))
    assert to_multiset(matrix.read()) == initial_rows
    for _ in range(2):
        matrix.refresh(lines, changes, lexicon)
        assert to_multiset(matrix.read()) == to_multiset(
            [(1, 1, 2), (3, 1, 2), (3, 2, 1), (2, None, 1)]
        )
    assert [folder.n_rows for folder in matrix.table.log.latest().folders] == [4, 3]


def test_extending_dictionary_is_idempotent(spark, tmp_path):
    dictionary = StoredDocDictionary(spark, str(tmp_path))
    initial_rows = [(1, "a.1"), (7, None)]
    lines = make_df(
        spark, [(path, 1) for path in ("a/1", "b/1", "a/2", "_a/3")], "article_lines"
    )
    for _ in range(2):
        dictionary.initialize(make_df(spark, initial_rows, "doc_dictionary"))
        dictionary.extend(lines)
        assert to_multiset(dictionary.read()) == to_multiset(
            [*initial_rows, (8, "a.2"), (9, "b.1")]
        )
