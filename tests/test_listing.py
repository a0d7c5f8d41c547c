"""Tests for listing and reading directory trees on executors."""

import gzip

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from termloom.sources import corpus, storage
from termloom.sources.corpus import read_lines_in_range, read_corpus
from termloom.sources.listing import can_list, list_files
from tests.support import to_multiset, get_physical_plan, write_files

WIDE_TREE_FILES = {f"{n % 7}/{n % 30} é/{n}.txt": "x\n" * n for n in range(150)} | {
    "a/b/c/d/e/f": "deep"
}
HIDDEN_FILES = dict.fromkeys(["_a/1", "1/.a/1", "1/1 é/_1"], "no")


@pytest.mark.parametrize("folders_per_task", [0, 10, 1000])
def test_each_file_is_listed_once_regardless_of_partitioning(
    spark, tmp_path, folders_per_task
):
    write_files(tmp_path, WIDE_TREE_FILES | HIDDEN_FILES)
    (tmp_path / "empty/folder").mkdir(parents=True)
    files_df = list_files(spark, tmp_path.as_uri(), folders_per_task)
    assert to_multiset(files_df) == to_multiset(
        (path, len(content)) for path, content in WIDE_TREE_FILES.items()
    )
    n_partitions = files_df.selectExpr("spark_partition_id()").distinct().count()
    assert (n_partitions == 1) == (folders_per_task == 1000)


def test_file_paths_are_not_collected_to_driver(spark, tmp_path, monkeypatch):
    root = write_files(tmp_path, WIDE_TREE_FILES)
    df_class = type(spark.range(0))
    collected_rows = []
    with monkeypatch.context() as patch:
        collect = df_class.collect
        patch.setattr(
            df_class,
            "collect",
            lambda df: collected_rows.extend(collect(df)) or collect(df),
        )
        patch.setattr(
            storage, "paths_in", lambda *_: pytest.fail("a folder was listed")
        )
        lines_df = read_corpus(spark, root)
    assert not any(isinstance(value, str) for row in collected_rows for value in row)
    assert lines_df.inputFiles() == [] and "FileScan" not in get_physical_plan(lines_df)
    assert lines_df.count() == sum(range(150)) + 1


@given(st.text("a\r\n", max_size=30), st.integers(1, 8), st.integers(1, 4))
def test_each_line_is_read_once_regardless_of_split_boundaries(
    text, split_size, lookahead
):
    content = text.encode()
    file = pa.BufferReader(content)
    size = len(content)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus, "_LOOKAHEAD_BYTES", lookahead)
        splits = [
            read_lines_in_range(file, start, start + split_size, size)
            for start in range(0, size, split_size)
        ]
    assert [
        line for split in splits for line in split.splitlines()
    ] == content.splitlines()


def test_read_corpus_supports_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    files = {"a/1 +%20é": "x\n\ny", "k=v/2": "long line\n" * 3, "top": "t\n"}
    write_files(tmp_path / "news", files | HIDDEN_FILES | {"_k=v/1": "no"})
    (tmp_path / "news/a/3.gz").write_bytes(gzip.compress(b"packed\n"))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.trees.link./in", tmp_path.as_uri()
    )
    monkeypatch.setattr(corpus, "_LARGEST_PIECE", 20)
    assert not can_list(spark, "viewfs://trees/in/news")
    expected = [("a/1 +%20é", *line) for line in enumerate(["x", "", "y"], 1)]
    expected += [("k=v/2", n, "long line") for n in (1, 2, 3)]
    expected += [("news/top", 1, "t"), ("a/3.gz", 1, "packed")]
    assert to_multiset(
        read_corpus(spark, "viewfs://trees/in/news", decompress=True)
    ) == to_multiset(expected)


def test_read_corpus_handles_empty_directory_and_fails_on_missing_paths(
    spark, tmp_path
):
    assert read_corpus(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        read_corpus(spark, f"{tmp_path}/missing")
    lines_df = read_corpus(spark, write_files(tmp_path, {"a/1": "x"}))
    (tmp_path / "a/1").unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        lines_df.collect()
