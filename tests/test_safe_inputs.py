"""Check that jobs never silently drop data, accept partial writes or read the wrong path."""

import gzip

import pytest

from termloom.cli.main import main
from termloom.jobs import exporting, output
from termloom.sources import corpus
from termloom.sources.corpus import read_corpus
from tests.support import (
    to_multiset,
    make_df,
    make_lexicon,
    read_saved_lines,
    settings,
    write_files,
)

BOM = "\ufeff"
EDGE_CASE_FILE_NAMES = [
    "2.bz2",
    "2._COPYING_",
    "2.gz",
    "2.GZ",
    "2.deflate",
    "2.zst",
    "12:30.txt",
    "3 %41+",
]


def test_every_visible_file_is_read_unchanged(spark, tmp_path, monkeypatch):
    paths = [*(f"a/{name}" for name in EDGE_CASE_FILE_NAMES), "b._COPYING_/1"]
    hidden = ["_a/1._COPYING_", "a/_1._COPYING_", "_k=v/1:2"]
    files = dict.fromkeys(paths + hidden, f"{BOM}é\r\n{BOM}x\r\rlast")
    files |= {"a/plain": "y\n", "a/0": ""}
    lines = list(enumerate([f"{BOM}é", f"{BOM}x", "", "last"], 1))
    expected = [
        ("a/plain", 1, "y"),
        *((path, *line) for path in paths for line in lines),
    ]
    root = write_files(tmp_path / "[1] %20", files)
    assert to_multiset(read_corpus(spark, root)) == to_multiset(expected)
    monkeypatch.setattr(corpus, "_LARGEST_PIECE", 3)
    chunked_rows = sorted(read_corpus(spark, root).collect())
    assert [row[::2] for row in chunked_rows] == [row[::2] for row in sorted(expected)]


def test_decompress_flag_reads_gzip_and_plain_files(spark, tmp_path):
    root = write_files(tmp_path / "news", {"a/2.txt": "plain\n"})
    (tmp_path / "news/a/1.gz").write_bytes(gzip.compress(b"packed\n"))
    assert main(["load-corpus", root, f"{tmp_path}/out", "--decompress"]) == 0
    expected = [("a/1.gz", 1, "packed"), ("a/2.txt", 1, "plain")]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(expected)


def test_brackets_in_input_path_are_not_treated_as_glob(spark, tmp_path):
    write_files(tmp_path, {"counts[1]/part": "1 1\t5\n", "counts1/part": "2 2\t9\n"})
    assert main(["prune", f"{tmp_path}/counts[1]", f"{tmp_path}/out"]) == 0
    assert read_saved_lines(tmp_path / "out") == ["1\t1 5"]


def test_partial_output_is_rejected_and_backed_up_on_redo(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    write_files(tmp_path, {"counts": "1 1\t5\n"})
    prune_args = ["prune", f"{tmp_path}/counts", f"{tmp_path}/pruned"]
    tfidf_args = ["tfidf", f"{tmp_path}/pruned", f"{tmp_path}/weights", "--strict"]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(output.Output, "write_matrix", raise_interrupt)
        main(prune_args)
    redo_args = [*prune_args, "--redo-unfinished"]
    assert list(
        map(
            main, [tfidf_args, prune_args, redo_args, tfidf_args, prune_args, redo_args]
        )
    ) == [1, 1, 0, 0, 1, 1]
    assert read_saved_lines(*tmp_path.glob("_unfinished-pruned-*/_totals")) == ["1\t5"]
    assert read_saved_lines(tmp_path / "weights") == ["1\t1\t0.0"]


def test_top_accepts_text_ids_and_records_all_rejected_lines(spark, tmp_path):
    # The last two lines are intentionally malformed.
    write_files(tmp_path, {"counts": "10 a.1\t2\n9 b.2\t1\n9 null\t1\n7 a.1\n7 a.1\n"})
    assert main(["top", f"{tmp_path}/counts", f"{tmp_path}/out", "--text-ids"]) == 0
    assert read_saved_lines(tmp_path / "out") == ["9\t2", "10\t2"]
    rejected = spark.read.parquet(f"{tmp_path}/out/_rejected").select("line", "reason")
    assert to_multiset(rejected) == to_multiset([("7 a.1", "too_few_fields")] * 2)


def test_sort_flag_writes_pipeline_outputs_in_key_order(spark, tmp_path):
    words = [f"w{number}" for number in range(1, 13)]
    sidecars = {"stopwords": "", "a.terms": "\n".join(words), "a.docs": "a.1\na.2"}
    files = {f"_ignored/{name}": content for name, content in sidecars.items()}
    files |= dict.fromkeys(["a/1", "a/2"], " ".join(words * 2))
    root = write_files(tmp_path / "news", files)
    assert main(["run", root, f"{tmp_path}/out", "--sort"]) == 0
    for name in ("counts", "pruned", "tfidf"):
        keys = [line.split()[:2] for line in read_saved_lines(tmp_path / "out" / name)]
        assert len(keys) == 24 and keys == sorted(keys)


def test_dictionary_export_writes_single_file_from_multiple_partitions(spark, tmp_path):
    lines = make_df(
        spark, [("a/1", n, f"w{n} " * 3) for n in range(500)], "article_lines"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        terms = exporting.export_term_dictionary(
            lines, make_lexicon(spark), f"{tmp_path}/out"
        )
    assert [path.name for path in tmp_path.glob("out/[!_.]*")] == ["dictionary.terms"]
    assert to_multiset(enumerate(read_saved_lines(tmp_path / "out"), 1)) == to_multiset(
        terms.select("term_id", "term")
    )
