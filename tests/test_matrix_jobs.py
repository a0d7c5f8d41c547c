"""Tests for the string document ID pipeline and vocabulary migration. All input data is synthetic."""

from math import log

import pytest

from termloom.cli.main import main
from termloom.jobs.migrating import migrate_vocabulary
from termloom.jobs.named_run import run_named_matrix
from termloom.sources.word_lists import read_term_dictionary
from tests.support import (
    to_multiset,
    make_df,
    make_lexicon,
    read_saved_lines,
    settings,
    write_files,
)

STRING_DOC_ID_LINES = (
    "2 null\t10\n2 null 9 more\n+10 d7\t1\n10 07\x0b1\n010 7\t1\n3 rare\t2\n"
)
STRING_DOC_ID_LINES += " 2 a\t5\nx a 5\n2 a\n"


def test_run_named_output_is_sorted_across_part_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"counts": STRING_DOC_ID_LINES})
    output_dir = tmp_path / "out"
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert main(["run-named", input_dir, str(output_dir)]) == 0
    assert len(list((output_dir / "pruned").glob("part-*"))) > 1
    pruned_lines = ["10\t07 1", "10\t7 1", "10\td7 1", "2\tnull 9", "2\tnull 10"]
    assert read_saved_lines(output_dir / "pruned") == pruned_lines
    assert read_saved_lines(output_dir / "top_terms") == ["2\t19", "10\t3"]
    keys, weights = zip(
        *(line.rsplit("\t", 1) for line in read_saved_lines(output_dir / "tfidf"))
    )
    assert list(keys) == [line.split(" ")[0] for line in pruned_lines]
    expected = [*[log(4 / 3)] * 3, 9 / 2 * log(4 / 2), 10 / 2 * log(4 / 2)]
    assert list(map(float, weights)) == pytest.approx(expected)
    rejected_df = spark.read.parquet(str(output_dir / "_rejected")).select("line")
    assert to_multiset(rejected_df) == to_multiset([(" 2 a\t5",), ("x a 5",), ("2 a",)])


def test_run_named_fails_on_strict_validation_error_or_existing_output(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"counts": STRING_DOC_ID_LINES})
    assert main(["run-named", input_dir, f"{tmp_path}/strict", "--strict"]) == 1
    assert not (tmp_path / "strict").exists()
    assert (
        main(
            [
                "run-named",
                input_dir,
                write_files(tmp_path / "taken", {"_UNFINISHED": ""}),
            ]
        )
        == 1
    )
    assert [path.name for path in (tmp_path / "taken").iterdir()] == ["_UNFINISHED"]


def test_migration_merges_duplicate_terms_and_preserves_counts(spark, tmp_path):
    lexicon = make_lexicon(
        spark, ["the"], ["pear", "Apple", "pear", None, "apple", "the", "fig"]
    )
    articles = [("a/1", 1, "Pear apple the new")] * 3 + [("a/2", 1, "fig")]
    lines_df = make_df(spark, articles, "article_lines")
    matched_cells = [(1, 8, 1), (3, 8, 2), (3, 8, 2), (5, None, 1), (5, None, 6)]
    unmatched_cells = [
        (2, 8, 1),
        (4, 8, 1),
        (6, 8, 1),
        (7, None, 1),
        (99, 8, 3),
        (99, 8, 3),
    ]
    output_dir = f"{tmp_path}/out"
    migrated_df = migrate_vocabulary(
        make_df(spark, matched_cells + unmatched_cells), lines_df, lexicon, output_dir
    )
    assert to_multiset(migrated_df) == to_multiset(
        [(3, 8, "pear", 5), (1, None, "apple", 7)]
    )
    assert to_multiset(spark.read.parquet(f"{output_dir}/_set_aside")) == to_multiset(
        unmatched_cells
    )
    dictionary_df = read_term_dictionary(
        spark, f"{output_dir}/_dictionary/dictionary.terms"
    )
    assert to_multiset(dictionary_df) == to_multiset(
        enumerate(["apple", "new", "pear"], 1)
    )


def test_empty_matrices_return_empty_results(spark, tmp_path):
    assert (
        run_named_matrix(make_df(spark, [], "count_lines"), f"{tmp_path}/run").collect()
        == []
    )
    empty_inputs = (
        make_df(spark, []),
        make_df(spark, [], "article_lines"),
        make_lexicon(spark),
    )
    assert migrate_vocabulary(*empty_inputs, f"{tmp_path}/migrated").collect() == []
