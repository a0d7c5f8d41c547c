"""Test the count, prune, top and tfidf CLI pipeline against hand-computed results."""

import math
import subprocess
import sys
from pathlib import Path

import pytest

import termloom
from termloom.cli.main import main
from termloom.jobs import full_run
from termloom.operators import pruning, ranking, statistics, weighting
from termloom.sources.corpus import read_corpus
from tests.support import (
    to_multiset,
    make_df,
    make_lexicon,
    read_saved_lines,
    write_files,
)

STOP_WORDS = ["the", "a", "will", "NULL"]
TERMS = [
    "sale",
    "profit",
    "time",
    "will",
    "£5m",
    "game",
    "film",
    "compani",
    "win",
    "market",
]
DOCUMENTS = ["business.001", "business.002", "sport.001", "tech.001", "tech.002"]
FILES = {
    "business/001.txt": "The Profit profit, profit time\nsales £5m will market\n",
    "business/002.txt": "profit\tmarket market time company\n",
    "sport/001.v2.txt": "game game game GAME ga/x/igme time win a\n",
    "tech/001.txt": "film film\n",
    "_ignored/stopwords.txt": "\n".join(STOP_WORDS),
    "_ignored/news.terms": "\n".join(TERMS),
    "_ignored/news.docs": "\n".join(DOCUMENTS),
}

RETAINED_CELLS = [
    (2, 1, 2),
    (2, 2, 1),
    (3, 1, 1),
    (3, 2, 1),
    (3, 3, 1),
    (6, 3, 5),
    (10, 1, 1),
    (10, 2, 2),
]
RARE_TERM_CELLS = [(5, 1, 1), (7, 4, 2), (9, 3, 1)]
WEIGHTS = "0.27031007 0.13515504 0.0 0.0 0.0 2.7465308 0.13515504 0.27031007".split()
EXPECTED = {
    "counts": sorted(
        f"{term} {doc}\t{freq}" for term, doc, freq in RETAINED_CELLS + RARE_TERM_CELLS
    ),
    "pruned": sorted(f"{term}\t{doc} {freq}" for term, doc, freq in RETAINED_CELLS),
    "top_terms": ["6\t5", "2\t3", "3\t3", "10\t3"],
    "tfidf": sorted(
        f"{term}\t{doc}\t{weight}"
        for (term, doc, _), weight in zip(RETAINED_CELLS, WEIGHTS)
    ),
}


@pytest.fixture
def tree(spark, tmp_path):
    return write_files(tmp_path / "news", FILES)


def run(*args):
    return main(list(map(str, args)))


def assert_all_stages(output_dir):
    for stage, expected in EXPECTED.items():
        lines = read_saved_lines(output_dir / stage)
        assert (lines if stage == "top_terms" else sorted(lines)) == expected, stage


def test_each_stage_reads_upstream_output(tree, tmp_path):
    assert run("count", tree, tmp_path / "counts") == 0
    assert run("prune", tmp_path / "counts", tmp_path / "pruned") == 0
    assert run("top", tmp_path / "pruned", tmp_path / "top_terms") == 0
    assert run("tfidf", tmp_path / "pruned", tmp_path / "tfidf", "--strict") == 0
    assert_all_stages(tmp_path)
    for stage in ("pruned", "top_terms"):
        assert sorted(read_saved_lines(tmp_path / stage / "_totals")) == sorted(
            EXPECTED["top_terms"]
        )
    assert {"6 3\t2.5", "2 1\t0.6666667"} < set(
        read_saved_lines(tmp_path / "tfidf/_tf")
    )
    idf = dict(line.split("\t") for line in read_saved_lines(tmp_path / "tfidf/_idf"))
    assert float(idf["6 3"]) == pytest.approx(math.log(3), rel=1e-15)


def test_join_weights_reconstructs_tfidf_from_saved_factors(spark, tmp_path):
    pruned_dir = write_files(
        tmp_path / "pruned", {"part-0": "\n".join(EXPECTED["pruned"])}
    )
    options = ["--weights", tmp_path / "tfidf", "--strict"]
    assert run("tfidf", pruned_dir, tmp_path / "tfidf") == 0
    assert run("join-weights", pruned_dir, tmp_path / "joined", *options) == 0
    joined_df = spark.read.parquet(f"{tmp_path}/joined")
    lines_df = joined_df.selectExpr("concat_ws('\t', term_id, doc_id, tfidf)")
    assert sorted(row[0] for row in lines_df.collect()) == EXPECTED["tfidf"]

    write_files(pruned_dir, {"part-1": "77\t1 1"})
    assert run("join-weights", pruned_dir, tmp_path / "lacking", *options) == 1
    assert run("join-weights", pruned_dir, tmp_path / "lacking", *options[:2]) == 0
    unweighted_df = spark.read.parquet(f"{tmp_path}/lacking/_unweighted")
    assert [row.term_id for row in unweighted_df.collect()] == [77]


def test_text_ids_with_output_sorted_by_key(spark, tmp_path):
    lines = "null b.2\t3\nfig b.10\t3\nfig null\t1\nrare b.2\t1\n"
    counts_dir = write_files(tmp_path / "counts", {"part-0": lines})
    options = ["--text-ids", "--sort"]
    assert run("prune", counts_dir, tmp_path / "pruned", *options) == 0
    assert run("tfidf", tmp_path / "pruned", tmp_path / "tfidf", *options) == 0
    assert read_saved_lines(tmp_path / "pruned") == [
        "fig\tb.10 3",
        "fig\tnull 1",
        "null\tb.2 3",
    ]
    weights = [
        float(line.split("\t")[2]) for line in read_saved_lines(tmp_path / "tfidf")
    ]
    assert weights == pytest.approx([3 * math.log(1.5), math.log(1.5), 3 * math.log(3)])


def test_parquet_and_text_inputs_produce_same_results(tree, tmp_path):
    assert run("load-corpus", tree, tmp_path / "lines") == 0
    assert run("load-lists", tree, tmp_path / "lists") == 0
    lexicon_args = [
        f"--{name.replace('_', '-')}={tmp_path}/lists/{name}.parquet"
        for name in ("stop_words", "term_dictionary", "doc_dictionary")
    ]
    assert (
        run("corpus-tfidf", tmp_path / "lines", tmp_path / "tfidf", *lexicon_args) == 0
    )
    assert (
        run(
            "corpus-top",
            tmp_path / "lines",
            tmp_path / "top",
            *lexicon_args[:2],
            "--k=3",
        )
        == 0
    )
    assert sorted(read_saved_lines(tmp_path / "tfidf")) == EXPECTED["tfidf"]
    assert read_saved_lines(tmp_path / "top") == EXPECTED["top_terms"][:3]


def test_unmatched_documents_are_grouped_under_null_doc_id(tree, tmp_path):
    write_files(tree, {"misc/001.txt": "win\n", "misc/002.txt": "win\n"})
    assert run("run", tree, tmp_path / "out") == 0
    assert "9 null\t2" in read_saved_lines(tmp_path / "out/counts")
    assert {"9\tnull\t1.3862944", "6\t3\t2.3104906"} < set(
        read_saved_lines(tmp_path / "out/tfidf")
    )


@pytest.mark.parametrize(
    "command", "count prune top tfidf corpus-tfidf corpus-top".split()
)
def test_existing_output_is_not_overwritten(tree, tmp_path, command):
    existing_dir = write_files(tmp_path / "taken", {"notes": "mine\n"})
    assert run(command, tree, existing_dir) == 1
    assert [path.name for path in Path(existing_dir).iterdir()] == ["notes"]
    assert read_saved_lines(existing_dir) == ["mine"]


def test_malformed_lines_are_quarantined_unless_strict(spark, tmp_path, caplog):
    # The second line is intentionally malformed.
    counts_dir = write_files(tmp_path / "counts", {"part-0": "1 2\t3\n1 2\tx\n"})
    assert run("prune", counts_dir, tmp_path / "out", "--strict") == 1
    assert not (tmp_path / "out").exists()
    assert run("prune", counts_dir, tmp_path / "out") == 0
    assert "set 1 bad lines aside" in caplog.text
    assert read_saved_lines(tmp_path / "out") == ["1\t2 3"]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/_rejected").select(
        "line", "reason"
    )
    assert to_multiset(rejected_df) == to_multiset([("1 2\tx", "bad_number")])


def test_cli_exits_nonzero_on_missing_input(tmp_path):
    command = [
        sys.executable,
        "-m",
        "termloom",
        "top",
        tmp_path / "missing",
        tmp_path / "out",
    ]
    source_root = Path(termloom.__file__).parents[1]
    result = subprocess.run(
        command, cwd=source_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1
    assert "top failed" in result.stderr


def test_restart_skips_completed_stages_and_reruns_incomplete_stage(
    spark, tree, tmp_path
):
    inputs = read_corpus(spark, tree), make_lexicon(spark, STOP_WORDS, TERMS, DOCUMENTS)
    output_dir = tmp_path / "out"
    assert full_run.run_stages(*inputs, str(output_dir), stop_after="counts") == [
        "counts"
    ]
    count_files = sorted((output_dir / "counts").iterdir())
    write_files(output_dir / "pruned", {"part-0": "99\t1 1000\n"})

    assert full_run.run_stages(*inputs, str(output_dir)) == [
        "pruned",
        "top_terms",
        "tfidf",
    ]
    assert full_run.run_stages(*inputs, str(output_dir)) == []
    assert sorted((output_dir / "counts").iterdir()) == count_files
    assert read_saved_lines(*output_dir.glob("_unfinished-pruned-*")) == ["99\t1 1000"]
    assert_all_stages(output_dir)


def test_stage_failure_aborts_pipeline(tree, tmp_path):
    # Simulate a completed first stage whose only line is malformed.
    write_files(tmp_path / "out/counts", {"part-0": "not a cell\n", "_SUCCESS": ""})
    assert run("run", tree, tmp_path / "out") == 1
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["counts"]


def test_prune_threshold_is_inclusive_and_applies_to_corpus_total(spark):
    cells = [(1, 1, 2), (2, 1, 3), (3, 1, 1), (3, 2, 1), (3, None, 1)]
    pruned_df = pruning.prune_rare_terms(make_df(spark, cells))
    assert (
        to_multiset(pruned_df)
        == to_multiset(pruning.prune_rare_terms(pruned_df))
        == to_multiset(cells[1:])
    )


def test_top_terms_breaks_ties_by_term_id_and_avoids_int32_overflow(spark):
    cells = [(term, doc, 2**31 - 1) for term in range(12, 0, -1) for doc in (1, 2)]
    top_rows = ranking.top_terms(make_df(spark, cells)).collect()
    assert list(map(tuple, top_rows)) == [
        (term, term, 2**32 - 2) for term in range(1, 11)
    ]


def test_duplicate_cells_count_separately_in_tf_and_idf(spark):
    factors = weighting.tfidf_factors(make_df(spark, [(1, 1, 2), (1, 1, 4)])).collect()
    assert sorted(row.tf for row in factors) == [1.0, 2.0]
    assert [row.idf for row in factors] == pytest.approx([math.log(0.5)] * 2)


def test_keys_sort_lexicographically_or_numerically(spark):
    matrix_df = make_df(spark, [(2, 1, 1), (10, None, 1)])
    for as_text, first_term_id in ((True, 10), (False, 2)):
        assert (
            ranking.sort_by_key(matrix_df, ["term_id", "doc_id"], as_text)
            .first()
            .term_id
            == first_term_id
        )


def test_empty_matrix_returns_empty_results(spark):
    empty_df = make_df(spark, [])
    for operator in (
        pruning.prune_rare_terms,
        ranking.top_terms,
        weighting.pruned_tfidf,
    ):
        assert operator(empty_df).collect() == []
    assert to_multiset(statistics.corpus_size(empty_df)) == to_multiset(
        [(0, 0, 0, 0, 0, None)]
    )
    assert to_multiset(pruning.threshold_sweep(empty_df, [1])) == to_multiset(
        [(1, 0, 0, 0, 0)]
    )
