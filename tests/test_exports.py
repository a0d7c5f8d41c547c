from termloom.cli.main import main
from termloom.jobs import exporting
from termloom.operators import search
from tests.support import to_multiset, make_df, read_saved_lines, settings, write_files

CELLS = [
    (term, doc, term % 7 + 1) for term in range(1, 40) for doc in (None, 2, 10, 2**40)
] * 2
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_sorted_export_preserves_global_order_across_part_files(spark, tmp_path):
    with settings(spark, NO_COALESCE_CONFIG):
        numbered_rows = sorted(
            exporting.export_sorted(make_df(spark, CELLS), f"{tmp_path}/out").collect()
        )
    expected = sorted((f"{term} {doc or 'null'}", freq) for term, doc, freq in CELLS)
    assert list(map(tuple, numbered_rows)) == [
        (pos, *row) for pos, row in enumerate(expected, 1)
    ]
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_saved_lines(tmp_path / "out") == [
        f"{key}\t{freq}" for key, freq in expected
    ]


def test_ranked_totals_are_saved_in_rank_order(spark, tmp_path):
    with settings(spark, NO_COALESCE_CONFIG):
        ranked_rows = exporting.export_ranked_totals(
            make_df(spark, CELLS), f"{tmp_path}/out"
        ).collect()
    assert read_saved_lines(tmp_path / "out") == [
        f"{r.term_id}\t{r.total_freq}" for r in sorted(ranked_rows)
    ]
    assert max(ranked_rows).cumulative_share == 1


def test_build_dictionary_writes_terms_in_id_order(spark, tmp_path):
    terms = [f"w{i}" for i in range(50)] + ["£1"]
    text = " ".join(terms + ["the", "no,"]) + "\n"
    root = write_files(
        tmp_path / "news", {"a/1": text * 3 + "rare", "_ignored/stopwords": "the"}
    )
    with settings(spark, NO_COALESCE_CONFIG):
        assert main(["build-dictionary", root, f"{tmp_path}/out"]) == 0
    assert read_saved_lines(tmp_path / "out") == sorted(terms, key=str.encode)


def test_matrix_market_export_writes_single_header_and_index_mappings(spark, tmp_path):
    counts_dir = write_files(
        tmp_path / "in", {"part-0": "70 500\t1\n70 500\t2\n8 9\t4\n3 null\t1\n"}
    )
    assert main(["export-matrix-market", counts_dir, f"{tmp_path}/out"]) == 0
    header, size, *entries = read_saved_lines(tmp_path / "out/matrix")
    assert (header, size) == (
        "%%MatrixMarket matrix coordinate integer general",
        "2 2 2",
    )
    assert sorted(entries) == ["1 1 4", "2 2 3"]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/rows")) == to_multiset(
        [(8, 1), (70, 2)]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/columns")) == to_multiset(
        [(9, 1), (500, 2)]
    )


def test_inverted_index_fills_blocks_when_term_spans_partitions(spark):
    cells = [(5, doc, doc % 3 + 1) for doc in range(300)] + [(4, 7, 1), (6, 7, 1)]
    with settings(spark, NO_COALESCE_CONFIG):
        blocks = sorted(
            search.inverted_index(make_df(spark, cells)).filter("term_id = 5").collect()
        )
    assert [(b.block_no, len(b.doc_ids), b.doc_freq) for b in blocks] == [
        (1, 128, 300),
        (2, 128, 300),
        (3, 44, 300),
    ]
    postings = [
        (5, *posting) for block in blocks for posting in zip(block.doc_ids, block.freqs)
    ]
    assert postings == cells[:300]


def test_totals_from_multiple_runs_are_merged_and_validated(spark, tmp_path):
    # The header in the second run is an intentionally malformed line.
    runs_dir = write_files(
        tmp_path / "runs", {"a/part-0": "1\t2\n", "b/part-0": "term\ttotal\n1\t5\n"}
    )
    assert main(["merge-totals", f"{runs_dir}/*", f"{tmp_path}/sum"]) == 0
    assert read_saved_lines(tmp_path / "sum") == ["1\t7"]
    assert (
        main(["validate", f"{runs_dir}/a", f"{tmp_path}/none", "--layout=totals"]) == 0
    )
    assert (
        main(["validate", f"{runs_dir}/b", f"{tmp_path}/bad", "--layout=totals"]) == 1
    )
    assert spark.read.parquet(f"{tmp_path}/bad").first().line == "term\ttotal"
