import numpy as np
import pytest

from termloom.errors import BadLinesError, TermloomError
from termloom.operators.lexicon import build_entry_ids
from termloom.sources import word_lists
from termloom.sources.corpus import read_corpus
from termloom.sources.layouts import COUNTS, PRUNED, TFIDF, TOTALS, WEIGHTS, parse_lines
from termloom.sources.saved_text import read_back, read_saved, screen, write_text
from tests.support import (
    to_multiset,
    make_df,
    get_physical_plan,
    read_saved_lines,
    settings,
    write_files,
)


def test_corpus_is_read_recursively_and_preserves_file_names(spark, tmp_path):
    visible = {
        "a/b/c/1.txt": "x\n\nx\n",
        "a b/2 +%20é": "y",
        "k=v/3[1].TXT": "\tz \r\n",
    }
    hidden = dict.fromkeys(
        ["_a/1", "a/_1", ".a/1", "a/.1", "a/_k=v/1", "a/_metadata"], "no\n"
    )
    root = write_files(
        tmp_path / "_old [1] +%41" / "news", visible | hidden | {"top.txt": "t\n"}
    )
    expected = [("a/b/c/1.txt", *line) for line in enumerate(["x", "", "x"], 1)]
    expected += [
        ("a b/2 +%20é", 1, "y"),
        ("k=v/3[1].TXT", 1, "\tz "),
        ("news/top.txt", 1, "t"),
    ]
    assert to_multiset(read_corpus(spark, root)) == to_multiset(expected)
    assert to_multiset(read_corpus(spark, f"file://{root}/")) == to_multiset(expected)


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = [""] * 5000 + [f"line {number}" for number in range(2000)]
    root = write_files(tmp_path, {"arena/live.txt": "\n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        corpus = read_corpus(spark, root)
        text_by_line_no = dict(sorted(corpus.select("line_no", "text").collect()))
    assert list(text_by_line_no.values()) == lines
    assert "Exchange" not in get_physical_plan(corpus.select("path", "text"))


@pytest.mark.parametrize(
    "content", ["a\n\nb \na", "a\n\nb \na\n", "a\r\n\r\nb \r\na\r\n"]
)
def test_dictionary_id_is_line_number_of_last_occurrence(spark, tmp_path, content):
    write_files(tmp_path, {"list": content})
    terms = word_lists.read_term_dictionary(spark, f"{tmp_path}/list")
    assert dict(build_entry_ids(terms, "term", "term_id").collect()) == {
        "": 2,
        "b ": 3,
        "a": 4,
    }


def test_line_numbers_are_contiguous_across_splits_and_part_files(spark, tmp_path):
    entries = [f"entry {number}" for number in range(3000)]
    parts = {"part-0": entries[:200], "part-1": [], "part-2": entries[200:]}
    write_files(
        tmp_path,
        {name: "".join(f"{e}\n" for e in part) for name, part in parts.items()},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        doc_dictionary = word_lists.read_doc_dictionary(spark, str(tmp_path))
        assert to_multiset(doc_dictionary) == to_multiset(enumerate(entries, 1))


def test_stop_words_are_read_verbatim_and_deduplicated(spark, tmp_path):
    write_files(tmp_path, {"stops": 'the\nNULL\nthe\n"a,b" '})
    stop_words = word_lists.read_stop_words(spark, f"{tmp_path}/stops")
    assert sorted(row.term for row in stop_words.collect()) == ['"a,b" ', "NULL", "the"]


def test_ambiguous_sidecar_files_raise_error(spark, tmp_path):
    root = write_files(tmp_path, {"_ignored/a.terms": "", "_ignored/b.terms": ""})
    with pytest.raises(TermloomError, match="found 2"):
        word_lists.find_sidecar_file(spark, root, "term_dictionary")


# Synthetic malformed lines mapped to their expected rejection reasons.
BAD_LINES = {
    None: "blank",
    " \t\f": "blank",
    " 1": "indented",
    "1\t2": "too_few_fields",
    "1\t2\xa03": "too_few_fields",
    "x 2 3": "bad_separator",
    "1\t\t2 3": "bad_separator",
    "1\t2 1.5": "bad_number",
    "1\t2 null": "bad_number",
    "1\t9223372036854775808 3": "bad_number",
}


def test_malformed_lines_get_first_matching_reason_and_null_fields(spark):
    parsed = parse_lines(
        make_df(spark, [(line,) for line in BAD_LINES], "line string"), PRUNED
    )
    assert to_multiset(parsed) == to_multiset(
        (line, None, None, None, reason) for line, reason in BAD_LINES.items()
    )


def test_validation_counts_malformed_lines_or_raises_in_strict_mode(spark):
    lines = make_df(
        spark, [(line,) for line in ["+1\tnull 003 more", *BAD_LINES]], "line string"
    )
    result = screen(lines, PRUNED)
    assert to_multiset(result.rows) == to_multiset([(1, None, 3)])
    assert to_multiset(result.rejected) == to_multiset(BAD_LINES.items())
    assert result.n_rejected == len(BAD_LINES)
    with pytest.raises(BadLinesError, match="10 bad lines"):
        screen(lines, PRUNED, strict=True)


def test_read_saved_fails_on_malformed_line_even_with_all_columns_pruned(
    spark, tmp_path
):
    write_files(tmp_path, {"part-0": "1 2\t3\n1 2\n"})
    with pytest.raises(Exception, match="too_few_fields"):
        read_saved(spark, str(tmp_path), COUNTS).count()


@pytest.mark.parametrize(
    ("layout", "row", "line"),
    [
        (COUNTS, (9, None, 2**40), "9 null\t1099511627776"),
        (PRUNED, (9, -4, 2), "9\t-4 2"),
        (TOTALS, (9, 2), "9\t2"),
        (WEIGHTS, (9, 4, 0.5), "9 4\t0.5"),
        (TFIDF, (9, None, 2.0**-14), "9\tnull\t6.1035156E-5"),
    ],
)
def test_layout_matches_documented_format_and_round_trips(
    spark, tmp_path, layout, row, line
):
    schema = ", ".join(f"{field.name} {field.data_type}" for field in layout.fields)
    write_text(make_df(spark, [row], schema), f"{tmp_path}/out", layout)
    assert read_saved_lines(tmp_path / "out") == [line]
    for read in (read_saved, read_back):
        assert to_multiset(read(spark, f"{tmp_path}/out", layout)) == to_multiset([row])


def test_finite_weights_round_trip_exactly(spark, tmp_path):
    weights = (
        np.random.default_rng(0)
        .integers(0, 2**32, 5000, dtype=np.uint32)
        .view(np.float32)
    )
    rows = [
        (n, n, float(weight)) for n, weight in enumerate(weights[np.isfinite(weights)])
    ]
    matrix = make_df(spark, rows, "term_id long, doc_id long, tfidf float")
    write_text(matrix, f"{tmp_path}/out", TFIDF)
    for read in (read_saved, read_back):
        assert to_multiset(read(spark, f"{tmp_path}/out", TFIDF)) == to_multiset(rows)
