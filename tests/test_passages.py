"""Tests for document summarisation and phrase search on synthetic articles."""

from math import sqrt
from random import Random

import pytest

from termloom.operators.concordance import concordance
from termloom.operators.summaries import summarise_documents
from tests.support import (
    to_multiset,
    make_df,
    make_lexicon,
    get_physical_plan,
    capture_stage_metrics,
)


def find(spark, lines, searches, **kwargs):
    searches = make_df(spark, enumerate(searches), "saved_searches")
    return concordance(make_df(spark, lines, "article_lines"), searches, **kwargs)


def test_summaries_match_hand_computed_results(spark):
    # "all" occurs in every document that has terms, so its IDF is 0. Term counts in a.1: x=4, y=3.
    lines = [("a/1.txt", 1, "x all"), ("a/1.txt", 2, "X  y"), ("a/1.txt", 2, "X  y")]
    lines += [
        ("a/1.b", 7, "x x the"),
        ("a/1.b", 8, "y y"),
        ("a/1.b", 9, None),
        ("_x/a/1", 1, "y"),
    ]
    lines += [
        ("b/2", 1, "all"),
        ("b/2", 2, "z"),
        ("b/3", 1, "all"),
        ("b/4", 1, "unlisted"),
    ]
    lexicon = make_lexicon(spark, ["the"], ["x", "y", "z", "all", "the"])
    summaries_df = summarise_documents(make_df(spark, lines, "article_lines"), lexicon)
    assert sorted(map(tuple, summaries_df.collect())) == [
        ("a.1", 1, "a/1.txt", 2, "X  y", pytest.approx(7 / 5 / sqrt(2))),
        ("a.1", 2, "a/1.b", 7, "x x the", pytest.approx(0.8)),
        ("a.1", 3, "a/1.txt", 1, "x all", pytest.approx(0.8)),
        ("b.2", 1, "b/2", 2, "z", pytest.approx(1)),
    ]


def test_summaries_avoid_cell_shuffle_and_score_large_documents_consistently(
    spark, monkeypatch
):
    rng = Random(0)
    terms = [f"t{n}" for n in range(900)]
    lines = [
        (f"a/{n % 40 % 30}", n, " ".join(rng.choices(terms, k=40))) for n in range(400)
    ]
    lines_df = make_df(spark, lines + lines[::7], "article_lines")
    lexicon = make_lexicon(spark, terms=terms)
    baseline = []
    stages = capture_stage_metrics(
        spark, lambda: baseline.extend(summarise_documents(lines_df, lexicon).collect())
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 40 * len(lines)

    monkeypatch.setattr("termloom.operators.summaries._MAX_GATHERED_BYTES", 4500)
    expected = [
        (*row[:-1], pytest.approx(row.score, rel=1e-12)) for row in sorted(baseline)
    ]
    assert (
        sorted(map(tuple, summarise_documents(lines_df, lexicon).collect())) == expected
    )
    assert len(expected) == 90


def test_phrases_match_normalised_tokens_and_snippets_keep_original_tokens(spark):
    line = ("a/1", 4, "Go\tgo  GO, go/q/ig /-/ig end")
    searches = ["go go", "GO  Go", "go, go", "go /./ig end", "end go", " ", None]
    matches_df = find(
        spark, [line, line, ("a/1", 5, "go"), ("a/.2", 1, "go go")], searches, context=1
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (0, "a/1", 4, 1, "Go go GO,"),
        (1, "a/1", 4, 1, "Go go GO,"),
        (2, "a/1", 4, 3, "go GO, go/q/ig /-/ig"),
        (3, "a/1", 4, 4, "GO, go/q/ig /-/ig end"),
    ]


@pytest.mark.parametrize("longest", [5, 70])
def test_phrases_match_across_chunk_boundaries_in_long_lines(spark, longest):
    tokens = Random(1).choices("ab", k=3000)
    phrases = [["a"], ["b", "b"], tokens[30 : 30 + longest], tokens[-longest:]]
    expected = [
        (
            search_id,
            start + 1,
            " ".join(tokens[max(start - 5, 0) : start + len(phrase) + 5]),
        )
        for search_id, phrase in enumerate(phrases)
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]
    matches_df = find(spark, [("a/1", 1, " ".join(tokens))], map(" ".join, phrases))
    assert get_physical_plan(matches_df).count("Exchange hashpartitioning") <= 1
    assert to_multiset(matches_df.select("search_id", "pos", "snippet")) == to_multiset(
        expected
    )


def test_empty_inputs_return_no_passages(spark):
    assert (
        summarise_documents(
            make_df(spark, [], "article_lines"), make_lexicon(spark)
        ).collect()
        == []
    )
    assert (
        find(spark, [], ["a"]).collect()
        == find(spark, [("a/1", 1, "a")], []).collect()
        == []
    )
