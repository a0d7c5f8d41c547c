"""Property-based tests for matrix operators and line parsing. All input is synthetic."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.operators import pruning, ranking, weighting
from termloom.sources.layouts import LAYOUTS_BY_NAME, select_valid_lines, parse_lines
from tests.support import to_multiset, make_df

ROW_STRATEGY = st.tuples(
    st.integers(-2, 9), st.sampled_from([None, 0, 1, 2, 2**40]), st.integers(1, 3)
)
MATRIX_STRATEGY = st.lists(ROW_STRATEGY, max_size=30)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def reference_term_totals(rows):
    totals = Counter()
    for term, _, freq in rows:
        totals[term] += freq
    return totals


@HYPOTHESIS_SETTINGS
@given(MATRIX_STRATEGY, st.integers(1, 6))
def test_pruning_keeps_only_frequent_terms(spark, rows, min_total):
    expected = [row for row in rows if reference_term_totals(rows)[row[0]] >= min_total]
    assert to_multiset(
        pruning.prune_rare_terms(make_df(spark, rows), min_total)
    ) == to_multiset(expected)


@HYPOTHESIS_SETTINGS
@given(MATRIX_STRATEGY, st.integers(1, 14))
def test_top_terms_match_prefix_of_full_ranking(spark, rows, k):
    ranked = sorted(
        reference_term_totals(rows).items(), key=lambda total: (-total[1], total[0])
    )
    actual = ranking.top_terms(make_df(spark, rows), k).collect()
    assert list(map(tuple, actual)) == [
        (rank, *total) for rank, total in enumerate(ranked[:k], 1)
    ]


@HYPOTHESIS_SETTINGS
@given(MATRIX_STRATEGY, st.integers(1, 7))
def test_tfidf_is_bit_exact_under_any_partitioning(spark, rows, n_partitions):
    term_counts = Counter(row[0] for row in rows)
    doc_counts = Counter(row[1] for row in rows)

    def reference_tfidf(term, doc, freq):
        idf = math.log(len(doc_counts) / term_counts[term])
        return float(np.float32(freq / doc_counts[doc]) * np.float32(idf))

    actual = weighting.tfidf(make_df(spark, rows).repartition(n_partitions))
    assert to_multiset(actual) == to_multiset(
        (*row[:2], reference_tfidf(*row)) for row in rows
    )


def reference_parse_value(field, text):
    if field.nullable and text == "null":
        return None
    if set(text) - set("0123456789+-.eE"):
        raise ValueError(text)
    return (
        float(np.float32(text))
        if field.data_type == "float"
        else int(np.int64(int(text)))
    )


def reference_parse_line(line, layout):
    tokens = re.split("[ \t\x0b\f]+", line)[: len(layout.fields)]
    if layout.tab_keyed and not line.startswith("\t".join(tokens[:2])):
        return None
    try:
        return [
            reference_parse_value(*pair)
            for pair in zip(layout.fields, tokens, strict=True)
        ]
    except (ValueError, OverflowError):
        return None


@pytest.mark.filterwarnings("ignore:overflow encountered")
@pytest.mark.parametrize("name", LAYOUTS_BY_NAME)
def test_parser_matches_reference_on_fuzzed_lines(spark, name):
    rng, layout = Random(9), LAYOUTS_BY_NAME[name]
    fragments = [
        *"0117777+-.eE",
        "null",
        "\xa0",
        "\x01",
        "f",
        str(2**63 - 1),
        str(2**63),
    ]
    separators = [" ", " ", "\t", "\t", "\t ", "\x0b", "\f", ""]

    def generate_field():
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 1, 1, 2, 2, 3])))

    lines = [
        "".join(generate_field() + rng.choice(separators) for _ in range(4))
        for _ in range(30_000)
    ]
    parsed = (
        (line_id, reference_parse_line(line, layout))
        for line_id, line in enumerate(lines)
    )
    expected = [(line_id, *values) for line_id, values in parsed if values]
    assert len(expected) > 100
    actual = select_valid_lines(
        parse_lines(make_df(spark, enumerate(lines), "count_lines"), layout)
    )
    assert to_multiset(actual) == to_multiset(expected)
