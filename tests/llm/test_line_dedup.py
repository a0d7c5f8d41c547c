from random import Random

import pytest

from termloom.llm import queries
from termloom.llm.line_dedup import remove_repeated_lines, deduplicate_document_lines
from tests.llm.support import assert_no_python_udfs, collect_by_id, documents
from tests.support import assert_same_table, to_multiset, run_sql


def reference_line_dedup(rows):
    seen, texts = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in indices)
            removed_indices.update(
                range(indices[0], indices[2] + 1) if window in seen else ()
            )
            seen.add(window)
        texts[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return texts


def test_merges_and_removes_duplicate_windows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "q\nq\nq\nq\nq"),
    ]
    actual = collect_by_id(remove_repeated_lines(documents(spark, rows)))
    assert [actual[n].text for n in (1, 2, 3, 4)] == [
        rows[0][1],
        "x\ny",
        rows[2][1],
        "q",
    ]
    assert actual[2][2:] == (10, 8, [(1, 5), (7, 9)])


@pytest.mark.parametrize("plan", ["spark", "no_broadcasts"])
def test_matches_brute_force_on_random_lines(spark, request, plan):
    request.getfixturevalue(plan)
    rng = Random(1)
    lines = [*"abcdefghijklmn", "", " ", "a "]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(200)
    ]
    rows += [(1000 + n, "hot\npassage\nhere") for n in range(100)]
    rows += [(5000, "\n".join(f"line {n % 15_000}" for n in range(40_000)))]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert dict(result_df.select("doc_id", "text").collect()) == reference_line_dedup(
        rows
    )


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    passage = "a\nb\nc"
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, passage),
        (4, passage),
        (None, None),
    ]
    docs_df = documents(
        spark, [*unchanged_rows, (None, f"{passage}\nd"), (5, f"{passage}\n")]
    )
    result_df = deduplicate_document_lines(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [(*row, "key") for row in [*unchanged_rows, (None, "d")]]
    assert to_multiset(result_df.select("doc_id", "text", "key")) == to_multiset(
        expected
    )
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_uses_no_python_udfs_and_matches_sql(spark, sample_dir):
    assert_no_python_udfs(spark, lambda: queries.deduplicated_lines(spark, sample_dir))
    actual = queries.deduplicated_lines(spark, sample_dir).toArrow()
    assert sum(actual["n_removed"].to_pylist()) > 0
    assert_same_table(actual, run_sql(sample_dir, queries.DEDUPLICATED_LINES_SQL))
