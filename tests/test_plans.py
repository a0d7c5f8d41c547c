"""Tests for skew-handling utilities and the physical plans of the main queries."""

from itertools import accumulate, pairwise
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termloom.errors import TermloomError
from termloom.plans import joins
from termloom.plans.components import connected_components
from termloom.plans.joins import (
    self_join_by_bucket,
    join_lookup,
    checkpoint_lookup_table,
)
from termloom.plans.ordering import number_rows
from termloom.plans.scratch import get_checkpoint_dir, stage, stage_sequentially
from termloom.plans.sizes import BROADCAST_SETTING
from termloom.queries import matrix, retrieval, text
from termloom.sources import tables
from tests.support import (
    make_arrow_table,
    to_multiset,
    make_df,
    get_physical_plan,
    settings,
)


@pytest.fixture
def eight_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def largest_partition_fraction(df):
    sizes = [
        row[1] for row in df.select(F.spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how, match_nulls):
    keys = [1] * 50 + [None] * 50 + [2] * 40 + list(range(3, 30))
    facts = make_df(
        spark, [(key, n % 5) for n, key in enumerate(keys)], "key long, n int"
    )
    lookup = make_df(spark, zip([1, 1, None, 7, 99], "abcde"), "key int, value string")
    condition = (
        facts.key.eqNullSafe(lookup.key) if match_nulls else facts.key == lookup.key
    )
    expected = facts.join(lookup, condition, how).drop(lookup.key)
    actual = join_lookup(facts, lookup, "key", how, match_nulls)
    assert "Broadcast" not in get_physical_plan(actual)
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("match_nulls", [False, True])
def test_broadcast_join_handles_hash_collisions(spark, monkeypatch, match_nulls):
    monkeypatch.setattr(joins, "_key_hash", lambda _, keys: F.xxhash64(*keys) % 1)
    facts = make_df(spark, [("a",), ("b",), ("c",), (None,)], "word string")
    lookup = make_df(spark, [("a", 1), ("b", 2), (None, 3)], "word string, id long")
    expected = [("a", 1), ("b", 2), ("c", None), (None, 3 if match_nulls else None)]
    assert to_multiset(
        join_lookup(facts, lookup, "word", "left", match_nulls)
    ) == to_multiset(expected)


@pytest.mark.parametrize("counts", [None, "count"])
def test_lookup_join_distributes_skewed_key(
    spark, no_broadcasts, eight_partitions, counts
):
    facts = spark.range(0, 80_000, 1, 16).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id"
    )
    doc_sizes = checkpoint_lookup_table(facts.groupBy("doc_id").count(), counts)
    assert (
        largest_partition_fraction(
            join_lookup(facts, doc_sizes, "doc_id", match_nulls=True)
        )
        < 0.3
    )


def test_single_file_of_identical_rows_is_repartitioned_evenly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_SPREAD_FROM_BYTES", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    lines = make_arrow_table([("a/1.txt", 1, "x")] * 20_000, "article_lines")
    (tmp_path / "a b").mkdir()
    pq.write_table(lines, tmp_path / "a b/article_lines.parquet")
    assert (
        largest_partition_fraction(tables.Archive(spark, f"{tmp_path}/a b").corpus())
        < 0.2
    )


def test_broadcast_size_check_accounts_for_wide_values(spark):
    df = spark.range(10).selectExpr(
        "id", "map('k', array(repeat('x', 1000 + id))) AS wide"
    )
    with settings(spark, {BROADCAST_SETTING: 5000}):
        assert checkpoint_lookup_table(df.select("id")).fits_broadcast
        assert not checkpoint_lookup_table(df).fits_broadcast


def test_small_file_is_not_broadcast_when_decoded_size_exceeds_threshold(
    spark, tmp_path
):
    ids = pa.table({"key": pa.array(range(500_000), pa.int64())})
    encoding = {"use_dictionary": False, "column_encoding": "DELTA_BINARY_PACKED"}
    pq.write_table(ids, tmp_path / "ids.parquet", **encoding)
    assert (tmp_path / "ids.parquet").stat().st_size < 20_000
    facts = spark.range(10**9).toDF("key")
    with settings(spark, {BROADCAST_SETTING: 10**7}):
        joined = join_lookup(
            facts, spark.read.parquet(f"{tmp_path}/ids.parquet"), "key", skewed=False
        )
    assert "Broadcast" not in get_physical_plan(joined)


def test_tiled_self_join_emits_each_pair_once_for_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MEMBERS_PER_TILE", 4)
    df = make_df(
        spark, [(1, n) for n in range(20)] + [(2, 50)], "bucket int, doc_id long"
    )
    pairs = self_join_by_bucket(df, ["bucket"], "doc_id").select("a.doc_id", "b.doc_id")
    assert to_multiset(pairs) == to_multiset(
        (a, b) for b in range(20) for a in range(b)
    )


def test_row_numbers_and_running_sums_span_range_partitions(spark, eight_partitions):
    values = Random(1).sample(range(-500, 500), 300)
    df = make_df(spark, [(value,) for value in values], "value long")
    numbered = number_rows(df, [F.desc("value")], "place", {"so_far": "value"})
    values.sort(reverse=True)
    assert to_multiset(numbered) == to_multiset(
        zip(values, range(1, 301), accumulate(values))
    )


def test_row_numbering_distributes_skewed_sort_key(spark, eight_partitions):
    df = spark.range(0, 40_000, 1, 16).selectExpr("if(id % 2 = 0, 7, id) AS value")
    numbered = number_rows(df, ["value"], "place")
    assert largest_partition_fraction(numbered) < 0.25
    assert sorted(row.place for row in numbered.collect()) == list(range(1, 40_001))


def test_connected_components_of_chain_star_and_pair(spark, eight_partitions):
    chain = Random(2).sample(range(-100, 100), 200)
    star = [(999, leaf) for leaf in range(500, 600)]
    edges = [*pairwise(chain), *star, (2**40, 300), (300, 2**40)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        actual = connected_components(
            make_df(spark, edges, "a long, b long"), "a", "b", 20
        )
    expected = dict.fromkeys(chain, -100) | dict.fromkeys([999, *range(500, 600)], 500)
    assert dict(actual.collect()) == expected | {300: 300, 2**40: 300}


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TermloomError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_term_counting_stays_in_jvm_and_shuffles_corpus_once(spark, sample_dir):
    plan = get_physical_plan(text.count_terms_by_document(spark, sample_dir))
    assert "ReadSchema: struct<path:string,text:string>" in plan
    assert plan.count("Exchange hashpartitioning(term_id") == 1
    assert plan.count("lower(") == 1
    assert (
        plan.count(
            "HashedRelationBroadcastMode(List(xxhash64(input[0, string, true], 42))"
        )
        == 2
    )
    assert "Python" not in plan and "SortMergeJoin" not in plan


def test_salting_preserves_column_pruning(spark, awkward_dir, no_broadcasts):
    plan = get_physical_plan(text.count_terms_by_document(spark, awkward_dir))
    assert "_salt" in plan and "ReadSchema: struct<path:string,text:string>" in plan


def test_downstream_filters_do_not_repeat_tokenization(spark, sample_dir):
    hashed = text.build_hashed_term_document_matrix(spark, sample_dir)
    plan = get_physical_plan(hashed.filter("bucket > 5 AND freq > 1"))
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_top_terms_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(matrix.top_k(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_tfidf_avoids_windows_and_nested_loop_joins(spark, sample_dir, no_broadcasts):
    plan = get_physical_plan(matrix.tfidf_product(spark, sample_dir))
    assert not any(
        node in plan for node in ("Window", "NestedLoop", "Cartesian", "Broadcast")
    )


def test_search_results_are_limited_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        retrieval.bm25_search(spark, sample_dir)
    )


def test_stage_sequentially_deletes_intermediate_results(spark):
    files, exists_by_step = [], []

    def step(input_df):
        staged_df = stage(input_df.selectExpr("id + 1 AS id"))
        files.extend(
            Path(urlparse(df.inputFiles()[0]).path) for df in (input_df, staged_df)
        )
        exists_by_step.append([file.exists() for file in files])
        return staged_df

    assert to_multiset(
        stage_sequentially(stage(spark.range(2)), [step] * 3)
    ) == to_multiset([(3,), (4,)])
    assert exists_by_step[-1] == [True, False, False, True, True, True]
    assert [file.exists() for file in files] == [True, False, False, False, False, True]
