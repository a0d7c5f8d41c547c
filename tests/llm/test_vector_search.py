import numpy as np
import pyarrow as pa
import pytest

from termloom.llm import queries
from termloom.llm.pruned_graph import (
    GraphConfig,
    build_graph,
    robust_prune,
    search_graph,
)
from termloom.llm.vector_search import (
    BeamSearchConfig,
    VectorIndex,
    build_index,
    find_nearest_neighbours,
    recall,
)
from tests.llm.support import (
    capture_executed_plans,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df


def make_vectors_df(spark, rows):
    df = make_df(spark, rows, "vec_id long, embedding array<double>")
    return add_conflicting_columns(df, "id", "vector", "shard")


def reference_nearest_neighbours(vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return {
        (query_id, neighbour_id)
        for query_id, row in zip(query_ids, top_k.tolist())
        for neighbour_id in row
    }


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 3, -1]), (1.2, [1, 3, 2])])
def test_robust_prune_prefers_diverse_neighbours_and_keeps_more_with_higher_alpha(
    alpha, kept
):
    points = np.array([[0, 0], [1, 0], [0.7, 1], [-3, 0], [2, 0]], np.float32)
    candidates = np.array([[4, 3, -1, 2, 1]])
    assert robust_prune(
        points, np.array([0]), candidates, GraphConfig(3, alpha)
    ).tolist() == [kept]


@pytest.mark.parametrize(
    "kind", ["unit", "uneven lengths", "tight cluster", "one orthant"]
)
def test_single_graph_recall(kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2100, 32))
    if kind == "tight cluster":
        vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind in ("uneven lengths", "one orthant"):
        vectors *= rng.lognormal(size=(2100, 1))
    points, query_vectors = np.split(
        np.abs(vectors) if kind == "one orthant" else vectors, [2000]
    )
    approx = search_graph(
        points, *build_graph(points, GraphConfig()), query_vectors, 128
    )[:, :20]
    exact = np.argsort(-query_vectors @ points.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(exact_ids, approx_ids)
                for exact_ids, approx_ids in zip(exact, approx)
            ]
        )
        > 0.93
    )


def test_searches_every_shard_for_each_query_block(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 24))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_bytes=225_000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.nodes.count() == 1500
    approx_df = find_nearest_neighbours(
        index, queries_df, 10, BeamSearchConfig(32, audited=0), block_bytes=8000
    )
    repartitioned_index = VectorIndex(index.nodes.repartition(5))
    exact_df = find_nearest_neighbours(
        repartitioned_index, queries_df, 10, beam=None, block_bytes=8000
    )
    expected = reference_nearest_neighbours(vectors, range(0, 1500, 20), 10)
    assert to_multiset(exact_df.select("query_id", "vec_id")) == to_multiset(expected)
    assert recall(approx_df, exact_df) > 0.95


def test_index_is_not_shuffled_for_any_query_block(spark):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(90, 4)).tolist())
    )
    index = build_index(vectors_df)
    plans = capture_executed_plans(
        spark, lambda: find_nearest_neighbours(index, vectors_df, 3, block_bytes=2000)
    )
    search_plans = [plan.partition("\n\n")[0] for plan in plans if "MapInArrow" in plan]
    assert len(search_plans) == 4
    assert not any(
        "Exchange" in plan.rpartition("MapInArrow")[2] for plan in search_plans
    )


@pytest.mark.parametrize("dimension", [64, 384, 768])
def test_audit_increases_beam_width_when_recall_is_low(spark, dimension):
    vectors = np.random.default_rng(dimension).normal(size=(4000, dimension))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(4000), "embedding": list(vectors)})
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact = reference_nearest_neighbours(vectors, range(0, 4000, 20), 20)

    def compute_recall(beam):
        approx_df = find_nearest_neighbours(index, queries_df, 20, beam).select(
            "query_id", "vec_id"
        )
        return len(exact.intersection(to_multiset(approx_df))) / len(exact)

    assert (
        compute_recall(BeamSearchConfig(width=1, audited=0))
        < 0.97
        < compute_recall(BeamSearchConfig(1, min_recall=0.99))
    )
    assert 0.93 < compute_recall(BeamSearchConfig(width=1)) < 1


@pytest.mark.parametrize("beam", [BeamSearchConfig(), None])
@pytest.mark.parametrize("n_vectors", [200, 3000])
def test_ties_between_distinct_vectors_are_broken_by_smallest_id(
    spark, beam, n_vectors
):
    trailing_components = (
        np.random.default_rng(4).integers(-9, 10, (n_vectors, 7)).tolist()
    )
    rows = [
        (n, [8 if n < 200 else n % 7, *components])
        for n, components in enumerate(trailing_components)
        if n
    ]
    vectors_df = make_vectors_df(spark, [(0, [1] + [0] * 7), *rows])
    actual_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0"), 20, beam
    )
    assert to_multiset(actual_df) == to_multiset((0, n, n, 8.0) for n in range(1, 21))


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        *enumerate(invalid_vectors, 900),
        (None, [9, 9]),
        *((n, [1, 0]) for n in range(100)),
    ]
    rows += [
        (200, [-1, 1]),
        (200, [-1, 1]),
        (201, [2, 0]),
        (201, [0, 3]),
        (300, [1, 2, 3]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 100 = 0 OR vec_id > 900")
    actual_df = find_nearest_neighbours(build_index(vectors_df), queries_df, 3)
    first_query_hits = [(201, 2.0), (1, 1.0), (2, 1.0)]
    second_query_hits = [(201, 3.0), (0, -1.0), (1, -1.0)]
    assert to_multiset(actual_df) == to_multiset(
        (query_id, rank, *hit)
        for query_id, hits in ((0, first_query_hits), (200, second_query_hits))
        for rank, hit in enumerate(hits, 1)
    )
    empty_df = make_vectors_df(spark, [])
    assert find_nearest_neighbours(build_index(empty_df), vectors_df, 3).collect() == []


def test_embedding_neighbours_query_against_brute_force(spark, sample_dir):
    rows = sorted(
        read_sample_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    exact = reference_nearest_neighbours(vectors, range(0, len(rows), 20), 20)
    actual = sorted(queries.embedding_neighbours(spark, sample_dir).collect())
    assert [row.rank for row in actual] == list(range(1, 21)) * (len(exact) // 20)
    assert np.mean([(row.query_id, row.vec_id) in exact for row in actual]) > 0.95
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )
