import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import kmeans, queries
from termloom.llm.gap_heaps import GapHeaps, centroid_drift
from termloom.llm.kmeans import cluster_vectors, with_cluster_figures
from tests.llm.support import read_sample_table, add_conflicting_columns
from tests.support import to_multiset, make_df, get_physical_plan


def make_vectors_df(spark, rows):
    df = make_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    return add_conflicting_columns(df, "id", "vector", "block", "cluster")


def reference_kmeans(rows, k, iterations, seed):
    """Run standard Lloyd's algorithm using arbitrary-precision Python integers."""
    rows = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows]

    def get_sampling_key(row):
        return (
            "z" if row[0] is None else sha256(f"{seed}:{row[0]}".encode()).hexdigest()
        ), row[1]

    def find_nearest_centroid(point):
        distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [point for _, point in sorted(rows, key=get_sampling_key)[:k]]
    for _ in range(iterations):
        labels = [find_nearest_centroid(point)[0] for _, point in rows]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in rows]
    inertias = [
        sum(d for _, label, d in assignments if label == cluster)
        for cluster in range(k)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return to_multiset(
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    )


@given(st.integers(0, 2**32), st.integers(1, 6), st.sampled_from([2, 50, 2**28]))
def test_gap_heaps_update_assignments_when_centroids_move(seed, k, max_abs):
    rng = np.random.default_rng(seed)
    points, centroids = (rng.integers(-max_abs, max_abs, (n, 3)) for n in (80, k))
    heaps = GapHeaps.scanned(points, centroids)
    drifts = np.zeros(k, np.int64)
    for step in (max_abs // 2, 0, 1, 1, max_abs // 8, 1):
        new_centroids = centroids + rng.integers(
            -step, step + 1, (k, 3)
        ) * rng.integers(0, 2, (k, 1))
        drifts = drifts + centroid_drift(centroids, new_centroids)
        centroids = new_centroids
        heaps.advance(centroids, drifts)
        expected_labels = (
            ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert heaps.clusters().tolist() == expected_labels.tolist()
        points_by_cluster = [points[expected_labels == cluster] for cluster in range(k)]
        assert heaps.totals.tolist() == [
            [*members.sum(axis=0), len(members)] for members in points_by_cluster
        ]


def test_iterations_skip_most_vectors_and_avoid_reshuffling(spark, monkeypatch):
    plans, original_join = [], kmeans._beside

    def record_plan_and_join(blocks, state):
        plans.append(get_physical_plan(original_join(blocks, state)))
        return original_join(blocks, state)

    monkeypatch.setattr(kmeans, "_beside", record_plan_and_join)
    rows = list(enumerate(np.random.default_rng(0).normal(size=(1500, 2)).tolist()))
    clustering = cluster_vectors(
        make_vectors_df(spark, rows), dimension=2, k=5, iterations=8, seed=1
    )
    assert to_multiset(with_cluster_figures(clustering)) == reference_kmeans(
        rows, 5, 8, 1
    )
    assert clustering.rescanned[0] == 1500 and clustering.rescanned[-1] < 500
    assert plans and not any(
        "Exchange" in plan.partition("InMemoryTableScan")[0] for plan in plans
    )


@pytest.mark.parametrize(("k", "iterations"), [(1, 2), (3, 0), (4, 10), (20, 10)])
def test_handles_invalid_vectors_ties_duplicates_and_empty_clusters(
    spark, k, iterations
):
    invalid_vectors = [
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
    ]
    rows = [(n, [0.5, -0.0001]) for n in range(6)] + [
        (6, [0, 0]),
        (7, [1, 0]),
        (7, [1, 0]),
    ]
    rows += [(7, [-1, 0]), (None, [0, 9e5]), (8, [0, -3])]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 100)])
    result_df = with_cluster_figures(cluster_vectors(vectors_df, 2, k, iterations))
    assert to_multiset(result_df) == reference_kmeans(rows, k, iterations, 0)


def test_handles_empty_input_and_raises_on_overflow(spark):
    assert (
        with_cluster_figures(
            cluster_vectors(make_vectors_df(spark, []), 2, 3)
        ).collect()
        == []
    )
    with pytest.raises(OverflowError, match="scale"):
        cluster_vectors(make_vectors_df(spark, [(1, [1e30, 0])]), 2, 3)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_table(sample_dir, "embeddings")
    ]
    result_df = queries.embedding_clusters(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,"
        "centroid_sha256:string>"
    )
    assert to_multiset(result_df) == reference_kmeans(rows, 8, 10, 3)
