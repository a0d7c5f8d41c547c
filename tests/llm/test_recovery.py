"""Test that multi-stage operators return the same results after simulated executor loss."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from termloom.llm.circulant import MinHashConfig
from termloom.llm.hard_negatives import mine_hard_negatives
from termloom.llm.kmeans import cluster_vectors, with_cluster_figures
from termloom.llm.minhash import find_minhash_clusters
from tests.llm import test_hard_negatives, test_kmeans, test_minhash
from tests.llm.support import documents, generate_text
from tests.support import to_multiset


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop cached blocks and shuffle output before each action, recording evicted RDD counts."""
    java_context = spark.sparkContext._jsc
    evicted_rdd_counts = []
    spark_env = java_context.sc().env()

    def inject_executor_loss(action):
        def wrapper(*args, **kwargs):
            cached_rdd_ids = list(java_context.getPersistentRDDs())
            for rdd_id in cached_rdd_ids:
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            evicted_rdd_counts.append(len(cached_rdd_ids))
            return action(*args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    for cls, method_name in [
        (dataframe_cls, "checkpoint"),
        (dataframe_cls, "collect"),
        (DataFrameWriter, "parquet"),
    ]:
        monkeypatch.setattr(
            cls, method_name, inject_executor_loss(getattr(cls, method_name))
        )
    return evicted_rdd_counts


def test_kmeans_recovers_from_executor_loss_in_every_iteration(spark, losses):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(300, 2)).tolist()))
    clustering = cluster_vectors(
        test_kmeans.make_vectors_df(spark, rows), 2, k=4, iterations=3
    )
    assert to_multiset(
        with_cluster_figures(clustering)
    ) == test_kmeans.reference_kmeans(rows, 4, 3, 0)
    assert np.count_nonzero(losses) > 3


def test_hard_negative_mining_recovers_from_executor_loss(spark, losses):
    vectors = np.random.default_rng(1).normal(size=(200, 16)).tolist()
    rows = [(n, n % 3, vector) for n, vector in enumerate(vectors)]
    result_df = mine_hard_negatives(
        test_hard_negatives.build_index(spark, rows), F.col("id") % 10 == 0
    )
    assert to_multiset(result_df) == to_multiset(
        test_hard_negatives.reference_hard_negatives(rows, 10, 5, 5, 80)
    )
    assert losses


def test_minhash_clustering_recovers_from_executor_loss(spark, losses):
    rng = Random(2)
    rows = [
        (n, test_minhash.apply_random_edits(rng, generate_text(n % 9, 200), n % 2))
        for n in range(60)
    ]
    result_df = find_minhash_clusters(documents(spark, rows))
    assert to_multiset(result_df) == test_minhash.reference_duplicate_clusters(
        rows, MinHashConfig()
    )
    assert losses
