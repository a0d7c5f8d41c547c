"""Test the models against dense reference implementations and synthetic data with known ground truth."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import numpy as np
import pytest

from termloom.cli.main import main
from termloom.jobs import modelling
from termloom.learning import blocks, embeddings, term_arrays
from termloom.learning.blocks import MODEL_SETTING, BlockMatrix
from termloom.learning.centrality import term_centrality
from termloom.learning.clustering import cluster_documents
from termloom.learning.logistic import fit_logistic
from termloom.learning.svd import latent_semantic_analysis, truncated_svd
from termloom.learning.term_arrays import LocalTermArrays, ShardedTermArrays
from termloom.learning.topics import fit_topics
from termloom.operators.weighting import idf_per_term
from termloom.queries import analysis, models, sql
from termloom.queries.inputs import QueryInputs
from tests.support import (
    to_multiset,
    compute_dense_tfidf,
    make_df,
    make_lexicon,
    settings,
    fetch_sql_rows,
    write_files,
)

VECTORS_SCHEMA = "doc_id long, term_ids array<long>, weights array<double>"


def generate_topic_cells(n_docs=300, n_topics=3):
    """Generate cells where document n mostly uses topic ``n % n_topics`` (100 term IDs per topic)."""
    rng, cells = Random(5), []
    for doc in range(n_docs):
        terms = [100 * (doc % n_topics) + term for term in rng.sample(range(30), 5)]
        cells += [
            (term, doc, rng.randint(1, 3))
            for term in [*terms, 1000 + doc // 3 % 7, 2000]
        ]
    return cells


def pivot_to_pandas(df, index, columns, values):
    return df.toPandas().pivot(index=index, columns=columns, values=values)


def test_block_gram_product_matches_dense_with_tree_aggregation(spark, monkeypatch):
    limits = {"_MIN_ENTRIES_PER_TASK": 1, "_MAX_FETCHED_NUMBERS": 1, "_MERGE_FAN_IN": 3}
    for name, value in limits.items():
        monkeypatch.setattr(blocks, name, value)
    rng = np.random.default_rng(0)
    dense = rng.random((40, 12)) * (rng.random((40, 12)) < 0.5)
    rows = [
        (n, np.flatnonzero(row) * 2**33, row[row > 0]) for n, row in enumerate(dense)
    ]
    directions = rng.random((25_000, 12))
    with BlockMatrix(
        make_df(spark, rows, VECTORS_SCHEMA).repartition(5), len(directions)
    ) as matrix:
        assert matrix.terms.whole.ids.tolist() == [i * 2**33 for i in range(12)]
        matrix.terms.whole.directions = directions
        matrix.gram("directions", len(directions))
        np.testing.assert_allclose(
            matrix.terms.whole.sums, directions @ dense.T @ dense
        )


def get_block_sizes(vectors_df):
    sizes_df = BlockMatrix(vectors_df, 2).map(
        lambda block, _: {"n": [len(block.weights)]}, None, "n long"
    )
    return [row.n for row in sizes_df.collect()]


def test_large_partition_is_split_into_bounded_blocks(spark):
    edges_df = spark.range(600_000, numPartitions=1).selectExpr(
        "id AS doc_id",
        "array(id % 7, 7 + id % 9) AS term_ids",
        "array(1D, 1D) AS weights",
    )
    sizes = get_block_sizes(edges_df)
    assert sum(sizes) == 1_200_000 and max(sizes) < 300_000


def test_block_exceeds_size_limit_by_less_than_one_row(spark):
    contexts_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id",
        "sequence(id, id + 2999) AS term_ids",
        "array_repeat(1D, 3000) AS weights",
    )
    sizes = get_block_sizes(contexts_df)
    assert sum(sizes) == 900_000 and max(sizes) < 253_000


def test_model_over_memory_limit_is_sharded(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MIN_TERMS_PER_SHARD", 1)
    monkeypatch.setattr(term_arrays, "_MERGE_FAN_IN", 2)
    vectors_df = make_df(spark, [(1, list(range(100)), [0.1] * 100)], VECTORS_SCHEMA)
    with settings(spark, {MODEL_SETTING: 8 * 499}):
        terms = BlockMatrix(vectors_df, width=5).terms
    assert isinstance(terms, ShardedTermArrays)
    assert terms.measure(lambda shard: [1, shard.ids.sum()]).tolist() == [5, 4950]
    assert terms.measure(lambda shard: len(shard.ids), np.maximum) < 35


MODEL_QUERIES = [
    models.topic_model,
    models.latent_semantic_analysis,
    models.cluster_documents,
    models.logistic_categories,
    models.term_embeddings,
    models.related_search_terms,
    analysis.term_centrality,
]


@pytest.fixture(scope="module")
def whole_and_sharded(spark, sample_dir):
    def run_query(query):
        pdf = query(spark, sample_dir).toPandas()
        sort_keys = [
            name for name in pdf if pdf[name].dtype.kind == "i" or name.endswith("_id")
        ]
        return pdf.sort_values(
            [*sort_keys, *{"category"} & set(pdf)], ignore_index=True
        )

    def run_model_queries(model_bytes):
        base_config = {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.adaptive.enabled": False,
        }
        with settings(
            spark, base_config | {MODEL_SETTING: model_bytes}
        ), ThreadPoolExecutor(7) as pool:
            return [pool.submit(run_query, query) for query in MODEL_QUERIES]

    return dict(
        zip(
            MODEL_QUERIES,
            zip(run_model_queries(blocks.DEFAULT_MODEL_BYTES), run_model_queries(8)),
        )
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_sharded_model_matches_local_model(query, whole_and_sharded):
    local_pdf, sharded_pdf = (future.result() for future in whole_and_sharded[query])
    assert len(local_pdf) == len(sharded_pdf) > 0
    for name in local_pdf:
        if local_pdf[name].dtype.kind == "f" or name == "vector":
            np.testing.assert_allclose(
                np.stack(sharded_pdf[name]), np.stack(local_pdf[name]), atol=1e-6
            )
        else:
            assert sharded_pdf[name].tolist() == local_pdf[name].tolist()


@pytest.mark.parametrize("shape", [(400, 600), (4, 50), (50, 4), (1, 1)])
def test_truncated_svd_handles_flat_spectrum_and_low_rank_matrices(shape):
    dense = np.random.default_rng(1).standard_normal(shape)
    terms = LocalTermArrays(None, np.arange(shape[1]))

    def apply_gram(array_name, _):
        terms.whole.sums = getattr(terms.whole, array_name) @ dense.T @ dense

    values = truncated_svd(terms, apply_gram, 10, 1e-6)
    vectors = terms.whole.directions
    np.testing.assert_allclose(values, np.linalg.svd(dense, compute_uv=False)[:10])
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-9)


def test_lsa_matches_dense_svd_and_saves_document_coordinates(
    spark, data_dir, tmp_path
):
    _, term_ids, vectors = compute_dense_tfidf(
        fetch_sql_rows(data_dir, "FROM matrix_cells")
    )
    result_df = modelling.reduce_matrix(
        QueryInputs(spark, data_dir).matrix(), f"{tmp_path}/out"
    )
    loadings_pdf = pivot_to_pandas(
        result_df, ["component", "singular_value"], "term_id", "loading"
    )
    values = loadings_pdf.index.get_level_values(1).to_numpy()
    directions = loadings_pdf.to_numpy()
    assert loadings_pdf.columns.tolist() == term_ids.tolist()
    np.testing.assert_allclose(
        values, np.linalg.svd(vectors, compute_uv=False)[:10], rtol=0.01
    )
    np.testing.assert_allclose(directions @ directions.T, np.eye(10), atol=1e-6)
    residuals = (
        directions @ vectors.T @ vectors - values[:, np.newaxis] ** 2 * directions
    )
    assert (np.linalg.norm(residuals, axis=1) <= 0.05 * values**2).all()
    saved_rows = sorted(spark.read.parquet(f"{tmp_path}/out/documents").collect())
    coordinates = [row.coordinates for row in saved_rows]
    np.testing.assert_allclose(coordinates, vectors @ directions.T, atol=1e-9)


def test_lsa_component_count_is_capped_at_matrix_rank(spark):
    rows = [(1, [7, 9], [0.6, 0.8]), (2, [7, 9], [0.6, 0.8]), (3, [8, 9], [1.0, 0.0])]
    loadings_df = latent_semantic_analysis(
        make_df(spark, rows, VECTORS_SCHEMA)
    ).loadings
    values = dict(loadings_df.select("component", "singular_value").collect())
    assert values == pytest.approx({1: 2**0.5, 2: 1.0})


def test_clustering_converges_and_saves_centroids(spark, data_dir, tmp_path):
    doc_ids, term_ids, vectors = compute_dense_tfidf(
        fetch_sql_rows(data_dir, "FROM matrix_cells")
    )

    def compute_centroids(labels):
        sums = np.stack(
            [vectors[labels == cluster].sum(axis=0) for cluster in range(5)]
        )
        return sums / np.linalg.norm(sums, axis=1, keepdims=True)

    result_df = modelling.cluster_matrix(
        QueryInputs(spark, data_dir).matrix(), f"{tmp_path}/out"
    )
    result_pdf = result_df.toPandas().sort_values("doc_id")
    assert result_pdf.doc_id.tolist() == doc_ids.tolist()
    assert result_pdf.cluster_id.unique().tolist() == [1, 2, 3, 4, 5]
    labels = result_pdf.cluster_id.to_numpy() - 1
    cosines = vectors @ compute_centroids(labels).T
    np.testing.assert_allclose(
        result_pdf.cosine, cosines[np.arange(len(labels)), labels]
    )
    assert np.mean(cosines.max(axis=1) - result_pdf.cosine <= 1e-6) >= 0.99

    baseline_labels = doc_ids % 5
    for _ in range(20):
        baseline_labels = (vectors @ compute_centroids(baseline_labels).T).argmax(
            axis=1
        )
    assert (
        result_pdf.cosine.sum()
        >= 0.8 * (vectors * compute_centroids(baseline_labels)[baseline_labels]).sum()
    )
    centroids_pdf = pivot_to_pandas(
        spark.read.parquet(f"{tmp_path}/out/centres"), "cluster_id", "term_id", "weight"
    )
    np.testing.assert_allclose(
        centroids_pdf.reindex(columns=term_ids).fillna(0), compute_centroids(labels)
    )


@pytest.mark.parametrize(
    ("n_distinct", "model_bytes"), [(1, 9999), (3, 9999), (5, 9999), (3, 8)]
)
def test_cluster_count_is_capped_at_distinct_vector_count(
    spark, n_distinct, model_bytes
):
    rows = [(5 * n, [n % n_distinct], [1.0]) for n in range(15)]
    with settings(spark, {MODEL_SETTING: model_bytes}):
        assignments_df = cluster_documents(
            make_df(spark, rows, VECTORS_SCHEMA)
        ).documents
    assert to_multiset(assignments_df) == to_multiset(
        (5 * n, n % n_distinct + 1, 1.0) for n in range(15)
    )


def test_centrality_matches_exact_pagerank(spark, data_dir):
    edges_sql = f"""
        WITH {sql.CORPUS_CTES}
        SELECT term_id AS a, lead(a) OVER (PARTITION BY path, line_no ORDER BY pos) AS b
        FROM terms QUALIFY a <> b"""
    term_ids, edges = np.unique(
        fetch_sql_rows(data_dir, edges_sql), return_inverse=True
    )
    adjacency = np.zeros((len(term_ids),) * 2)
    adjacency[edges[:, 0], edges[:, 1]] = adjacency[edges[:, 1], edges[:, 0]] = 1
    degrees = adjacency.sum(axis=0)
    teleport = np.full(len(term_ids), 0.15 / len(term_ids))
    expected = np.linalg.solve(
        np.eye(len(term_ids)) - 0.85 * adjacency / degrees, teleport
    )
    result_pdf = (
        analysis.term_centrality(spark, data_dir).toPandas().sort_values("term_id")
    )
    assert (result_pdf.term_id.tolist(), result_pdf.degree.tolist()) == (
        term_ids.tolist(),
        degrees.tolist(),
    )
    np.testing.assert_allclose(result_pdf.score, expected, rtol=0.001)


def test_centrality_of_star_graph_and_isolated_edge(spark):
    edges = [(1, 2), (2, 1), (1, 3), (4, 1), (4, 4), (8, 2**40)]
    result_df = term_centrality(
        make_df(spark, edges, "term_id long, next_term_id long"), damping=0.5
    )
    term_ids, degrees, scores = zip(*sorted(result_df.collect()))
    assert (term_ids, degrees) == ((1, 2, 3, 4, 8, 2**40), (3, 1, 1, 1, 1, 1))
    assert scores == pytest.approx(
        [15 / 54, 7 / 54, 7 / 54, 7 / 54, 1 / 6, 1 / 6], rel=0.001
    )


def newton_probabilities(x_train, y_train, x_test, penalty=0.00005):
    """Fit dense logistic regression to its optimum with Newton's method and return test probabilities."""
    x_train, x_test = (np.hstack([x, np.ones((len(x), 1))]) for x in (x_train, x_test))
    n_classes = y_train.shape[1]
    n_features = x_train.shape[1]
    weight_decay = np.tile([2 * penalty] * (n_features - 1) + [0], n_classes)
    weights = np.zeros(n_classes * n_features)

    def predict_proba(x):
        exp_logits = np.exp(x @ weights.reshape(n_classes, n_features).T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(30):
        probabilities = predict_proba(x_train)
        gradient = ((probabilities - y_train).T @ x_train).ravel() / len(
            x_train
        ) + weight_decay * weights
        covariances = (np.diag(row) - np.outer(row, row) for row in probabilities)
        sample_hessians = (
            np.kron(cov, np.outer(row, row)) for cov, row in zip(covariances, x_train)
        )
        hessian = sum(sample_hessians) / len(x_train) + np.diag(weight_decay + 1e-9)
        weights -= np.linalg.solve(hessian, gradient)
    assert np.linalg.norm(gradient) < 1e-10
    return predict_proba(x_test)


def test_logistic_probabilities_match_newton_reference(spark, awkward_dir):
    doc_ids, _, vectors = compute_dense_tfidf(
        fetch_sql_rows(awkward_dir, "FROM matrix_cells")
    )
    category_by_doc = dict(
        fetch_sql_rows(awkward_dir, f"WITH {sql.CELLS_CTE} FROM categories")
    )
    train_mask = np.array(
        [doc_id in category_by_doc and doc_id % 5 != 0 for doc_id in doc_ids]
    )
    categories, labels = np.unique(
        [category_by_doc[doc] for doc in doc_ids[train_mask]], return_inverse=True
    )
    expected = newton_probabilities(
        vectors[train_mask], np.eye(len(categories))[labels], vectors[~train_mask]
    )
    result_df = models.logistic_categories(spark, awkward_dir)
    result_pdf = pivot_to_pandas(result_df, "doc_id", "category", "probability")
    assert result_pdf.index.tolist() == doc_ids[~train_mask].tolist()
    assert result_pdf.columns.tolist() == categories.tolist()
    np.testing.assert_allclose(result_pdf, expected, atol=0.02)
    np.testing.assert_allclose(result_pdf.sum(axis=1), 1)


def test_logistic_fit_with_strong_regularisation_and_imbalanced_classes(spark):
    cells = generate_topic_cells(n_docs=12)
    labels = [0, 1, 2, 0, 1, 0, 0, 1, 0, 0, 0, 0]
    categories_df = make_df(
        spark, enumerate(map(str, labels)), "doc_id long, category string"
    )
    matrix_df = make_df(spark, cells)
    vectors = compute_dense_tfidf(cells)[2]
    model = fit_logistic(
        matrix_df, categories_df, idf_per_term(matrix_df), penalty=0.05
    )
    expected = newton_probabilities(vectors, np.eye(3)[labels], vectors, penalty=0.05)
    result_pdf = pivot_to_pandas(
        model.probabilities(matrix_df), "doc_id", "category", "probability"
    )
    np.testing.assert_allclose(result_pdf, expected, atol=0.01)


def test_classifiers_learn_synthetic_topics_and_saved_model_scores_new_documents(
    spark, tmp_path
):
    inputs = {
        "counts": "".join(
            f"{term} {doc + 1}\t{freq}\n" for term, doc, freq in generate_topic_cells()
        ),
        "docs": "".join(f"theme{doc % 3}.{doc}\n" for doc in range(300)),
        "new": "205 900\t1\n207 900\t2\n777777 900\t9\n777777 901\t1\n",
    }
    counts_path, docs_path, new_counts_path = (
        f"{write_files(tmp_path, inputs)}/{name}" for name in inputs
    )
    for command, n_evaluated in (("cross-validate", 300), ("train-classifier", 60)):
        assert (
            main(
                [
                    command,
                    counts_path,
                    f"{tmp_path}/{command}",
                    "--doc-dictionary",
                    docs_path,
                ]
            )
            == 0
        )
        assert to_multiset(
            spark.read.parquet(f"{tmp_path}/{command}/accuracy")
        ) == to_multiset([(n_evaluated, 1.0)])
        diagonal = [(f"theme{n}", f"theme{n}", n_evaluated // 3) for n in range(3)]
        assert to_multiset(
            spark.read.parquet(f"{tmp_path}/{command}/confusion")
        ) == to_multiset(diagonal)

    model_path = f"{tmp_path}/train-classifier/model"
    assert (
        main(["classify", new_counts_path, f"{tmp_path}/out", "--model", model_path])
        == 0
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/out/probabilities").where(
        "probability > 0.3"
    )
    assert to_multiset(predictions_df.select("doc_id", "category")) == to_multiset(
        [(900, "theme2")]
    )


def test_classifiers_with_one_or_no_labelled_documents(spark, tmp_path):
    matrix_df = make_df(spark, [(1, 1, 1), (2, 2, 1)])
    one_label_df, no_labels_df = (
        make_df(spark, rows, "doc_dictionary") for rows in ([(1, "a.1")], [])
    )
    bayes_df = modelling.evaluate_naive_bayes(
        matrix_df, one_label_df, f"{tmp_path}/bayes"
    )
    assert to_multiset(bayes_df) == to_multiset([(1, 1, "a", None, None)])
    nearest_centroid_df = modelling.suggest_categories(
        matrix_df, no_labels_df, f"{tmp_path}/nearest"
    )
    assert to_multiset(nearest_centroid_df) == to_multiset(
        [(1, None, None, None), (2, None, None, None)]
    )
    logistic_df = modelling.train_classifier(
        matrix_df, one_label_df, f"{tmp_path}/logistic"
    )
    assert to_multiset(logistic_df) == to_multiset([(2, "a", 1.0)])


def test_topic_model_recovers_synthetic_topics(spark):
    topics = fit_topics(make_df(spark, generate_topic_cells()), k=3)
    terms_pdf = pivot_to_pandas(topics.terms, "term_id", "topic", "probability")
    dominant_topic = pivot_to_pandas(
        topics.documents, "doc_id", "topic", "probability"
    ).idxmax(axis=1)
    contingency = Counter(zip(dominant_topic.index % 3, dominant_topic))
    assert (
        sorted(contingency.values()) == [100, 100, 100]
        and dominant_topic.nunique() == 3
    )
    for true_topic, predicted_topic in contingency:
        assert (
            terms_pdf.loc[
                100 * true_topic : 100 * true_topic + 99, predicted_topic
            ].sum()
            > 0.6
        )


def test_topic_model_returns_valid_distributions_on_edge_case_data(spark, awkward_dir):
    result_pdf = models.topic_model(spark, awkward_dir).toPandas()
    doc_ids = fetch_sql_rows(
        awkward_dir, "SELECT DISTINCT doc_id FROM matrix_cells WHERE doc_id NOT NULL"
    )
    assert (result_pdf.probability > 0).all() and result_pdf.doc_id.nunique() == len(
        doc_ids
    )
    terms_pdf = result_pdf[result_pdf.kind == "term"]
    np.testing.assert_allclose(terms_pdf.groupby("topic").probability.sum(), [1] * 5)
    np.testing.assert_allclose(result_pdf.groupby("doc_id").probability.sum(), 1)


def test_terms_with_similar_contexts_have_nearest_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_PROBES_AT_ONCE", 1)
    monkeypatch.setattr(embeddings, "_CANDIDATES_AT_ONCE", 20)
    rng, isolated_terms = Random(6), [61]
    lexicon = make_lexicon(spark, terms=[f"t{n}" for n in range(1, 63)])
    sequences = [
        *(rng.choices(range(1 + n % 3, 61, 3), k=8) for n in range(600)),
        isolated_terms,
    ]
    lines = [
        ("a/1", n, " ".join(f"t{term}" for term in terms))
        for n, terms in enumerate(sequences)
    ]
    corpus_df = make_df(spark, lines, "article_lines")
    embeddings_df = embeddings.fit_term_embeddings(corpus_df, lexicon, dimensions=4)
    vectors = np.array([row.vector for row in sorted(embeddings_df.collect())])
    np.testing.assert_allclose(
        np.linalg.norm(vectors, axis=1), [1] * 60 + [0], rtol=1e-6
    )

    related_df = embeddings.find_related_terms(
        embeddings_df, make_df(spark, [(1,), (2,), (99,)], "term_id long")
    )
    cosines = vectors @ vectors.T - np.eye(61)
    assert related_df.count() == 10
    for term_id, rank, related_term_id, cosine in related_df.collect():
        assert related_term_id % 3 == term_id % 3
        assert cosine == pytest.approx(np.sort(cosines[term_id - 1])[-rank])


def test_related_search_terms_on_edge_case_data(spark, awkward_dir):
    rows = models.related_search_terms(spark, awkward_dir).collect()
    assert rows and all(
        row.term_id != row.searched_term_id and row.cosine > 0 for row in rows
    )
    assert len({(row.searched_term_id, row.rank) for row in rows}) == len(rows)
