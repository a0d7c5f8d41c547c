"""Jobs that fit a model to a matrix. Each writes its tables to subdirectories of its output."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.jobs.output import Output
from termloom.learning import (
    centroids,
    clustering,
    embeddings,
    evaluation,
    naive_bayes,
    svd,
    topics,
)
from termloom.learning.logistic import LogisticModel, fit_logistic
from termloom.operators.categories import document_categories
from termloom.operators.counting import prepare_listed_cells
from termloom.operators.lexicon import Lexicon
from termloom.operators.vectors import document_vectors
from termloom.operators.weighting import idf_per_term, with_term_text
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint
from termloom.sources.tables import write_table

log = logging.getLogger(__name__)


def cluster_matrix(matrix: DataFrame, output: str, k: int = 5) -> DataFrame:
    """Cluster documents by their TF-IDF vectors; write ``centres`` and ``documents``."""
    writer = Output(matrix.sparkSession, output)
    clusters = clustering.cluster_documents(
        document_vectors(prepare_listed_cells(matrix)), k
    )
    clusters.centres.write.parquet(writer.part("centres"))
    return writer.write_last_part(clusters.documents, "documents")


def reduce_matrix(matrix: DataFrame, output: str, k: int = 10) -> DataFrame:
    """Compute the top ``k`` LSA components; write ``loadings`` and ``documents`` coordinates."""
    writer = Output(matrix.sparkSession, output)
    lsa = svd.latent_semantic_analysis(
        document_vectors(prepare_listed_cells(matrix)), k
    )
    lsa.documents.write.parquet(writer.part("documents"))
    return writer.write_last_part(lsa.loadings, "loadings")


def evaluate_naive_bayes(
    matrix: DataFrame, doc_dictionary: DataFrame, output: str, folds: int = 5
) -> DataFrame:
    """Cross-validate naive Bayes; write ``predictions``, ``confusion`` and ``accuracy``."""
    writer = Output(matrix.sparkSession, output)
    categories = document_categories(doc_dictionary)
    predictions = naive_bayes.cross_validate(
        prepare_listed_cells(matrix), categories, folds
    )
    predictions = write_table(predictions, writer.part("predictions"))
    _write_evaluation_report(predictions, writer)
    return predictions


def suggest_categories(
    matrix: DataFrame, doc_dictionary: DataFrame, output: str
) -> DataFrame:
    """Classify documents by nearest category centroid; write ``centres`` and ``predictions``."""
    writer = Output(matrix.sparkSession, output)
    vectors = document_vectors(prepare_listed_cells(matrix))
    categories = document_categories(doc_dictionary)
    labelled = checkpoint(
        join_lookup(vectors, categories, "doc_id", "left", skewed=False)
    )
    centroids_df = write_table(
        centroids.compute_category_centroids(labelled), writer.part("centres")
    )
    return writer.write_last_part(
        centroids.predict_nearest_centroid(labelled, centroids_df), "predictions"
    )


def train_classifier(
    matrix: DataFrame, doc_dictionary: DataFrame, output: str, folds: int = 5
) -> DataFrame:
    """Fit a logistic ``model``; write held-out ``probabilities``, ``confusion`` and ``accuracy``.

    Unlabelled documents and those whose id is divisible by ``folds`` are held out.
    """
    writer = Output(matrix.sparkSession, output)
    cells = prepare_listed_cells(matrix)
    categories = document_categories(doc_dictionary)
    train_labels = categories.filter(F.col("doc_id") % folds != 0)
    model = fit_logistic(cells, train_labels, idf_per_term(cells)).save(
        writer.part("model")
    )

    held_out = join_lookup(cells, train_labels, "doc_id", "left_anti")
    probabilities = write_table(
        model.probabilities(held_out), writer.part("probabilities")
    )
    top_categories = top_per_group(
        probabilities, "doc_id", [F.desc("probability"), "category"], 1
    )
    predictions = top_categories.withColumnRenamed("category", "predicted")
    _write_evaluation_report(
        join_lookup(predictions, categories, "doc_id", skewed=False), writer
    )
    return probabilities


def classify(matrix: DataFrame, model: LogisticModel, output: str) -> DataFrame:
    """Score a matrix with a saved logistic model; write ``probabilities``."""
    writer = Output(matrix.sparkSession, output)
    return writer.write_last_part(
        model.probabilities(prepare_listed_cells(matrix)), "probabilities"
    )


def learn_topics(
    matrix: DataFrame, term_dictionary: DataFrame, output: str, k: int = 5
) -> topics.Topics:
    """Fit a topic model; write each topic's ``terms`` and topic distributions of ``documents``."""
    writer = Output(matrix.sparkSession, output)
    model = topics.fit_topics(prepare_listed_cells(matrix), k)
    return topics.Topics(
        write_table(with_term_text(model.terms, term_dictionary), writer.part("terms")),
        writer.write_last_part(model.documents, "documents"),
    )


def learn_embeddings(
    lines: DataFrame, lexicon: Lexicon, output: str, dimensions: int = 32
) -> DataFrame:
    """Learn a dense embedding for each term from its context; write ``vectors``."""
    writer = Output(lines.sparkSession, output)
    vectors = embeddings.fit_term_embeddings(lines, lexicon, dimensions)
    with_text = with_term_text(vectors, lexicon.term_dictionary).select(
        "term_id", "term", "vector"
    )
    return writer.write_last_part(with_text, "vectors")


def _write_evaluation_report(predictions: DataFrame, writer: Output) -> None:
    confusion = write_table(
        evaluation.confusion_matrix(predictions), writer.part("confusion")
    )
    n_docs, accuracy = writer.write_last_part(
        evaluation.accuracy(confusion), "accuracy"
    ).first()
    log.info("accuracy on %d documents: %s", n_docs, accuracy)
