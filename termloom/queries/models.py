"""Models trained on the matrix and the corpus."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import modelling
from termloom.learning import embeddings
from termloom.operators.search import search_terms
from termloom.operators.weighting import with_term_text
from termloom.queries import sql
from termloom.queries.inputs import QueryInputs


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into five clusters without using their category labels."""
    data = QueryInputs(spark, data_dir)
    return modelling.cluster_matrix(data.matrix(), data.output("clusters"))


def latent_semantic_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term loadings for the top ten latent components of the TF-IDF matrix."""
    data = QueryInputs(spark, data_dir)
    return modelling.reduce_matrix(data.matrix(), data.output("latent"))


def naive_bayes_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cross-validated naive Bayes prediction for every document with a category."""
    data = QueryInputs(spark, data_dir)
    labels = data.table("doc_dictionary")
    return modelling.evaluate_naive_bayes(data.matrix(), labels, data.output("bayes"))


NAIVE_BAYES_CATEGORIES_SQL = f"""
    WITH {sql.CELLS_CTE},
    labelled AS (
        SELECT *, ((doc_id % 5 + 5) % 5)::INT AS fold FROM cells JOIN categories USING (doc_id)
    ),
    training AS (
        SELECT held::INT AS fold, category AS predicted, doc_id, term_id, freq
        FROM labelled JOIN range(5) AS folds(held) ON held <> labelled.fold
    ),
    sizes AS (
        SELECT fold, count(DISTINCT doc_id) AS n, count(DISTINCT term_id) AS v
        FROM training GROUP BY fold
    ),
    classes AS (
        SELECT fold, predicted, ln(count(DISTINCT doc_id) / n) AS prior, sum(freq) + v AS tokens
        FROM training JOIN sizes USING (fold) GROUP BY fold, predicted, n, v
    ),
    seen AS (SELECT fold, predicted, term_id, sum(freq) AS total FROM training GROUP BY ALL),
    known AS (SELECT DISTINCT fold, term_id, true AS is_known FROM training),
    scores AS (
        SELECT doc_id, fold, category, predicted,
            prior + sum(if(is_known, freq * ln((coalesce(total, 0) + 1) / tokens), 0)) AS log_score
        FROM labelled LEFT JOIN classes USING (fold) LEFT JOIN known USING (fold, term_id)
        LEFT JOIN seen USING (fold, predicted, term_id)
        GROUP BY doc_id, fold, category, predicted, prior
    )
    FROM scores
    QUALIFY 1 = row_number() OVER (PARTITION BY doc_id ORDER BY round(log_score, 9) DESC, predicted)
"""


def nearest_centroid_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by nearest centroid to fill in missing labels and detect wrong ones."""
    data = QueryInputs(spark, data_dir)
    labels = data.table("doc_dictionary")
    return modelling.suggest_categories(data.matrix(), labels, data.output("centroids"))


NEAREST_CENTROID_CATEGORIES_SQL = f"""
    WITH {sql.CELLS_CTE},
    centres AS (
        SELECT category AS predicted, term_id,
            sum(w) / sqrt(sum(sum(w) * sum(w)) OVER (PARTITION BY category)) AS c
        FROM unit JOIN categories USING (doc_id) GROUP BY category, term_id
    ),
    cosines AS (
        SELECT doc_id, predicted, sum(w * coalesce(c, 0)) FILTER (predicted NOT NULL) AS cosine
        FROM unit LEFT JOIN (SELECT DISTINCT predicted FROM centres) ON true
        LEFT JOIN centres USING (predicted, term_id) GROUP BY ALL
    )
    SELECT doc_id, category, predicted, cosine FROM cosines LEFT JOIN categories USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(cosine, 9) DESC, predicted) = 1"""


def logistic_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, and return category probabilities for held-out documents."""
    data = QueryInputs(spark, data_dir)
    labels = data.table("doc_dictionary")
    return modelling.train_classifier(data.matrix(), labels, data.output("classifier"))


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic-term and document-topic distributions, distinguished by ``kind``."""
    data = QueryInputs(spark, data_dir)
    term_dictionary = data.table("term_dictionary")
    topics = modelling.learn_topics(
        data.matrix(), term_dictionary, data.output("topics")
    )
    distributions = topics.terms.selectExpr("'term' AS kind", "*").unionByName(
        topics.documents.selectExpr("'document' AS kind", "*"), allowMissingColumns=True
    )
    return distributions.select(
        "kind", "topic", "term_id", "term", "doc_id", "probability"
    )


def term_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a dense embedding for each term from its context terms."""
    data = QueryInputs(spark, data_dir)
    lines = data.table("article_lines")
    return modelling.learn_embeddings(lines, data.lexicon, data.output("embeddings"))


def related_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search term's five nearest neighbours by embedding, for query expansion."""
    data = QueryInputs(spark, data_dir)
    query_terms = search_terms(data.table("saved_searches"), data.lexicon)
    related_terms = embeddings.find_related_terms(
        term_embeddings(spark, data_dir), query_terms
    )
    suggestions = related_terms.toDF("searched_term_id", "rank", "term_id", "cosine")
    return with_term_text(suggestions, data.lexicon.term_dictionary)
