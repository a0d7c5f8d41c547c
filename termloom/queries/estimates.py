"""Approximate statistics computed with sketches."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import sketches
from termloom.queries.inputs import QueryInputs


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per category and for the whole corpus."""
    return sketches.approx_vocabulary_size(QueryInputs(spark, data_dir).corpus())


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's document frequency without building the matrix."""
    data = QueryInputs(spark, data_dir)
    return sketches.approx_document_frequency(data.corpus(), data.lexicon)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of the corpus, with approximate counts."""
    data = QueryInputs(spark, data_dir)
    return sketches.approx_frequent_words(data.corpus(), data.lexicon)


def approx_tfidf_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate TF-IDF quantiles per category to help choose thresholds."""
    data = QueryInputs(spark, data_dir)
    return sketches.approx_tfidf_quantiles(data.cells(), data.categories())
