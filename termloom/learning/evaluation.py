"""Classification metrics that compare predicted categories with the true labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return ``(category, predicted, n_docs)`` counts for the labelled documents."""
    labelled = predictions.filter("category IS NOT NULL")
    return labelled.groupBy("category", "predicted").agg(F.count("*").alias("n_docs"))


def accuracy(confusion: DataFrame) -> DataFrame:
    """Compute accuracy from a confusion matrix, as a single ``(n_docs, accuracy)`` row."""
    return confusion.selectExpr(
        "coalesce(sum(n_docs), 0) AS n_docs",
        "try_divide(sum(if(category = predicted, n_docs, 0)), sum(n_docs)) AS accuracy",
    )
