"""Nearest-centroid classification. Centroids stay in a DataFrame, so they can be of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import round_score
from termloom.operators.vectors import explode_vectors
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint


def compute_category_centroids(labelled: DataFrame) -> DataFrame:
    """Return each category's L2-normalised vector sum as ``(category, term_id, weight)``."""
    entries = explode_vectors(labelled.filter("category IS NOT NULL"))
    sums = checkpoint(
        entries.groupBy("category", "term_id").agg(F.sum("weight").alias("weight"))
    )
    norms = sums.groupBy("category").agg(F.expr("sqrt(sum(weight * weight)) AS norm"))
    with_norms = join_lookup(sums, norms, "category")
    return with_norms.selectExpr("category", "term_id", "weight / norm AS weight")


def predict_nearest_centroid(labelled: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``(doc_id, category, predicted, cosine)``, breaking ties by category byte order."""
    centroid_weights = centroids.selectExpr(
        "term_id", "category AS predicted", "weight AS centre_weight"
    )
    products = join_lookup(
        explode_vectors(labelled), centroid_weights, "term_id"
    ).selectExpr("doc_id", "category", "predicted", "weight * centre_weight AS cosine")
    # Centroids sharing no terms with a document tie at zero, so only the first is a candidate.
    first_category = centroids.agg(F.min("category")).scalar().alias("predicted")
    fallback = labelled.select("doc_id", "category", first_category)
    fallback = fallback.withColumn("cosine", F.expr("if(predicted IS NULL, NULL, 0D)"))
    similarities = products.unionByName(fallback).groupBy(
        "doc_id", "category", "predicted"
    )
    similarities = similarities.agg(F.sum("cosine").alias("cosine"))
    nearest = top_per_group(
        similarities, "doc_id", [round_score("cosine").desc(), "predicted"], 1
    )
    return nearest.drop("rank")
