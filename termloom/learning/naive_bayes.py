"""Multinomial naive Bayes with add-one smoothing, cross-validated in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import round_score
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint


def cross_validate(
    cells: DataFrame, categories: DataFrame, folds: int = 5
) -> DataFrame:
    """Return ``(doc_id, fold, category, predicted, log_score)`` for every labelled document.

    A document's fold is its id modulo ``folds``, and it is scored by a model trained on the other
    folds. A single aggregation over the cells computes the counts for all models. The counts remain
    DataFrames, so there is no limit on the number of terms or categories.
    """
    fold = F.pmod("doc_id", F.lit(folds)).cast("int")
    labelled = checkpoint(
        join_lookup(cells, categories, "doc_id").withColumn("fold", fold)
    )

    counts = _training_sums(labelled, ["term_id", "category"], "freq", folds)
    by_category = F.map_from_entries(
        F.collect_list(F.struct("category", "freq"))
    ).alias("counts")
    terms = checkpoint_lookup_table(counts.groupBy("fold", "term_id").agg(by_category))
    documents = labelled.selectExpr(
        "doc_id", "fold", "category", "1 AS n_docs"
    ).distinct()
    classes = _class_statistics(
        terms.rows, _training_sums(documents, ["category"], "n_docs", folds)
    )

    # Terms unseen in training get null counts and do not contribute to the sum.
    joined = join_lookup(
        labelled.repartition("doc_id"), terms, ["fold", "term_id"], "left"
    )
    term_log_likelihood = "ln((coalesce(counts[predicted], 0) + 1) / smoothed_tokens)"
    doc_log_likelihood = f"sum(if(counts IS NULL, 0, freq * {term_log_likelihood}))"
    scores = (
        join_lookup(joined, classes, "fold", "left")
        .groupBy("doc_id", "fold", "category", "predicted")
        .agg(F.expr(f"max(log_prior) + {doc_log_likelihood} AS log_score"))
    )
    predictions = top_per_group(
        scores, "doc_id", [round_score("log_score").desc(), "predicted"], 1
    )
    return predictions.drop("rank")


def _training_sums(
    df: DataFrame, keys: list[str], value_col: str, folds: int
) -> DataFrame:
    """Sum ``value_col`` over the other folds per ``fold`` and key, omitting keys they lack."""
    fold_sums = [
        F.expr(f"sum({value_col}) FILTER (WHERE fold != {fold})")
        for fold in range(folds)
    ]
    sums = df.groupBy(keys).agg(F.array(*fold_sums).alias("sums"))
    return sums.select(*keys, F.posexplode("sums").alias("fold", value_col)).dropna(
        subset=value_col
    )


def _class_statistics(terms: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """Return ``(fold, predicted, log_prior, smoothed_tokens)`` per fold and training category."""
    counts = terms.selectExpr(
        "fold", "posexplode(counts) AS (place, category, n_tokens)"
    )
    # Count each term towards the vocabulary size only once, under its first category.
    partial_counts = counts.selectExpr(
        "fold", "category", "n_tokens", "int(place = 0) AS n_terms"
    )
    sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens", "n_terms")]
    partial_counts = partial_counts.unionByName(doc_counts, allowMissingColumns=True)
    classes = partial_counts.groupBy("fold", "category").agg(*sums)
    return classes.selectExpr(
        "fold",
        "category AS predicted",
        "ln(n_docs / sum(n_docs) OVER (PARTITION BY fold)) AS log_prior",
        "n_tokens + sum(n_terms) OVER (PARTITION BY fold) AS smoothed_tokens",
    )
