"""Multinomial logistic regression on TF-IDF vectors, with a model that can be saved for scoring.

MLlib's estimator always optimises over standardised features. With rare terms and an unscaled
penalty, that problem is so ill-conditioned that it needs over ten times as many passes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.errors import ModelTooLargeError
from termloom.functions.arrays import softmax
from termloom.learning.blocks import Block, BlockMatrix, append_scalar_row
from termloom.learning.optimize import minimize
from termloom.learning.term_arrays import TermState
from termloom.operators.vectors import build_unit_vectors
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import checkpoint
from termloom.sources.tables import write_table

# During fitting, the intercepts are stored as the coefficients of this sentinel term id.
_INTERCEPT_TERM_ID = -(2**63)

_TERMS = "term_id long, idf double, coefficients array<double>"
_CATEGORIES_SCHEMA = "place int, category string, intercept double"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: ``(term_id, idf, coefficients)`` and ``(place, category, intercept)``.

    ``place`` is the category's zero-based index into each term's ``coefficients`` array.
    """

    terms: DataFrame
    categories: DataFrame

    def save(self, path: str) -> "LogisticModel":
        """Write both tables under ``path`` and return the saved model."""
        return LogisticModel(
            write_table(self.terms, f"{path}/terms"),
            write_table(self.categories.coalesce(1), f"{path}/categories"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load the model that :meth:`save` wrote under ``path``."""
        return cls(
            spark.read.schema(_TERMS).parquet(f"{path}/terms"),
            spark.read.schema(_CATEGORIES_SCHEMA).parquet(f"{path}/categories"),
        )

    def probabilities(self, cells: DataFrame) -> DataFrame:
        """Return ``(doc_id, category, probability)``, weighting ``cells`` by the model's IDF.

        Out-of-vocabulary terms are ignored, and documents with a zero vector are dropped.
        """
        classes = sorted(self.categories.collect())
        weighted = join_lookup(cells, self.terms, "term_id").withColumn(
            "weight", F.expr("freq * idf")
        )
        norm = "sqrt(sum(weight * weight))"
        logits = [
            F.expr(f"try_divide(sum(weight * coefficients[{index}]), {norm})")
            + intercept
            for index, _, intercept in classes
        ]
        documents = weighted.groupBy("doc_id").agg(
            F.array(*logits).cast("array<double>").alias("logits"),
            F.expr(f"{norm} AS norm"),
        )
        names = F.lit([row.category for row in classes]).cast("array<string>")
        probs = F.inline(F.arrays_zip(names, softmax("logits"))).alias(
            "category", "probability"
        )
        return documents.filter("norm > 0").select("doc_id", probs)


def fit_logistic(
    cells: DataFrame,
    categories: DataFrame,
    idf: DataFrame,
    penalty: float = 0.00005,
    tolerance: float = 0.02,
    max_categories: int = 10_000,
) -> LogisticModel:
    """Minimise mean cross-entropy plus ``penalty`` times the sum of squared coefficients.

    Trains on the documents in ``cells`` that have a label in ``categories``. Features are term
    counts weighted by ``(term_id, idf)`` and L2-normalised. The penalty makes the loss strongly
    convex, so a small gradient guarantees coefficients within ``tolerance`` of the optimum.

    The model has one coefficient per term and category, so more than ``max_categories`` categories
    (for example, from an id column) raise :class:`ModelTooLargeError` before training starts.
    """
    idf_lookup = checkpoint_lookup_table(idf)
    vectors = build_unit_vectors(join_lookup(cells, idf_lookup, "term_id"))
    training = checkpoint(join_lookup(vectors, categories, "doc_id", skewed=False))
    classes = training.groupBy("category").count().limit(max_categories + 1).toArrow()
    if len(classes) > max_categories:
        raise ModelTooLargeError(f"there are more than {max_categories} categories")
    names, class_counts = classes.sort_by("category").columns

    label = (
        F.array_position(
            F.lit(names.to_pylist()).cast("array<string>"), F.col("category")
        )
        - 1
    )
    training = training.select(
        label.alias("label"),
        F.array_append("term_ids", _INTERCEPT_TERM_ID).alias("term_ids"),
        F.array_append("weights", 1.0).alias("weights"),
    )
    with BlockMatrix(training, len(names), "label") as matrix:
        intercepts = _fit(matrix, class_counts.to_numpy(), penalty, tolerance)

    fitted = matrix.terms.table("point")
    terms = join_lookup(idf_lookup.rows, fitted, "term_id", "left").selectExpr(
        "term_id",
        "idf",
        f"coalesce(numbers, array_repeat(0D, {len(names)})) AS coefficients",
    )
    classes = pa.table(
        {"place": np.arange(len(names)), "category": names, "intercept": intercepts}
    )
    return LogisticModel(
        terms, cells.sparkSession.createDataFrame(classes, _CATEGORIES_SCHEMA)
    )


def _fit(
    matrix: BlockMatrix, class_counts: np.ndarray, penalty: float, tolerance: float
) -> np.ndarray:
    """Store the fitted coefficients in the ``point`` array and return the intercepts."""
    n_docs = matrix.n_rows
    priors = class_counts / class_counts.sum()

    def init_state(terms: TermState) -> None:
        is_intercept = terms.ids == _INTERCEPT_TERM_ID
        terms.point = np.outer(np.log(priors), is_intercept)
        terms.decay = 2 * penalty * ~is_intercept
        # Rare terms are correlated with the rest of their document, so floor each term's sum of
        # squares at 1, the squared norm of a whole document.
        mean_squares = np.maximum(terms.sums, 1) / n_docs
        terms.curvature = np.outer(priors * (1 - priors), mean_squares) + terms.decay

    def apply_l2_penalty(terms: TermState) -> np.ndarray:
        terms.gradient = terms.sums[:-1] / n_docs + terms.decay * terms.point
        loss = terms.sums[-1].sum() / n_docs + np.sum(terms.decay * terms.point**2) / 2
        return np.array([loss, np.sum(terms.gradient**2)])

    def evaluate() -> tuple[float, float]:
        matrix.total(_gradient_and_loss, "point", len(class_counts) + 1)
        return tuple(matrix.terms.measure(apply_l2_penalty))

    matrix.total(_column_sums_of_squares, None, 1)
    matrix.terms.change(init_state)
    if len(class_counts) > 1:
        minimize(matrix.terms, evaluate, max_gradient=2 * penalty * tolerance)
    return matrix.terms.measure(
        lambda terms: terms.point @ (terms.ids == _INTERCEPT_TERM_ID)
    )


def _column_sums_of_squares(block: Block, _: None) -> np.ndarray:
    return np.bincount(block.columns, block.weights**2)[np.newaxis]


def _gradient_and_loss(block: Block, coefficients: np.ndarray) -> np.ndarray:
    logits = block.project(coefficients)
    logits -= np.logaddexp.reduce(logits, axis=0)
    one_hot = block.row_ids == np.arange(len(coefficients))[:, np.newaxis]
    return append_scalar_row(
        block.combine(np.exp(logits) - one_hot), -logits[one_hot].sum()
    )
