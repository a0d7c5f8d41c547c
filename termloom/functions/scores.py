"""Arithmetic on weights and sparse vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at nine decimal places so that Spark's nondeterministic floating-point summation
# order cannot affect rankings.
SCORE_SCALE = 1e9

_MAX_SCANNED_TERMS = 24


def round_score(score_col: str) -> Column:
    """Round ``score_col`` to the precision used for ranking and threshold comparisons."""
    return F.rint(F.col(score_col) * SCORE_SCALE) / SCORE_SCALE


def shared_term_products(left: Column, right: Column) -> Column:
    """Multiply the weights of each term shared by two ``(term_ids, weights)`` structs.

    A linear scan is fastest when few terms are shared. It becomes quadratic for large overlaps, so
    in that case the vectors are merged as maps.
    """

    def get_weight(vector: Column, term_id: Column) -> Column:
        return F.element_at(
            vector.weights, F.array_position(vector.term_ids, term_id).cast("int")
        )

    shared_ids = F.array_intersect(left.term_ids, right.term_ids)
    scan_products = F.transform(
        shared_ids,
        lambda term_id: get_weight(left, term_id) * get_weight(right, term_id),
    )
    weight_maps = (
        F.map_from_arrays(vector.term_ids, vector.weights) for vector in (left, right)
    )
    map_products = F.map_values(F.map_zip_with(*weight_maps, lambda _, a, b: a * b))
    return F.when(F.size(shared_ids) <= _MAX_SCANNED_TERMS, scan_products).otherwise(
        F.array_compact(map_products)
    )
