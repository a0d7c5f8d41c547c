"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap ``column`` in an optimizer barrier for use in a ``select``.

    Pushing a filter through an ordinary projection inlines the expression, and a copy inlined in a
    lambda is evaluated for every element. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(column))


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, returning zero for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def softmax(values: Column | str) -> Column:
    """Exponentiate a short array of doubles and normalize the result to sum to 1."""
    exps = F.transform(values, lambda value: F.exp(value - F.array_max(values)))
    return F.zip_with(
        exps, F.array_repeat(array_sum(exps), F.size(values)), lambda a, b: a / b
    )
