"""Sorting and ranking of terms and cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.statistics import term_totals
from termloom.plans.ordering import number_rows

TOP_TERMS = 10


def frequency_order() -> list[Column]:
    """Return sort columns: descending total, then ascending term id for deterministic ties."""
    return [F.desc("total_freq"), F.asc("term_id")]


def sort_by_frequency(totals: DataFrame) -> DataFrame:
    """Sort ``totals`` from the most to the least frequent term."""
    return totals.orderBy(*frequency_order())


def top_k(totals: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the ``k`` most frequent terms in ``totals`` in ``rank`` order, without a full sort."""
    entry = F.struct(
        F.bitwise_not("total_freq"), "term_id", F.struct(*totals.columns).alias("row")
    )
    top = (
        sort_by_frequency(totals)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
    )
    return top.selectExpr("posexplode(best.row)").selectExpr("pos + 1 AS rank", "col.*")


def top_terms(matrix: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return ``(rank, term_id, total_freq)`` for a matrix's ``k`` most frequent terms."""
    return top_k(term_totals(matrix), k)


def rank_vocabulary(totals: DataFrame) -> DataFrame:
    """Return each term's ``rank`` and the ``cumulative_share`` of all tokens up to that rank."""
    ranked = number_rows(totals, frequency_order(), "rank", {"covered": "total_freq"})
    share = F.try_divide("covered", ranked.agg(F.sum("total_freq")).scalar())
    return ranked.select(
        "rank", "term_id", "total_freq", share.alias("cumulative_share")
    )


def text_key(columns: Sequence[str] = ("term_id", "doc_id")) -> Column:
    """Build a space-separated key of ids formatted as in saved files. It sorts 10 before 2."""
    return F.concat_ws(
        " ", *(F.expr(f"coalesce(string({name}), 'null')") for name in columns)
    )


def sort_by_key(
    df: DataFrame, columns: Sequence[str], as_text: bool = True
) -> DataFrame:
    """Sort ``df`` by its id ``columns``, lexicographically or numerically."""
    return df.orderBy(text_key(columns)) if as_text else df.orderBy(*columns)


def number_by_key(matrix: DataFrame) -> DataFrame:
    """Return ``(pos, sort_key, freq)`` per row, numbered by lexicographic key and then by count."""
    keyed = matrix.select(text_key().alias("sort_key"), "freq")
    return number_rows(keyed, ["sort_key", "freq"], "pos").select(
        "pos", "sort_key", "freq"
    )


def assign_dense_ids(cells: DataFrame, id_column: str, output_column: str) -> DataFrame:
    """Return ``(<id_column>, <output_column>)``, numbering the sorted distinct ids from 1 to n."""
    return number_rows(cells.select(id_column).distinct(), [id_column], output_column)
