"""Exact token statistics from a histogram of document lengths, built in one pass over the corpus.

A corpus of T tokens has at most sqrt(2T) distinct lengths. Totals, quantiles and truncation losses
are all derived from the histogram's suffix sums, without tokenizing again.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.tokenizing import token_count
from termloom.plans.ordering import number_rows
from termloom.plans.scratch import checkpoint_with_metrics


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(length, documents)``, the row count for each ``text`` length in tokens.

    Null and empty texts have length 0, texts are never truncated, duplicate rows are each counted,
    and other columns are ignored. Histograms of several corpora can be unioned before calling
    :func:`length_profile`.
    """
    length = token_count(docs.sparkSession, "text", tokenizer_path).alias("length")
    return docs.select(length).groupBy("length").agg(F.count("*").alias("documents"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Return cumulative statistics for each distinct ``length`` (no rows for an empty corpus).

    - ``documents``: the number of documents of exactly that length.
    - ``documents_at_least`` and ``tokens_at_least``: suffix sums over that length and longer ones.
    - ``quantile``: the fraction of documents of at most that length.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to that length.
    - ``total_documents`` and ``total_tokens``: corpus totals.
    """
    merged = histogram.groupBy("length").agg(F.sum("documents").alias("documents"))
    counts, totals = checkpoint_with_metrics(
        merged.withColumn("tokens", F.col("length") * F.col("documents")),
        total_documents=F.sum("documents"),
        total_tokens=F.sum("tokens"),
    )
    suffix_sum_columns = {
        "documents_at_least": "documents",
        "tokens_at_least": "tokens",
    }
    cumulative = number_rows(counts, [F.desc("length")], "place", suffix_sum_columns)
    cumulative = cumulative.withColumns(
        {name: F.lit(n or 0).cast("long") for name, n in totals.items()}
    )
    return cumulative.selectExpr(
        "length",
        "documents",
        *suffix_sum_columns,
        "(total_documents - documents_at_least + documents) / total_documents AS quantile",
        "total_tokens - tokens_at_least + length * documents_at_least AS truncated_tokens",
        *totals,
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return ``(share, length)``, the smallest length that covers each fraction of documents."""
    exact_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    exploded = profile.withColumn("share", F.explode(exact_probabilities))
    candidates = exploded.filter(
        "documents_at_least - documents <= (1 - share) * total_documents"
    )
    return candidates.groupBy(F.col("share").cast("double")).agg(
        F.min("length").alias("length")
    )


def truncation_losses(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, documents_cut, tokens_kept, tokens_lost)`` per context limit."""
    exploded = profile.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        F.expr(
            "max(if(length > context_limit, documents_at_least, 0)) AS documents_cut"
        ),
        F.expr("max(if(length > context_limit, tokens_at_least, 0)) AS their_tokens"),
    )
    tokens_lost = F.expr("their_tokens - context_limit * documents_cut")
    tokens_kept = F.col("total_tokens") - tokens_lost
    return over_limit.select(
        "context_limit",
        "documents_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
