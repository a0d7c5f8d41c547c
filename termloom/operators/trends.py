"""Term trends by ``written_at``. Days and weeks are in UTC, and undated lines are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.dates import utc_date, utc_week_start
from termloom.operators.corpus import filter_visible
from termloom.operators.lexicon import Lexicon
from termloom.operators.ranking import TOP_TERMS
from termloom.operators.words import explode_terms, explode_words
from termloom.plans.ordering import number_rows, top_per_group


def _filter_dated_lines(lines: DataFrame) -> DataFrame:
    return filter_visible(lines).filter("written_at IS NOT NULL")


def trending_terms(
    lines: DataFrame, lexicon: Lexicon, k: int = TOP_TERMS, min_freq: int = 3
) -> DataFrame:
    """Return each week's top ``k`` terms by ``growth``: (count + 1) / (prior week's count + 1)."""
    weekly = _filter_dated_lines(lines).select(
        utc_week_start("written_at").alias("week_start"), "text"
    )
    counts = explode_terms(weekly, lexicon).groupBy("week_start", "term_id")
    counts = counts.agg(F.count("*").alias("freq"))

    # With one row per term and week, window partitions stay small even for the most frequent terms.
    term_window = Window.partitionBy("term_id").orderBy(F.unix_date("week_start"))
    previous_freq = F.sum("freq").over(term_window.rangeBetween(-7, -7))
    with_previous = counts.withColumn(
        "previous_freq", F.coalesce(previous_freq, F.lit(0))
    )
    with_growth = with_previous.filter(F.col("freq") >= min_freq).withColumn(
        "growth", F.expr("(freq + 1) / (previous_freq + 1)")
    )
    top_terms = top_per_group(
        with_growth, "week_start", [F.desc("growth"), "term_id"], k
    )
    return top_terms.select(
        "week_start", "rank", "term_id", "freq", "previous_freq", "growth"
    )


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Return ``n_words``, ``n_new`` and the cumulative ``vocabulary_size`` per ``written_date``."""
    words = explode_words(
        _filter_dated_lines(lines).select(utc_date("written_at").alias("day"), "text")
    )
    # Grouping sets compute the daily totals and each word's first-seen date in a single pass.
    groups = words.groupingSets([["day"], ["word"]], "day", "word").agg(
        F.min("day").alias("written_date"), F.count("*").alias("freq")
    )
    daily_counts = groups.groupBy("written_date").agg(
        F.expr("sum(freq) FILTER (WHERE word IS NULL) AS n_words"),
        F.count("word").alias("n_new"),
    )
    growth = number_rows(
        daily_counts, ["written_date"], "day_no", {"vocabulary_size": "n_new"}
    )
    return growth.drop("day_no")


def daily_term_counts(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count term occurrences per day, returning ``(day, term_id, freq)``."""
    daily = _filter_dated_lines(lines).select(
        utc_date("written_at").alias("day"), "text"
    )
    return (
        explode_terms(daily, lexicon)
        .groupBy("day", "term_id")
        .agg(F.count("*").alias("freq"))
    )


def sliding_term_counts(daily_counts: DataFrame, days: int = 7) -> DataFrame:
    """Return ``(window_start, term_id, freq)`` for ``days``-day windows starting at each midnight.

    Using daily counts as input replicates one row per day and term instead of every occurrence.
    """
    window_starts = F.explode(
        F.array(*(F.date_sub("day", offset) for offset in range(days)))
    )
    exploded = daily_counts.select(
        window_starts.alias("window_start"), "term_id", "freq"
    )
    return exploded.groupBy("window_start", "term_id").agg(F.sum("freq").alias("freq"))
