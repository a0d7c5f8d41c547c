"""Co-occurrence of nearby terms within a line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.text import words_of
from termloom.operators.corpus import filter_visible
from termloom.operators.lexicon import Lexicon
from termloom.operators.words import explode_terms
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import checkpoint


def bigram_collocations(
    lines: DataFrame, lexicon: Lexicon, min_freq: int = 3
) -> DataFrame:
    """Return ``(first_term_id, second_term_id, pair_freq, lift)`` for adjacent terms."""
    words = filter_visible(lines).select(words_of("text").alias("words"))
    bigrams = words.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (first, second)"
    )
    for side in ("first", "second"):
        terms = lexicon.vocabulary.renamed(word=side, term_id=f"{side}_term_id")
        bigrams = join_lookup(bigrams, terms, side)
    bigrams = bigrams.groupBy("first_term_id", "second_term_id")
    pairs = checkpoint(bigrams.agg(F.count("*").alias("pair_freq")))

    frequent = pairs.filter(F.col("pair_freq") >= min_freq)
    for side in ("first", "second"):
        marginals = pairs.groupBy(f"{side}_term_id").agg(
            F.sum("pair_freq").alias(f"as_{side}")
        )
        frequent = join_lookup(frequent, marginals, f"{side}_term_id")
    lift = (
        F.expr("pair_freq / as_first / as_second")
        * pairs.agg(F.sum("pair_freq")).scalar()
    )
    return frequent.select(*pairs.columns, lift.alias("lift"))


def term_neighbours(
    lines: DataFrame, lexicon: Lexicon, reach: int = 1, keep_last: bool = False
) -> DataFrame:
    """Return ``(term_id, next_term_id, distance, copies)`` for each term's next ``reach`` terms.

    Out-of-vocabulary words are skipped, and pairs never span lines. With ``keep_last``, the last
    term of a line gets one row with a null ``next_term_id``. Identical lines are deduplicated and
    counted in ``copies``. The window functions reuse the partitioning from that deduplication.
    """
    texts = filter_visible(lines).groupBy(F.unhex(F.sha2("text", 256)).alias("line"))
    texts = texts.agg(F.any_value("text").alias("text"), F.count("*").alias("copies"))
    line_window = Window.partitionBy("line").orderBy("pos")
    next_terms = F.array(
        *(F.lead("term_id", step + 1).over(line_window) for step in range(reach))
    )
    return (
        explode_terms(texts, lexicon)
        .withColumn("following", next_terms)
        .select(
            "term_id", "copies", F.posexplode("following").alias("step", "next_term_id")
        )
        .filter(F.isnotnull("next_term_id") | (F.col("step") == 0) & keep_last)
        .selectExpr("term_id", "next_term_id", "step + 1 AS distance", "copies")
    )
