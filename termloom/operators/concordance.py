"""Exact phrase search with keyword-in-context (KWIC) snippets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import with_optimizer_barrier
from termloom.functions.text import has_token, tokens_of, normalize_token, words_of
from termloom.operators.corpus import filter_visible
from termloom.plans.joins import join_lookup, checkpoint_lookup_table

CONTEXT_WORDS = 5

_STARTS_PER_PASSAGE = 32


def concordance(
    lines: DataFrame, searches: DataFrame, context: int = CONTEXT_WORDS
) -> DataFrame:
    """Return ``(search_id, path, line_no, pos, snippet)`` for each phrase match within a line.

    Stop words and out-of-vocabulary words are included, and matches may overlap. ``pos`` is the
    1-based position of the first matched word in its line. ``snippet`` holds the original tokens,
    with up to ``context`` words on either side. Searches without words return no matches, and
    matches from duplicate lines are deduplicated.

    Each word is joined to the phrases on their first word, and the rest is compared within the row.
    The corpus is scanned once, and if the searches can be broadcast, only matches are shuffled.
    """
    valid_searches = searches.filter(has_token("text")).select(
        "search_id", words_of("text").alias("phrase")
    )
    phrases = checkpoint_lookup_table(
        valid_searches.withColumn("word", F.col("phrase")[0])
    )
    max_phrase_length = phrases.rows.agg(F.max(F.size("phrase"))).first()[0] or 1
    stride = max(_STARTS_PER_PASSAGE, max_phrase_length)

    passages = _split_into_passages(
        filter_visible(lines), stride, stride + max_phrase_length - 1, context
    )
    candidates = passages.select(
        "*", F.posexplode(F.slice("words", 1, stride)).alias("at", "word")
    )
    matches = join_lookup(candidates, phrases, "word").filter(
        "slice(words, at + 1, size(phrase)) = phrase"
    )

    match_offset = F.col("lead_in") + F.col("at")
    snippet_offset = F.greatest(match_offset - context, F.lit(0))
    snippet_tokens = F.slice(
        "tokens",
        snippet_offset + 1,
        match_offset - snippet_offset + F.size("phrase") + context,
    )
    return matches.select(
        "search_id",
        "path",
        "line_no",
        F.expr("offset + at + 1 AS pos"),
        F.array_join(snippet_tokens, " ").alias("snippet"),
    ).distinct()


def _split_into_passages(
    lines: DataFrame, stride: int, window_size: int, context: int
) -> DataFrame:
    """Split lines into sliding windows of ``window_size`` words, starting every ``stride`` words.

    ``words`` holds the normalised window at ``offset``. ``tokens`` holds its original tokens, plus
    ``lead_in`` tokens of left context and up to ``context`` tokens of right context. This keeps the
    size of each exploded word's row independent of the line length.
    """

    def build_passage(offset: Column) -> Column:
        left_context = F.least(offset, F.lit(context))
        return F.struct(
            offset.alias("offset"),
            left_context.alias("lead_in"),
            F.slice(
                "line", offset - left_context + 1, left_context + window_size + context
            ).alias("tokens"),
            F.transform(
                F.slice("line", offset + 1, window_size),
                lambda token: normalize_token(token),
            ).alias("words"),
        )

    tokenised = lines.select(
        "path", "line_no", with_optimizer_barrier(tokens_of("text")).alias("line")
    )
    offsets = F.sequence(F.lit(0), F.size("line") - 1, F.lit(stride))
    passages = F.inline(F.transform(offsets, build_passage))
    return tokenised.filter("size(line) > 0").select("path", "line_no", passages)
