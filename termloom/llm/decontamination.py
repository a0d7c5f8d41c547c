"""Detects benchmark questions in documents, even if their numbers, names and units were changed.

Texts are converted to templates, which replace those values with typed placeholders. Windows of
template tokens are joined on their hashes, and a match counts if it binds the question's
placeholders consistently. Name detection depends on context, so windows of literal tokens are
joined the same way. Only DataFrame functions are used. The full corpus scan handles only hashes;
placeholder values are compared only for the candidate documents that it finds.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.benchmark_index import (
    BenchmarkIndex,
    MatchConfig,
    index_benchmark,
    collect_union,
    window_hash,
)
from termloom.llm.documents import with_doc_key, map_sliding_windows
from termloom.llm.line_dedup import match_to_originals
from termloom.llm.templates import (
    is_bound_placeholder,
    to_literal_tokens,
    to_spaced_tokens,
    to_template,
    extract_template_values,
)
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import stage

_SEED_WIDTH = 6
_TOKEN_COLUMNS = {True: "words", False: "template"}


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check each row of ``docs`` for the ``(item_id, text)`` items in ``benchmark``.

    The output columns are ``doc_id``, ``contaminated`` and ``n_items`` matched under ``config``,
    plus the ``item_id``, ``coverage`` (0 to 1) and ``reparameterised`` flag of the best-covered
    item. Ties prefer an unchanged item, then the smallest id. A passage shared by several items is
    attributed to the shortest one.

    An item of any length or script matches wherever its tokens appear consecutively, ignoring case,
    punctuation and spacing. Null and empty texts never match, nor do items with no letter, digit or
    unit symbol. Texts are never truncated, duplicate rows each get a result, other columns are
    ignored, and empty ``docs`` produce an empty result.
    """
    texts = with_doc_key(docs).select("key", "doc.text")
    contaminated = _find_leaked_items(texts, benchmark, config)
    return join_lookup(
        texts.select("key"), contaminated, "key", "left", skewed=False
    ).select(
        "key.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, keeping all columns.

    Line deduplication can remove a question but leave its answer, so a row is also dropped if its
    source document in ``originals`` is contaminated. See :func:`match_to_originals`.
    """
    keyed_docs = with_doc_key(docs)
    if originals is None:
        contaminated = _find_leaked_items(
            keyed_docs.select("key", "doc.text"), benchmark, config
        )
    else:
        shortened = checkpoint_lookup_table(
            match_to_originals(docs, originals).filter("key != origin")
        )
        lineage = shortened.renamed(key="cut").renamed(origin="key")
        source_docs = join_lookup(
            with_doc_key(originals), lineage, "key", "left_semi", skewed=False
        )
        texts = keyed_docs.select("key", "doc.text").union(
            source_docs.select("key", "doc.text")
        )
        matched_keys = _find_leaked_items(texts, benchmark, config).rows.select("key")
        contaminated = matched_keys.union(
            join_lookup(matched_keys, lineage, "key", skewed=False).select("cut")
        )
    return join_lookup(
        keyed_docs, contaminated, "key", "left_anti", skewed=False
    ).select("doc.*")


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    return texts.select("key", to_spaced_tokens("text").alias("text")).select(
        "key",
        to_literal_tokens("text").alias("words"),
        to_template("text").alias("template"),
        extract_template_values("text").alias("values"),
    )


def _hash_token_window(literal: bool, start: Column, width: Column) -> Column:
    return window_hash(F.lit(literal), _TOKEN_COLUMNS[literal], start, width)


def _filter_candidates(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the ``(key, text)`` rows that may contain a cue window from ``index``.

    An eight-token cue at any position contains one of the six-token windows that start at every
    third token, so hashing only these seeds loses no matches. A short cue is its own seed.
    """
    # Shapes are sorted by width, so iterating in reverse leaves the smallest stride for each key.
    strides = {
        (literal, min(width, _SEED_WIDTH)): max(width - _SEED_WIDTH, 0) + 1
        for literal, width in reversed(index.shapes)
    }
    hash_arrays = (
        map_sliding_windows(
            _TOKEN_COLUMNS[literal],
            F.lit(width),
            partial(_hash_token_window, literal),
            stride,
        )
        for (literal, width), stride in strides.items()
    )
    probes = _tokenize_texts(texts).select(
        "key", F.explode(F.concat(*hash_arrays)).alias("hash")
    )
    width = F.least(F.size("tokens"), F.lit(_SEED_WIDTH))
    seeds = map_sliding_windows(
        "tokens", width, partial(window_hash, F.col("literal"), "tokens")
    )
    seeds = index.cues.rows.select(F.explode(seeds).alias("hash")).distinct()
    candidate_keys = (
        join_lookup(probes, seeds, "hash", "left_semi").select("key").distinct()
    )
    return join_lookup(texts, candidate_keys, "key", "left_semi", skewed=False)


def _match_windows(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Join each document's windows to matching windows of the item variants whose cues it contains."""

    def build_window(literal: bool, start: Column, width: Column) -> Column:
        return F.struct(
            _hash_token_window(literal, start, width).alias("hash"),
            start.alias("start"),
            F.when(F.lit(not literal), F.slice("values", start, width)).alias("given"),
        )

    windows = (
        map_sliding_windows(
            _TOKEN_COLUMNS[literal], F.lit(width), partial(build_window, literal)
        )
        for literal, width in index.shapes
    )
    windows = _tokenize_texts(_filter_candidates(texts, index)).select(
        "key", F.inline(F.concat(*windows))
    )
    hits = stage(join_lookup(windows, index.windows, "hash", "left_semi").distinct())
    candidate_pairs = (
        join_lookup(hits, index.cues, "hash").select("key", "reading").distinct()
    )
    item_windows = join_lookup(candidate_pairs, index.windows, "reading")
    return join_lookup(
        item_windows,
        LookupTable(hits, fits_broadcast=False),
        ["key", "hash"],
        skewed=False,
    )


def _score_alignments(matches: DataFrame) -> DataFrame:
    """Compute each alignment's ``consistency``, its ``hashes`` and whether any value ``changed``."""

    def build_binding(token: Column, offset: Column) -> Column:
        plural_pattern = F.when(token == "<unit>", "(?<=..)e?s?$").otherwise("^")
        sides = (
            F.regexp_replace(F.col(side)[offset], plural_pattern, "").alias(side)
            for side in ("asked", "given")
        )
        return F.when(is_bound_placeholder(token), F.struct(*sides))

    alignments = matches.groupBy(
        "key", "reading", F.col("start") - F.col("item_start")
    ).agg(
        F.collect_set("hash").alias("hashes"),
        collect_union(F.array_compact(F.transform("pattern", build_binding))).alias(
            "bindings"
        ),
        F.max(F.isnotnull("given") & (F.col("asked") != F.col("given"))).alias(
            "changed"
        ),
    )
    distinct_counts = (
        F.size(F.array_distinct(f"bindings.{side}")) for side in ("asked", "given")
    )
    consistency = F.coalesce(
        F.try_divide(F.least(*distinct_counts), F.size("bindings")), F.lit(1.0)
    )
    return alignments.withColumn("consistency", consistency)


def _find_leaked_items(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> LookupTable:
    """Return ``(key, n_items, item_id, coverage, reparameterised)`` for each contaminated text."""
    index = index_benchmark(benchmark, config)
    alignments = _score_alignments(_match_windows(texts, index))
    windows = (
        alignments.filter(F.col("consistency") >= config.min_consistency)
        .select("key", "reading", "changed", F.explode("hashes").alias("hash"))
        .groupBy("key", "reading", "hash")
        .agg(F.min("changed").alias("changed"))
    )
    covered_positions = (
        join_lookup(windows, index.windows, ["reading", "hash"])
        .groupBy("key", "reading")
        .agg(
            collect_union("places").alias("covers"),
            F.max("changed").alias("reparameterised"),
        )
    )
    is_distinctive = (
        F.size(F.filter("covers", lambda position: position > 0))
        >= config.min_plain_words
    )
    matches = join_lookup(covered_positions, index.readings, "reading")
    matches = matches.filter(
        (F.size("covers") >= F.col("needed")) & (F.col("literal") | is_distinctive)
    )
    matches = matches.withColumn("coverage", F.size("covers") / F.col("n_tokens"))

    sort_key = F.expr(
        "struct(-coverage, reparameterised, item_id IS NULL, item_id, coverage)"
    )
    # A template match counts its entire family, which already includes any literal matches.
    n_items = F.expr(
        "greatest(max(if(literal, 0, n_items)), sum(if(literal, n_items, 0)))"
    )
    families = matches.groupBy("key", "family").agg(
        n_items.alias("n"), F.min(sort_key).alias("best")
    )
    summary = families.groupBy("key").agg(
        F.sum("n").alias("n_items"), F.min("best").alias("best")
    )
    return checkpoint_lookup_table(
        summary.select(
            "key", "n_items", "best.item_id", "best.coverage", "best.reparameterised"
        )
    )
