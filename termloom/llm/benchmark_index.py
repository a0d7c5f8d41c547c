"""Indexes benchmark items as lookup tables of hashed token windows for joining with documents.

Each item has up to three variants (the ``reading`` column): its literal tokens, its template, and
the template of its lowercased text, since names cannot be detected in single-case text. Items with
the same template form a family and share their template variants.

A window common to many items, such as part of a shared instruction, must not fan out to all of
them. Each distinct passage therefore has one owner, the shortest variant that contains it, and one
cue, its rarest window. Cues act as blocking keys: a document is compared only with the variants
whose cues it contains. Passages are single windows, the shortest spans that count as a leak, and
entire variants.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import lower_case
from termloom.llm.documents import map_sliding_windows
from termloom.llm.templates import (
    UNSPACED_SCRIPT_PATTERN,
    is_bound_placeholder,
    is_placeholder,
    to_literal_tokens,
    count_literal_tokens,
    to_spaced_tokens,
    to_template,
    extract_template_values,
)
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table

_CHARACTERS_PER_WORD = 3


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a benchmark item has leaked into a document.

    Windows of ``window`` tokens (or the entire item, if shorter) that match at the same offset form
    an alignment. An alignment is consistent if it maps the item's names and units one-to-one to the
    document's: the number of distinct values on each side must be at least ``min_consistency``
    times the number of distinct pairs. An item matches if consistent alignments cover 80% of its
    tokens or ``min_tokens`` tokens, where three characters of an unspaced script count as one.

    A template made up mostly of placeholders would match by chance, so a match with different
    values also requires ``min_plain_words`` covered tokens that are not placeholders. This does not
    apply to a match with the item's original values.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8
    min_plain_words: int = 4


@dataclass(frozen=True)
class BenchmarkIndex:
    """Three lookup tables and the distinct ``(literal, width)`` shapes of their windows.

    ``readings`` holds the variants as ``(reading, literal, family, n_items, item_id, n_tokens,
    needed)``, and ``cues`` has the columns ``(hash, reading, literal, tokens)``. ``windows`` has
    one row per ``reading`` and ``hash``, even for repetitive items, with the ``item_start``,
    ``pattern`` and ``asked`` values of the first occurrence. Its ``places`` column lists the token
    positions covered by all occurrences, negated for placeholders.
    """

    readings: LookupTable
    windows: LookupTable
    cues: LookupTable
    shapes: list[tuple[bool, int]]


def index_benchmark(benchmark: DataFrame, config: MatchConfig) -> BenchmarkIndex:
    """Index the distinct ``(item_id, text)`` rows that have at least one token."""
    variants = checkpoint_lookup_table(_build_readings(benchmark, config))

    def build_window(start: Column, width: Column) -> Column:
        return F.struct(
            window_hash(F.col("literal"), "tokens", start, width).alias("hash"),
            start.alias("item_start"),
            F.slice("tokens", start, width).alias("pattern"),
            F.slice("values", start, width).alias("asked"),
        )

    windows = variants.rows.select(
        "reading", F.inline(map_sliding_windows("tokens", F.col("width"), build_window))
    )
    shapes = variants.rows.select("literal", "width").distinct().collect()
    return BenchmarkIndex(
        LookupTable(
            variants.rows.drop("tokens", "values", "width"), variants.fits_broadcast
        ),
        checkpoint_lookup_table(_distinct_windows(windows)),
        checkpoint_lookup_table(_select_cues(variants, windows, config)),
        sorted(map(tuple, shapes)) or [(True, config.window)],
    )


def window_hash(literal: Column, tokens: str, start: Column, width: Column) -> Column:
    """Hash a token window with its ``literal`` flag, so literal and template windows never match."""
    return F.xxhash64(literal, F.slice(tokens, start, width))


def collect_union(arrays: Column | str) -> Column:
    """Aggregate ``arrays`` into a single array of their distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _distinct_windows(windows: DataFrame) -> DataFrame:
    def encode_position(token: Column, offset: Column) -> Column:
        return (F.col("item_start") + offset) * F.when(
            is_placeholder(token), -1
        ).otherwise(1)

    merged = windows.groupBy("reading", "hash").agg(
        F.min(F.struct("item_start", "pattern", "asked")).alias("first"),
        collect_union(F.transform("pattern", encode_position)).alias("places"),
    )
    return merged.select("reading", "hash", "first.*", "places")


def _build_readings(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def build_variant(literal: bool, tokens: Column, values: Column) -> Column:
        fields = {"literal": F.lit(literal), "tokens": tokens, "values": values}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_first_position(token: Column, value: Column) -> Column:
        return F.when(
            is_bound_placeholder(token), F.array_position("given", value)
        ).otherwise(0)

    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("text", to_spaced_tokens("text"))
    )
    items = items.withColumns(
        {"template": to_template("text"), "given": extract_template_values("text")}
    )
    lowercased = lower_case(F.col("text"))
    variant_structs = F.array(
        build_variant(True, to_literal_tokens("text"), to_literal_tokens("text")),
        build_variant(False, F.col("template"), F.col("given")),
        build_variant(
            False, to_template(lowercased), extract_template_values(lowercased)
        ),
    )
    family = F.xxhash64(
        "template", F.zip_with("template", "given", find_first_position)
    ).alias("family")
    variants = items.select(
        "item_id", family, F.inline(F.array_distinct(variant_structs))
    )
    n_tokens = F.size("tokens")
    is_distinctive = count_literal_tokens("tokens").between(
        config.min_plain_words, n_tokens - 1
    )
    variants = variants.filter(
        F.when(F.col("literal"), n_tokens > 0).otherwise(is_distinctive)
    )

    first_item = F.min(F.struct(F.isnull("item_id"), "item_id", "values")).alias(
        "first"
    )
    grouped = variants.groupBy("literal", "family", "tokens").agg(
        F.count("*").alias("n_items"), first_item
    )
    unspaced_ratio = (
        F.size(F.filter("tokens", lambda token: token.rlike(UNSPACED_SCRIPT_PATTERN)))
        / n_tokens
    )
    scaled_min_tokens = F.ceil(
        config.min_tokens * (1 + unspaced_ratio * (_CHARACTERS_PER_WORD - 1))
    )
    return grouped.select(
        F.xxhash64("literal", "family", "tokens").alias("reading"),
        *("literal", "family", "n_items", "first.item_id", "tokens", "first.values"),
        n_tokens.alias("n_tokens"),
        F.least(n_tokens, F.lit(config.window)).alias("width"),
        F.least(scaled_min_tokens, F.ceil(n_tokens * 4 / 5))
        .cast("int")
        .alias("needed"),
    )


def _select_cues(
    variants: LookupTable, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    def build_passage(start: Column, n_windows: Column) -> Column:
        passage_windows = F.slice("windows", start, n_windows)
        n_plain_words = count_literal_tokens(
            F.slice("tokens", start, n_windows + F.col("width") - 1)
        )
        return F.struct(
            F.xxhash64(passage_windows.hash).alias("passage"),
            F.array_min(passage_windows).alias("cue"),
            (F.col("literal") | (n_plain_words >= config.min_plain_words)).alias(
                "is_telling"
            ),
        )

    is_generic = count_literal_tokens("pattern") < config.min_plain_words
    scored_window = F.struct(
        "item_start", F.struct(is_generic, "count", "hash", "pattern").alias("window")
    )
    sorted_windows = F.sort_array(F.collect_list(scored_window)).window.alias("windows")
    with_counts = join_lookup(windows, windows.groupBy("hash").count(), "hash")
    rows = join_lookup(
        with_counts.groupBy("reading").agg(sorted_windows),
        variants,
        "reading",
        skewed=False,
    )
    lengths = [F.lit(1), F.expr("greatest(needed - width + 1, 1)"), F.size("windows")]
    passages = F.concat(
        *(
            map_sliding_windows("windows", n_windows, build_passage)
            for n_windows in lengths
        )
    )
    # A variant with names can fail the consistency check, so it cannot represent one without names.
    has_names = F.array_contains("tokens", "<name>").alias("has_names")
    rows = rows.select(
        "reading", "literal", "n_tokens", "item_id", has_names, F.inline(passages)
    )
    owner = F.struct(
        "n_tokens", F.isnull("item_id"), "item_id", "reading", "literal", "cue"
    )
    owners = (
        rows.filter("is_telling")
        .groupBy("passage", "has_names")
        .agg(F.min(owner).alias("it"))
    )
    cues = owners.selectExpr(
        "it.cue.hash", "it.reading", "it.literal", "it.cue.pattern AS tokens"
    )
    return cues.distinct()
