"""Deduplicate passages across the corpus using sliding windows of lines.

Uses only built-in DataFrame functions. Windows are shuffled as 128-bit hashes, and document text is
shuffled only if the table of ranges to remove is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.documents import with_doc_key, map_sliding_windows
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import stage

_WHITESPACE = " \t\r\x0b\x0c"
_WINDOW_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate passages, returning ``(doc_id, text, n_lines, n_removed, removed)`` per row.

    A window is ``window_size`` consecutive non-blank lines, compared after trimming whitespace.
    Its first occurrence, ordered by ``doc_id`` and then position in the text, is kept. Lines covered
    by any later occurrence are removed and listed in ``removed`` as merged, zero-based
    ``(first, last)`` ranges. Every distinct non-blank line is therefore kept at least once.

    Null or empty texts, and texts shorter than a window, are returned unchanged. Null ids sort
    last. Texts that share an id are ordered by hash, and rows with the same id and text are treated
    as one document and get the same result. Long texts are never truncated, other columns are
    ignored regardless of name, and empty input produces an empty result.
    """
    return _strip_duplicate_lines(docs, window_size).select(
        "doc.doc_id", "text", "n_lines", "n_removed", "removed"
    )


def deduplicate_document_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return all columns of ``docs``, with ``text`` deduplicated as in :func:`remove_repeated_lines`.

    Documents that lose all their non-blank lines are dropped. Those that had none are kept.
    """
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(f"[^{_WHITESPACE}\n]")
    updated_doc = F.col("doc").withField("text", F.col("text")).alias("doc")
    return (
        _strip_duplicate_lines(docs, window_size)
        .filter(should_keep)
        .select(updated_doc)
        .select("doc.*")
    )


def match_to_originals(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``(key, origin)``, mapping the key of each document to the key of its original.

    An original matches if it has the same id and contains all of the document's lines. An exact
    text match is preferred. Documents with a null id, a null text or no match are omitted.
    """

    def hash_lines(df: DataFrame, key_col: str, hashes_col: str) -> DataFrame:
        hashes = F.array_distinct(
            F.transform(F.split("doc.text", "\n"), lambda line: F.xxhash64(line))
        )
        return with_doc_key(df).select(
            "doc.doc_id", F.col("key").alias(key_col), hashes.alias(hashes_col)
        )

    originals_lookup = LookupTable(
        hash_lines(originals, "origin", "before").distinct(), fits_broadcast=False
    )
    pairs = join_lookup(
        hash_lines(docs, "key", "after").distinct(),
        originals_lookup,
        "doc_id",
        skewed=False,
    )
    best_match = F.min(
        F.struct(F.col("key") != F.col("origin"), "origin")
    ).origin.alias("origin")
    return (
        pairs.filter(F.size(F.array_except("after", "before")) == 0)
        .groupBy("key")
        .agg(best_match)
    )


def _strip_duplicate_lines(docs: DataFrame, window_size: int) -> DataFrame:
    keyed_docs = with_doc_key(docs)
    ranges = checkpoint_lookup_table(
        _find_duplicate_ranges(stage(_hash_line_windows(keyed_docs, window_size)))
    )
    keyed_docs = join_lookup(keyed_docs, ranges, "key", "left", skewed=False).select(
        "doc",
        F.split("doc.text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.last - span.first + 1
    )
    retained_slices = F.zip_with(
        F.array_prepend("removed.last", -1),
        F.array_append("removed.first", n_lines),
        lambda prev_last, next_first: F.slice(
            "lines", prev_last + 2, next_first - prev_last - 1
        ),
    )
    deduplicated_text = F.array_join(F.flatten(retained_slices), "\n")
    return keyed_docs.select(
        "doc",
        F.when(F.size("removed") > 0, deduplicated_text)
        .otherwise(F.col("doc.text"))
        .alias("text"),
        n_lines.alias("n_lines"),
        n_removed.alias("n_removed"),
        "removed",
    )


def _hash_line_windows(keyed_docs: DataFrame, window_size: int) -> DataFrame:
    """Return the line range and hash of each window as ``(key, first, last, high, low)``."""

    def index_line(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("at"), F.btrim(line, F.lit(_WHITESPACE)).alias("content")
        )

    def hash_window(start: Column, width: Column) -> Column:
        contents = F.slice("lines", start, width).content
        return F.struct(
            F.element_at("lines", start).at.alias("first"),
            F.element_at("lines", start + width - 1).at.alias("last"),
            *(
                F.xxhash64(F.lit(hash_col), contents).alias(hash_col)
                for hash_col in _WINDOW_HASH_COLUMNS
            ),
        )

    indexed_lines = F.transform(F.split("doc.text", "\n"), index_line)
    lines = keyed_docs.select(
        "key", F.filter(indexed_lines, lambda line: line.content != "").alias("lines")
    )
    return lines.select(
        "key", F.inline(map_sliding_windows("lines", F.lit(window_size), hash_window))
    )


def _find_duplicate_ranges(windows: DataFrame) -> DataFrame:
    """Return ``(key, removed)`` for documents that contain a duplicate of an earlier window."""
    position = F.struct("key", "first")
    occurrences = windows.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("origin"), F.count("*").alias("n")
    )
    repeated_hashes = checkpoint_lookup_table(occurrences.filter("n > 1").drop("n"))
    duplicates = join_lookup(windows, repeated_hashes, _WINDOW_HASH_COLUMNS).filter(
        position != F.col("origin")
    )
    spans = F.sort_array(F.collect_set(F.struct("first", "last")))
    spans_by_doc = duplicates.groupBy("key").agg(spans.alias("spans"))
    return spans_by_doc.select("key", _merge_spans(F.col("spans")).alias("removed"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``, which must be sorted windows of equal size."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right.first > left.last + 1, F.lit(True))

    return F.zip_with(
        F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span)),
        F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1))),
        lambda start_span, end_span: F.struct(
            start_span.first.alias("first"), end_span.last.alias("last")
        ),
    )
