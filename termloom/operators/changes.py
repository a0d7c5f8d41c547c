"""Apply a change feed of file inserts, updates and deletes to a corpus and its matrix.

A change is ``(change_id, path, deleted, text, changed_at)`` and holds the file's full new contents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import lines_of
from termloom.operators.corpus import select_article_lines
from termloom.operators.counting import count_terms
from termloom.operators.lexicon import Lexicon
from termloom.operators.words import encode_documents, explode_terms
from termloom.plans.joins import LookupTable, join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import checkpoint

CELL_KEY_COLUMNS = ["term_id", "doc_id"]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per path, by timestamp and then id. Deletes have null ``text``."""
    latest_changes = top_per_group(
        changes, "path", [F.desc("changed_at"), F.desc("change_id")], 1
    )
    return latest_changes.selectExpr(
        "path", "change_id", "changed_at", "if(deleted, NULL, text) AS text"
    )


def filter_newer_changes(
    changes: DataFrame, applied: DataFrame, or_equal: bool = False
) -> DataFrame:
    """Filter :func:`get_latest_changes` to changes newer than their path's applied version.

    ``applied`` holds ``(path, changed_at, change_id)``. ``or_equal`` also keeps equal versions.
    """
    version = F.struct("changed_at", "change_id")
    latest_changes = get_latest_changes(changes)
    applied_by_path = applied.filter("change_id IS NOT NULL").groupBy("path")
    applied_versions = applied_by_path.agg(F.max(version).alias("known"))
    supersedes_applied = (
        version >= F.col("known") if or_equal else version > F.col("known")
    )
    is_newer = F.col("known").isNull() | supersedes_applied
    return (
        latest_changes.join(applied_versions, "path", "left")
        .filter(is_newer)
        .drop("known")
    )


def explode_changed_lines(latest_changes: DataFrame) -> DataFrame:
    """Explode each changed file into numbered lines.

    A deleted or empty file produces one row with a null ``line_no``.
    """
    other_columns = [name for name in latest_changes.columns if name != "text"]
    lines = latest_changes.select(
        *other_columns, F.posexplode_outer(lines_of("text")).alias("place", "text")
    )
    return lines.withColumn("line_no", F.expr("place + 1L")).drop("place")


def compare_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(term_id, doc_id, old_freq, freq)`` for cells in either matrix, with 0 if absent."""
    combined = old.selectExpr(
        *CELL_KEY_COLUMNS, "freq AS old_freq", "0L AS freq"
    ).unionByName(new.selectExpr(*CELL_KEY_COLUMNS, "0L AS old_freq", "freq"))
    return combined.groupBy(CELL_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("old_freq", "freq"))
    )


def add_counts(old: DataFrame, increments: DataFrame) -> DataFrame:
    """Sum two matrices, returning ``(term_id, doc_id, old_freq, freq)``."""
    return compare_cells(old, increments).withColumn("freq", F.expr("old_freq + freq"))


def recount_changed_documents(
    lines: DataFrame, latest_changes: DataFrame, lexicon: Lexicon
) -> tuple[LookupTable, DataFrame]:
    """Return the ``doc_id`` and recomputed cells of each document affected by ``latest_changes``.

    Only these documents are tokenised. They are fully recounted from their unchanged files in
    ``lines`` and the new file contents, so reapplying the same changes is idempotent.
    """
    latest_changes = checkpoint(
        encode_documents(select_article_lines(latest_changes), lexicon)
    )
    affected_docs = checkpoint_lookup_table(latest_changes.select("doc_id").distinct())
    unchanged = join_lookup(
        select_article_lines(lines), latest_changes.select("path"), "path", "left_anti"
    )
    unchanged = encode_documents(unchanged, lexicon)
    retained_lines = join_lookup(
        unchanged, affected_docs, "doc_id", "left_semi", match_nulls=True
    )
    texts = retained_lines.select("doc_id", "text").unionByName(
        latest_changes.select("doc_id", "text")
    )
    return affected_docs, count_terms(explode_terms(texts, lexicon))
