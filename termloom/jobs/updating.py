"""Stored corpora, matrices and dictionaries that support incremental batch updates.

Each update is a single atomic, idempotent table commit: an interruption leaves either the old
state or the new. Large tables are hash-bucketed, and an update reads only the affected buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import changes as change_feed
from termloom.operators.changes import CELL_KEY_COLUMNS
from termloom.operators.corpus import deduplicate_lines
from termloom.operators.counting import sum_cells, term_document_matrix
from termloom.operators.dictionaries import find_unlisted_documents
from termloom.operators.lexicon import Lexicon
from termloom.plans.joins import checkpoint_lookup_table
from termloom.plans.scratch import checkpoint
from termloom.sources.layouts import COUNTS
from termloom.sources.saved_text import screen
from termloom.sources.stored_tables import AppendTable, KeyedTable
from termloom.sources.tables import SCHEMAS

_INITIAL_LOAD = "initial load"


class StoredCorpus:
    """Corpus lines keyed by path, with the last change applied to each file."""

    _SCHEMA = (
        "path string, line_no long, text string, change_id long, changed_at timestamp"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self._SCHEMA, ["path"], bucket_by="path")

    def initialize(self, lines: DataFrame) -> None:
        """Load deduplicated ``(path, line_no, text)`` rows. No-op if already initialised."""
        initial_lines = deduplicate_lines(
            lines.select("path", "line_no", "text")
        ).selectExpr("*", "bigint(NULL) AS change_id", "timestamp(NULL) AS changed_at")
        self.table.append(initial_lines, _INITIAL_LOAD)

    def apply(self, changes: DataFrame) -> None:
        """Apply file inserts, updates and deletes, ignoring duplicate and stale changes.

        A deleted file leaves a tombstone row with no line, so that an older update arriving in a
        later batch cannot restore it.
        """
        applied = self.table.read_matching(changes.select("path").distinct(), ["path"])
        latest_changes = change_feed.filter_newer_changes(changes, applied)
        self.table.upsert(change_feed.explode_changed_lines(latest_changes))

    def read(self) -> DataFrame:
        """Return ``(path, line_no, text, change_id)``; unchanged files have a null change id."""
        return self.table.read().filter("line_no IS NOT NULL").drop("changed_at")


class StoredMatrix:
    """A count matrix with one row per cell, holding its current and previous counts."""

    _SCHEMA = "term_id long, doc_id long, old_freq long, freq long"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, self._SCHEMA, CELL_KEY_COLUMNS, bucket_by="doc_id"
        )
        versions_schema = "path string, change_id long, changed_at timestamp"
        self.versions = KeyedTable(
            spark, f"{path}/versions", versions_schema, ["path"], bucket_by="path"
        )
        self.rejected = AppendTable(
            spark, f"{path}/rejected", "batch string, line string, reason string"
        )

    def initialize(self, matrix: DataFrame) -> None:
        """Load ``matrix``, summing duplicate cells. No-op if already initialised."""
        self._load(sum_cells(matrix))

    def count(self, lines: DataFrame, lexicon: Lexicon) -> None:
        """Initialise from a corpus by computing its term-document matrix."""
        self._load(term_document_matrix(lines, lexicon))

    def merge(self, lines: DataFrame, batch: str, strict: bool = False) -> None:
        """Add the counts in matrix ``lines``, unless a batch named ``batch`` was already merged.

        Malformed lines go to :attr:`rejected`, or fail a ``strict`` merge.
        """
        if self.table.has(batch):
            return
        validation = screen(lines, COUNTS, strict)
        self.rejected.append(
            validation.rejected.withColumn("batch", F.lit(batch)), batch
        )
        increments = checkpoint_lookup_table(sum_cells(validation.rows))
        existing_cells = self.table.read_matching(increments, CELL_KEY_COLUMNS)
        self.table.upsert(
            change_feed.add_counts(existing_cells, increments.rows), batch
        )

    def refresh(self, lines: DataFrame, changes: DataFrame, lexicon: Lexicon) -> None:
        """Update the matrix to reflect the corpus ``lines`` after applying ``changes``.

        ``lines`` must reflect all earlier changes and may already reflect these. The latest change
        to each file is tracked, so stale changes that arrive late are ignored. That change is
        recorded first and can be reapplied, so an interrupted refresh is safe to retry.
        """
        applied = self.versions.read_matching(
            changes.select("path").distinct(), ["path"]
        )
        latest_changes = checkpoint(
            change_feed.filter_newer_changes(changes, applied, or_equal=True)
        )
        self.versions.upsert(
            latest_changes.select(self.versions.columns).subtract(applied)
        )
        changed_docs, recounted = change_feed.recount_changed_documents(
            lines, latest_changes, lexicon
        )
        existing_cells = self.table.read_matching(changed_docs, ["doc_id"])
        changed_cells = change_feed.compare_cells(existing_cells, recounted).filter(
            "freq != old_freq"
        )
        self.table.upsert(changed_cells, delete_if="freq = 0")

    def read(self) -> DataFrame:
        """Return the current counts as ``(term_id, doc_id, freq)``."""
        return self.table.read().drop("old_freq")

    def read_with_old_counts(self) -> DataFrame:
        """Return ``(term_id, doc_id, old_freq, freq)``; the counts are equal if never updated."""
        return self.table.read()

    def _load(self, cells: DataFrame) -> None:
        self.table.append(cells.withColumn("old_freq", F.col("freq")), _INITIAL_LOAD)


class StoredDocDictionary:
    """An append-only document dictionary, so assigned ids never change."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, SCHEMAS["doc_dictionary"])

    def initialize(self, doc_dictionary: DataFrame) -> None:
        """Load the ``(line_no, doc_key)`` rows. No-op if already initialised."""
        self.table.append(doc_dictionary, _INITIAL_LOAD)

    def extend(self, lines: DataFrame) -> None:
        """Append corpus documents that are not yet in the dictionary."""
        self.table.append(find_unlisted_documents(lines, self.read()))

    def read(self) -> DataFrame:
        """Return the dictionary as ``(line_no, doc_key)``."""
        return self.table.read()
