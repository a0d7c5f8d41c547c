"""Streaming jobs that process file inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.changes import filter_newer_changes
from termloom.operators.corpus import filter_visible
from termloom.operators.lexicon import Lexicon
from termloom.operators.words import explode_terms
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import checkpoint
from termloom.sources.stored_tables import CountTable, KeyedTable
from termloom.streaming.base import TableStreamJob

_VERSION_COLUMNS = ["path", "change_id", "changed_at"]


class ChangedTotalsStream(TableStreamJob):
    """Incrementally maintains term totals, handling out-of-order file updates and deletes.

    Per-file term counts are stored so they can be retracted without the file's previous text. Each
    file also has a row with a null term, which tracks its latest change even if it is empty or deleted.
    """

    _FILES = (
        "path string, change_id long, changed_at timestamp, term_id long, freq long"
    )
    _TOTALS = "term_id long, total_freq long, n_files long"

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.files = KeyedTable(
            spark, f"{folder}/files", self._FILES, ["path"], bucket_by="path"
        )
        self.totals = CountTable(spark, f"{folder}/totals", self._TOTALS, ["term_id"])

    def current(self) -> DataFrame:
        """Return ``(term_id, total_freq, n_files)`` for the files that currently exist."""
        return self.totals.read()

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        stored_df = self.files.read_matching(
            batch_df.select("path").distinct(), ["path"], before=label
        )
        latest_changes_df = checkpoint(
            filter_newer_changes(filter_visible(batch_df), stored_df)
        )
        grouped_terms = explode_terms(latest_changes_df, self.lexicon).groupBy(
            *_VERSION_COLUMNS, "term_id"
        )
        new_counts_df = checkpoint(grouped_terms.agg(F.count("*").alias("freq")))
        old_counts_df = join_lookup(
            stored_df.dropna(), latest_changes_df.select("path"), "path", "left_semi"
        )

        deltas_df = new_counts_df.selectExpr(
            "term_id", "freq", "1L AS sign"
        ).unionByName(old_counts_df.selectExpr("term_id", "freq", "-1L AS sign"))
        agg_exprs = [
            F.expr("sum(sign * freq) AS total_freq"),
            F.expr("sum(sign) AS n_files"),
        ]
        self.totals.append(deltas_df.groupBy("term_id").agg(*agg_exprs), label)
        versions_df = latest_changes_df.select(_VERSION_COLUMNS)
        self.files.upsert(
            new_counts_df.unionByName(versions_df, allowMissingColumns=True), label
        )
