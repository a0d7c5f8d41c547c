"""Streaming jobs that process matrix cells and serialized matrix lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.pruning import MIN_TOTAL
from termloom.operators.ranking import TOP_TERMS, top_k
from termloom.operators.statistics import term_totals
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.sources.layouts import (
    COUNTS,
    select_rejected_lines,
    select_valid_lines,
    parse_lines,
)
from termloom.sources.stored_tables import AppendTable, CountTable, KeyedTable
from termloom.sources.tables import SCHEMAS
from termloom.streaming.base import TableStreamJob, cached


class PruningStream(TableStreamJob):
    """Buffers each cell until its term's total reaches ``min_total``, then emits it.

    Counts are at least 1, so fewer than ``min_total`` rows are buffered per term. Rows of terms that
    meet the threshold go through a lookup join and are never grouped, however frequent the term is.
    """

    _TERMS = "term_id long, total long, held array<struct<doc_id: long, freq: long>>"

    def __init__(self, spark: SparkSession, folder: str, min_total: int = MIN_TOTAL):
        super().__init__(spark, folder)
        self.min_total = min_total
        self.released = AppendTable(
            spark, f"{folder}/released", SCHEMAS["matrix_cells"]
        )
        self.terms = KeyedTable(spark, f"{folder}/terms", self._TERMS, ["term_id"])

    def current(self) -> DataFrame:
        """Return all ``(term_id, doc_id, freq)`` rows emitted so far."""
        return self.released.read()

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        totals_with_state_df = term_totals(batch_df).join(
            self.terms.read(before=label), "term_id", "left"
        )
        term_lookup = checkpoint_lookup_table(
            totals_with_state_df.selectExpr(
                "term_id", "held", "total_freq + coalesce(total, 0) AS total"
            )
        )
        is_frequent = F.col("total") >= self.min_total
        cells_df = join_lookup(batch_df, term_lookup, "term_id").drop("held")
        cells_df = cells_df.unionByName(
            term_lookup.rows.select("term_id", "total", F.inline("held"))
        )
        self.released.append(cells_df.filter(is_frequent), label)

        buffered_cells = F.collect_list(F.struct("doc_id", "freq")).alias("held")
        pending_terms_df = (
            cells_df.filter(~is_frequent)
            .groupBy("term_id", "total")
            .agg(buffered_cells)
        )
        frequent_terms_df = term_lookup.rows.filter(is_frequent).drop("held")
        self.terms.upsert(
            pending_terms_df.unionByName(frequent_terms_df, allowMissingColumns=True),
            label,
        )


class TopTermsStream(TableStreamJob):
    """Publishes the exact top terms after each batch and writes invalid lines to :attr:`rejected`."""

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_TERMS):
        super().__init__(spark, folder)
        self.k = k
        totals_schema = "term_id long, total_freq long"
        self.rejected = AppendTable(
            spark, f"{folder}/rejected", "line string, reason string"
        )
        # Track the line count so a term stays in the table even if its signed counts sum to zero.
        self.totals = CountTable(
            spark, f"{folder}/totals", f"{totals_schema}, n_lines long", ["term_id"]
        )
        self.top = AppendTable(spark, f"{folder}/top", f"rank int, {totals_schema}")

    def current(self) -> DataFrame:
        """Return the current top terms as ``(rank, term_id, total_freq)``."""
        return self.top.read()

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        agg_exprs = [F.sum("freq").alias("total_freq"), F.count("*").alias("n_lines")]
        with cached(parse_lines(batch_df.select("line"), COUNTS)) as parsed_df:
            self.rejected.append(select_rejected_lines(parsed_df, COUNTS), label)
            self.totals.append(
                select_valid_lines(parsed_df).groupBy("term_id").agg(*agg_exprs), label
            )
        self.top.replace(top_k(self.totals.read(), self.k), label)
