"""Streaming jobs that consume article lines.

None of them uses a watermark: late-arriving lines are counted unless their own timestamps exclude
them, so results do not depend on arrival order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termloom.operators.corpus import (
    select_article_lines,
    deduplicate_lines,
    filter_visible,
    with_doc_key,
)
from termloom.operators.counting import term_document_matrix
from termloom.operators.lexicon import Lexicon
from termloom.operators.search import search_terms
from termloom.operators.trends import daily_term_counts, sliding_term_counts
from termloom.operators.words import explode_terms
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.scratch import checkpoint
from termloom.sources import storage
from termloom.sources.stored_tables import AppendTable, CountTable
from termloom.sources.tables import SCHEMAS
from termloom.streaming.base import (
    StreamJob,
    TableStreamJob,
    append_stateful,
    current_batch_id,
)


class CorpusIngest(StreamJob):
    """Ingests the lines of visible files into a table, deduplicating redelivered lines."""

    _SCHEMA = (
        "path string, line_no long, category string, doc_key string, text string, "
        "written_at timestamp"
    )

    def current(self) -> DataFrame:
        """Return the ingested lines as ``(path, line_no, category, doc_key, text, written_at)``."""
        return self.spark.read.schema(self._SCHEMA).parquet(
            storage.literal(f"{self.folder}/lines")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Streaming dropDuplicates has no map-side combine, so a hot key would overload one task.
        # Salting first limits that task to one copy per salt. The state stores keys, not text.
        salted = (
            filter_visible(stream)
            .drop("loaded_at")
            .withColumn("salt", F.spark_partition_id() % 1024)
        )
        partially_deduplicated = salted.dropDuplicates(
            ["path", "line_no", "salt"]
        ).drop("salt")
        lines = with_doc_key(deduplicate_lines(partially_deduplicated))
        return lines.writeStream.format("parquet").option(
            "path", f"{self.folder}/lines"
        )


class MatrixStream(TableStreamJob):
    """Maintains the count matrix incrementally. Each batch stores only its own count deltas."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.matrix = CountTable(
            spark, f"{folder}/matrix", SCHEMAS["matrix_cells"], ["term_id", "doc_id"]
        )

    def current(self) -> DataFrame:
        """Return the count matrix as ``(term_id, doc_id, freq)``."""
        return self.matrix.read()

    def _apply(self, batch: DataFrame, label: str) -> None:
        # A task buffers the cells of all its lines, so it must not get a whole input split. With a
        # document dictionary too large to broadcast, the join already repartitions the lines.
        if self.lexicon.documents.fits_broadcast:
            batch = batch.hint("rebalance", "path")
        self.matrix.append(term_document_matrix(batch, self.lexicon), label)


class DocumentFrequencyStream(TableStreamJob):
    """Maintains document frequencies, storing the total document count under a null term."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.frequencies = CountTable(
            spark, f"{folder}/frequencies", "term_id long, doc_freq long", ["term_id"]
        )

    def current(self) -> DataFrame:
        """Return the document frequency and IDF of each term as ``(term_id, doc_freq, idf)``."""
        doc_freqs = self.frequencies.read()
        n_docs = doc_freqs.filter("term_id IS NULL").agg(F.sum("doc_freq")).scalar()
        terms = doc_freqs.filter("term_id IS NOT NULL")
        return terms.withColumn("idf", F.log(n_docs / F.col("doc_freq")))

    def _prepare(self, stream: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines a long document's duplicates map-side.
        # A pair is new if it has appeared in only one batch. The batch id is typed as a timestamp
        # to stay compatible with checkpoints whose state stores batch timestamps.
        lines = select_article_lines(stream).withColumn(
            "batch", F.timestamp_micros(current_batch_id())
        )
        occurrences = explode_terms(lines, self.lexicon).selectExpr(
            "doc_key", "stack(2, term_id, NULL) AS term_id", "batch"
        )
        pairs = occurrences.groupBy("doc_key", "term_id")
        return pairs.agg(F.expr("min(batch) = max(batch) AS is_new"))

    def _apply(self, batch: DataFrame, label: str) -> None:
        increments = (
            batch.filter("is_new")
            .groupBy("term_id")
            .agg(F.count("*").alias("doc_freq"))
        )
        append_stateful(self.frequencies, increments, label)


class WindowedCountsStream(TableStreamJob):
    """Counts terms over sliding ``written_at`` windows, one starting at every UTC midnight.

    Lines with a missing timestamp, or loaded more than ``max_delay_hours`` after they were
    written, are quarantined in :attr:`set_aside` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        days: int = 7,
        max_delay_hours: int = 24,
    ):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.days = days
        self.max_delay_hours = max_delay_hours
        self.set_aside = AppendTable(
            spark, f"{folder}/set_aside", SCHEMAS["article_lines"]
        )
        self.daily = CountTable(
            spark,
            f"{folder}/daily",
            "day date, term_id long, freq long",
            ["day", "term_id"],
        )

    def current(self) -> DataFrame:
        """Return the term counts per window as ``(window_start, term_id, freq)``."""
        return sliding_term_counts(self.daily.read(), self.days)

    def _apply(self, batch: DataFrame, label: str) -> None:
        delay_micros = F.unix_micros("loaded_at") - F.unix_micros("written_at")
        on_time = F.coalesce(
            delay_micros <= self.max_delay_hours * 3_600_000_000, F.lit(False)
        )
        lines = filter_visible(batch)
        self.set_aside.append(lines.filter(~on_time), label)
        self.daily.append(daily_term_counts(lines.filter(on_time), self.lexicon), label)


class SearchAlertStream(TableStreamJob):
    """Emits one alert per search and document, in the first batch where all search terms match.

    The state stores only the search terms seen per document, so the searches bound its row size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lexicon: Lexicon, searches: DataFrame
    ):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        terms = search_terms(searches, lexicon)
        term_counts = terms.groupBy("search_id").agg(F.count("*").alias("n_needed"))
        self.wanted = checkpoint_lookup_table(
            join_lookup(terms, term_counts, "search_id")
        )
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            "search_id long, doc_key string",
            bucket_by="doc_key",
        )

    def current(self) -> DataFrame:
        """Return the alerts emitted so far as ``(search_id, doc_key)``."""
        return self.alerts.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        terms = explode_terms(select_article_lines(stream), self.lexicon)
        matched_terms = join_lookup(terms, self.wanted, "term_id", "left_semi")
        return matched_terms.groupBy("doc_key").agg(
            F.collect_set("term_id").alias("term_ids")
        )

    def _apply(self, batch: DataFrame, label: str) -> None:
        documents = checkpoint(batch)
        doc_terms = documents.select("doc_key", F.explode("term_ids").alias("term_id"))
        grouped = join_lookup(doc_terms, self.wanted, "term_id").groupBy(
            "search_id", "doc_key", "n_needed"
        )
        matches = grouped.count().filter("count = n_needed").select(self.alerts.columns)
        existing_alerts = self.alerts.read_matching(
            documents.select("doc_key"), ["doc_key"]
        )
        self.alerts.append(
            matches.join(existing_alerts, self.alerts.columns, "left_anti"), label
        )
