"""Lookup tables for the stop list and the term and document dictionaries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import LookupTable, checkpoint_lookup_table


def build_entry_ids(
    dictionary: DataFrame, entry_column: str, id_column: str
) -> DataFrame:
    """Return ``(<entry_column>, <id_column>)``, mapping each entry to its last line number."""
    entries = dictionary.filter(F.col(entry_column).isNotNull())
    return entries.groupBy(entry_column).agg(F.max("line_no").alias(id_column))


@dataclass(frozen=True)
class Lexicon:
    """The word lists of a corpus. Entries match exactly, and stop words take precedence over terms.

    Each lookup table is built and size-checked on first use, and then shared by all operators
    and micro-batches that use this object. A list that none of them needs may be omitted.
    """

    stop_words: DataFrame
    term_dictionary: DataFrame | None = None
    doc_dictionary: DataFrame | None = None

    @cached_property
    def stop_list(self) -> LookupTable:
        """Lookup table of ``(word)`` for every stop word."""
        return checkpoint_lookup_table(
            self.stop_words.selectExpr("term AS word").dropna().distinct()
        )

    @cached_property
    def listed_words(self) -> LookupTable:
        """Lookup table of ``(word, term_id, is_stop)`` for all stop words and dictionary terms."""
        terms = self.term_dictionary.selectExpr(
            "term AS word", "line_no", "false AS is_stop"
        )
        stops = self.stop_words.selectExpr(
            "term AS word", "NULL AS line_no", "true AS is_stop"
        )
        return checkpoint_lookup_table(
            terms.unionByName(stops)
            .filter("word IS NOT NULL")
            .groupBy("word")
            .agg(F.max("line_no").alias("term_id"), F.max("is_stop").alias("is_stop"))
        )

    @cached_property
    def vocabulary(self) -> LookupTable:
        """Lookup table of ``(word, term_id)`` for dictionary terms, excluding stop words."""
        words = self.listed_words
        return LookupTable(
            words.rows.filter("NOT is_stop").drop("is_stop"), words.fits_broadcast
        )

    @cached_property
    def documents(self) -> LookupTable:
        """Lookup table of ``(doc_key, doc_id)`` for every document in the dictionary."""
        return checkpoint_lookup_table(
            build_entry_ids(self.doc_dictionary, "doc_key", "doc_id")
        )
