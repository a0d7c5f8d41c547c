"""Input DataFrames shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from termloom.operators.categories import document_categories
from termloom.operators.counting import prepare_listed_cells
from termloom.operators.lexicon import Lexicon
from termloom.plans.scratch import new_scratch_path
from termloom.sources.layouts import Layout, select_valid_lines, parse_lines
from termloom.sources.tables import Archive


class QueryInputs(Archive):
    """An archive with accessors for common query inputs and output paths."""

    @cached_property
    def lexicon(self) -> Lexicon:
        """The stop words, term dictionary and document dictionary."""
        return Lexicon(
            *map(self.table, ("stop_words", "term_dictionary", "doc_dictionary"))
        )

    def matrix(self) -> DataFrame:
        """Return the typed count matrix as stored."""
        return self.table("matrix_cells")

    def cells(self) -> DataFrame:
        """Return matrix cells with a non-null ``doc_id``, summing the counts of duplicates."""
        return prepare_listed_cells(self.matrix())

    def categories(self) -> DataFrame:
        """Return document categories as ``(doc_id, category)`` rows."""
        return document_categories(self.table("doc_dictionary"))

    def parsed(self, table_name: str, layout: Layout) -> DataFrame:
        """Parse a table of saved text lines and return the valid rows."""
        return select_valid_lines(parse_lines(self.table(table_name), layout))

    def output(self, label: str) -> str:
        """Return an unused path in the shared scratch directory for a job's output."""
        return new_scratch_path(self.spark, label)
