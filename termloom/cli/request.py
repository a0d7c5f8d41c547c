"""Load DataFrames from the paths given on the command line."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.errors import TermloomError
from termloom.operators.lexicon import Lexicon
from termloom.sources import saved_text, storage, word_lists
from termloom.sources.corpus import read_corpus
from termloom.sources.tables import read_table, stream_table

_TEXT_READERS = {
    "article_lines": read_corpus,
    "stop_words": word_lists.read_stop_words,
    "term_dictionary": word_lists.read_term_dictionary,
    "doc_dictionary": word_lists.read_doc_dictionary,
    "matrix_cells": saved_text.read_matrix,
    "count_lines": saved_text.read_lines,
    "pruned_lines": saved_text.read_lines,
    "total_lines": saved_text.read_total_lines,
    "weight_lines": lambda spark, path: saved_text.read_weight_lines(
        spark, f"{path}/_tf", f"{path}/_idf"
    ),
}


class Request:
    """A single command invocation. Inputs may be Parquet tables or, where supported, text."""

    def __init__(self, spark: SparkSession, arguments: Namespace):
        self.spark = spark
        self.arguments = arguments
        self.output = arguments.output

    def read(self, table_name: str, path: str | None = None) -> DataFrame:
        """Read ``path`` (default: the input path) with the schema of ``table_name``."""
        path = path or self.arguments.input
        if table_name in _TEXT_READERS and not storage.is_parquet(self.spark, path):
            return _TEXT_READERS[table_name](self.spark, path)
        return read_table(self.spark, path, table_name)

    def corpus(self) -> DataFrame:
        """Read the input as article lines, from a directory tree or a table."""
        return self.read("article_lines")

    def matrix(self) -> DataFrame:
        """Read the input as a typed matrix, from a table or text in the count or pruned layout."""
        return self.read("matrix_cells")

    def stream(self, table_name: str) -> DataFrame:
        """Stream files from the input directory with the schema of ``table_name``."""
        path = self.arguments.input
        files_per_batch = self.arguments.files_per_batch
        if getattr(self.arguments, "text", False):
            return saved_text.stream_lines(self.spark, path, files_per_batch)
        return stream_table(self.spark, path, table_name, files_per_batch)

    def export(self, read_state: Callable[[], DataFrame]) -> None:
        """Write a stored table's state as plain Parquet if ``--export`` is set."""
        if self.arguments.export:
            read_state().write.parquet(self.arguments.export)

    def list_path(self, name: str) -> str:
        """Return the path given for word list ``name``, or else its sidecar file in the input."""
        try:
            return getattr(self.arguments, name) or word_lists.find_sidecar_file(
                self.spark, self.arguments.input, name
            )
        except TermloomError as error:
            raise TermloomError(f"give --{name.replace('_', '-')}: {error}") from error

    def word_list(self, name: str) -> DataFrame:
        """Read word list ``name`` from a text file or a table."""
        return self.read(name, self.list_path(name))

    def lexicon(self) -> Lexicon:
        """Build a lexicon from the word lists that the command accepts as options."""
        names = [
            name for name in word_lists.SIDECAR_FILE_PATTERNS if name in self.arguments
        ]
        return Lexicon(**{name: self.word_list(name) for name in names})
