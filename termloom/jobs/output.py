"""Manage the output directory of a single job run."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.ranking import sort_by_key
from termloom.sources import storage
from termloom.sources.claims import OutputLock
from termloom.sources.layouts import Layout, format_line
from termloom.sources.saved_text import ValidationResult, read_back, screen, write_lines
from termloom.sources.tables import write_table


class Output:
    """Writer for a new output directory, which is created lazily on the first write.

    An existing path is rejected and left untouched, whether complete, partially written or empty.
    The first write locks the directory, so exactly one of several concurrent jobs writes and the
    others fail. Readers reject the directory until it is committed after the last write.
    """

    def __init__(self, spark: SparkSession, path: str):
        storage.require_absent(spark, path)
        self.spark = spark
        self.path = path

    @cached_property
    def _claim(self) -> OutputLock:
        return OutputLock(self.spark, self.path)

    def part(self, name: str) -> str:
        """Return the path for ``name``. Call :meth:`finish` or write the main output afterwards."""
        self._claim.confirm()
        return f"{self.path}/{name}"

    def side(self, name: str) -> str:
        """Like :meth:`part`, but for a side output, which readers of the directory ignore."""
        return self.part(f"_{name}")

    def finish(self) -> None:
        """Commit the directory, making it available to readers."""
        self._claim.finish()

    def screen(
        self, lines: DataFrame, layout: Layout, strict: bool, name: str = "rejected"
    ) -> ValidationResult:
        """Parse ``lines``. Malformed lines go to a side output, or fail a ``strict`` job."""
        return self.keep_rejected(screen(lines, layout, strict), name)

    def keep_rejected(
        self, validation: ValidationResult, name: str = "rejected"
    ) -> ValidationResult:
        """Write any rejected lines to a side output."""
        if validation.n_rejected:
            validation.rejected.write.parquet(self.side(name))
        return validation

    def write_lines(self, lines: DataFrame) -> None:
        """Write a single text column as the main output."""
        write_lines(lines, self._claim)

    def write_text(self, rows: DataFrame, layout: Layout) -> None:
        """Write the main output as text."""
        self.write_lines(rows.select(format_line(layout)))

    def write_matrix(self, matrix: DataFrame, layout: Layout, sort: bool) -> DataFrame:
        """Write a matrix as text, in lexicographic key order if ``sort``, and read it back."""
        self.write_text(
            sort_by_key(matrix, ["term_id", "doc_id"]) if sort else matrix, layout
        )
        return read_back(self.spark, self.path, layout)

    def write_table(self, rows: DataFrame, finish: bool = True) -> DataFrame:
        """Write the main output as Parquet and return the saved table."""
        with self._claim.writing():
            saved = write_table(rows, self.path, mode="append")
        if finish:
            self.finish()
        return saved

    def write_last_part(self, rows: DataFrame, name: str) -> DataFrame:
        """Write output ``name`` as Parquet, commit the directory and return the saved table."""
        saved = write_table(rows, self.part(name))
        self.finish()
        return saved
