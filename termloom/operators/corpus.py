"""Filter corpus files and map them to documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.paths import category_from_path, doc_key_from_path, is_hidden

RESERVED_FOLDERS = ("_ignore",)


def filter_visible(lines: DataFrame) -> DataFrame:
    """Keep rows whose path has no segment starting with an underscore or a dot."""
    return lines.filter(~is_hidden("path"))


def exclude_directories(
    lines: DataFrame, dir_names: Sequence[str] = RESERVED_FOLDERS
) -> DataFrame:
    """Drop rows whose file's immediate parent directory is in ``dir_names``."""
    return lines.filter(~category_from_path("path").isin(list(dir_names)))


def with_doc_key(lines: DataFrame) -> DataFrame:
    """Add ``category`` and ``doc_key``. Files with the same key belong to the same document."""
    return lines.withColumns(
        {"category": category_from_path("path"), "doc_key": doc_key_from_path("path")}
    )


def select_article_lines(lines: DataFrame) -> DataFrame:
    """Return lines from non-hidden files, with their ``category`` and ``doc_key``."""
    return with_doc_key(filter_visible(lines))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``(path, line_no)``. Also supports streaming DataFrames."""
    return lines.dropDuplicates(["path", "line_no"])


def list_files(lines: DataFrame) -> DataFrame:
    """Return ``(path, category, doc_key, is_hidden, n_lines)`` per file, including hidden files."""
    files = lines.groupBy("path").agg(F.count_distinct("line_no").alias("n_lines"))
    hidden = is_hidden("path").alias("is_hidden")
    return with_doc_key(files).select("path", "category", "doc_key", hidden, "n_lines")
