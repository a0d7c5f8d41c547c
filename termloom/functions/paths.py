"""Derive document metadata from file paths relative to the corpus root."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_from_path(path: str) -> Column:
    """Return the name of the file's parent directory."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def doc_key_from_path(path: str) -> Column:
    """Build a key from the category and the file name up to its first dot, e.g. ``trade.017``."""
    file_name = F.substring_index(path, "/", -1)
    return F.concat(
        category_from_path(path), F.lit("."), F.substring_index(file_name, ".", 1)
    )


def is_hidden(path: Column | str) -> Column:
    """Check whether any path segment starts with an underscore or a dot."""
    return F.rlike(path, F.lit("(?:^|/)[_.]"))
