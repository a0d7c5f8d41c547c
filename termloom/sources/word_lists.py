"""Stop word lists and dictionaries stored as UTF-8 text, one entry per line.

Entries are read verbatim, and a dictionary entry's id is its line number. A list may be one file
or a folder of part files, whose lines are numbered consecutively in file name order.
"""

from fnmatch import fnmatchcase

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.errors import TermloomError
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import checkpoint, new_scratch_path
from termloom.sources import storage

# Folder and file name patterns of the word lists bundled with a corpus tree.
SIDECAR_FOLDER = "_ignored"
SIDECAR_FILE_PATTERNS = {
    "stop_words": "stopwords*",
    "term_dictionary": "*.terms",
    "doc_dictionary": "*.docs",
}


def read_numbered_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read the lines at ``path`` as ``(line_no, <column>)``, numbered from 1.

    Large files are still read in parallel: each task numbers its own input split, and offsets
    are derived from the line count of each split.
    """
    split_key = ["_file", "_start"]
    lines = checkpoint(
        spark.read.text(storage.get_readable_path(spark, path)).select(
            F.col("value").alias(column),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    sizes = lines.groupBy(split_key).agg(
        F.count("*").alias("n_lines"), F.max("_id").alias("last_id")
    )
    # Safe to collect: one row per split, no more than Spark itself lists to plan the scan.
    splits = sizes.toArrow().sort_by([(name, "ascending") for name in split_key])
    offsets = pc.subtract(pc.cumulative_sum(splits["n_lines"]), splits["last_id"])
    offsets_df = spark.createDataFrame(
        splits.select(split_key).append_column("_shift", offsets)
    )
    line_no = F.col("_id") + F.col("_shift")
    return join_lookup(lines, offsets_df, split_key).select(
        line_no.alias("line_no"), column
    )


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop word list as distinct ``(term)`` rows."""
    return (
        spark.read.text(storage.get_readable_path(spark, path)).toDF("term").distinct()
    )


def read_term_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary as ``(line_no, term)`` rows."""
    return read_numbered_lines(spark, path, "term")


def read_doc_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a document list as ``(line_no, doc_key)`` rows."""
    return read_numbered_lines(spark, path, "doc_key")


def write_word_list(entries: DataFrame, path: str) -> None:
    """Write the sorted, single-column ``entries`` to one file, one per line in sort order.

    Sorting and writing run in parallel; only the concatenation of the part files is serial.
    """
    spark = entries.sparkSession
    folder = new_scratch_path(spark, "parts")
    entries.write.text(folder, compression="none")
    parts = [
        name for name in storage.list_folder(spark, folder) if name.startswith("part-")
    ]
    storage.concatenate_files(spark, (f"{folder}/{name}" for name in parts), path)


def find_sidecar_file(spark: SparkSession, root: str, list_name: str) -> str:
    """Return the path of the sidecar file for ``list_name`` in the corpus tree at ``root``."""
    folder = f"{root}/{SIDECAR_FOLDER}"
    pattern = SIDECAR_FILE_PATTERNS[list_name]
    names = [
        name
        for name in storage.list_folder(spark, folder)
        if fnmatchcase(name, pattern)
    ]
    if len(names) != 1:
        raise TermloomError(
            f"expected one file {pattern} in {folder}, found {len(names)}"
        )
    return f"{folder}/{names[0]}"
