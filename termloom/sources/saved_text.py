"""Read and write text folders in the supported line layouts."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termloom.errors import BadLinesError
from termloom.plans.scratch import stage
from termloom.sources import storage
from termloom.sources.claims import OutputLock
from termloom.sources.layouts import (
    COUNTS,
    Layout,
    select_rejected_lines,
    format_line,
    select_valid_lines,
    parse_lines,
    split_formatted_line,
)
from termloom.sources.tables import create_stream_reader
from termloom.sources.word_lists import read_numbered_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Typed rows parsed from valid lines, plus the rejected lines and their rejection reasons."""

    rows: DataFrame
    rejected: DataFrame
    n_rejected: int


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files, or folders of text files, as ``(file, line)`` rows."""
    lines = spark.read.text([storage.get_readable_path(spark, path) for path in paths])
    return lines.selectExpr("_metadata.file_path AS file", "value AS line")


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new text files in ``folder`` as ``(line)`` rows."""
    return (
        create_stream_reader(spark, files_per_batch)
        .text(storage.literal(folder))
        .toDF("line")
    )


def read_total_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the totals of multiple runs as ``(file, line, run_name)``, naming runs by folder."""
    folder = F.regexp_replace("file", "/[^/]*$", "")
    return read_lines(spark, *storage.expand_glob(spark, pattern)).withColumn(
        "run_name", folder
    )


def read_weight_lines(spark: SparkSession, tf_path: str, idf_path: str) -> DataFrame:
    """Read TF and IDF files as ``(line_id, kind, line)``, with ids increasing in file order."""
    tf, idf = (
        read_numbered_lines(spark, path, "line").select("line_no", F.lit(kind), "line")
        for kind, path in (("tf", tf_path), ("idf", idf_path))
    )
    return tf.union(idf).toDF("line_id", "kind", "line")


def read_saved(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Parse saved text into typed rows. A malformed line fails the Spark action that reads it."""
    parsed = parse_lines(read_lines(spark, path), layout)
    failure = F.raise_error(
        F.format_string("unreadable line (%s): %s", "reason", "line")
    )
    is_valid = F.when(F.col("reason").isNull(), True).otherwise(failure)
    return parsed.filter(is_valid).select(layout.columns)


def read_back(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read rows just written by :func:`write_text`, skipping the cost of validation."""
    return spark.read.text(storage.literal(path)).select(
        split_formatted_line("value", layout)
    )


def screen(lines: DataFrame, layout: Layout, strict: bool = False) -> ValidationResult:
    """Parse and validate ``lines`` in one pass, separating and counting the malformed ones.

    With ``strict``, any malformed line raises :class:`BadLinesError` instead.
    """
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return _validate_parsed_lines(
        parse_lines(lines, layout).withColumn("line", rejected_line), layout, strict
    )


def validate_and_sum_counts(
    lines: DataFrame, layout: Layout, strict: bool = False
) -> ValidationResult:
    """Validate a matrix like :func:`screen` and aggregate it to ``(term_id, total_freq)``.

    Individual cells are not materialised.
    """
    rejected = F.when(
        F.col("reason").isNotNull(), F.struct(*lines.columns, "reason")
    ).alias("bad")
    sums = parse_lines(lines, layout).groupBy("term_id", rejected)
    sums = sums.agg(F.sum("freq").alias("freq"), F.count("reason").alias("n_bad"))
    duplicate_index = F.explode(F.expr("sequence(1L, greatest(n_bad, 1))"))
    parsed = sums.withColumn("copy", duplicate_index).select("bad.*", "term_id", "freq")
    result = _validate_parsed_lines(parsed, layout, strict)
    return replace(result, rows=result.rows.selectExpr("term_id", "freq AS total_freq"))


def _validate_parsed_lines(
    parsed: DataFrame, layout: Layout, strict: bool
) -> ValidationResult:
    observation = Observation()
    parsed = stage(parsed.observe(observation, F.count("reason").alias("bad")))
    result = ValidationResult(
        select_valid_lines(parsed),
        select_rejected_lines(parsed, layout),
        observation.get["bad"],
    )
    if result.n_rejected and strict:
        line, reason = result.rejected.select("line", "reason").first()
        raise BadLinesError(
            f"{result.n_rejected} bad lines, such as {line!r} ({reason})"
        )
    if result.n_rejected:
        log.warning("set %d bad lines aside", result.n_rejected)
    return result


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(term_id, doc_id, freq)`` in the count or pruned layout, with strict validation."""
    return screen(read_lines(spark, path), COUNTS, strict=True).rows.select(
        COUNTS.columns
    )


def write_text(df: DataFrame, path: str, layout: Layout) -> None:
    """Write ``df`` as UTF-8 part files. Sort order is preserved across files in name order.

    The folder must not exist. If several writers start concurrently, exactly one acquires it.
    """
    write_lines(df.select(format_line(layout)), OutputLock(df.sparkSession, path))


def write_lines(lines: DataFrame, lock: OutputLock) -> None:
    """Write a single text column directly to the locked output folder and mark it finished."""
    with lock.writing():
        lines.write.mode("append").text(lock.path)
    lock.finish()
