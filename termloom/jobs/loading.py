"""Jobs that load text files into typed tables, and validate or merge the output of earlier runs."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.errors import MissingWeightsError
from termloom.jobs.output import Output
from termloom.operators import statistics, weighting
from termloom.operators.lexicon import Lexicon, build_entry_ids
from termloom.plans.scratch import checkpoint, stage
from termloom.sources import word_lists
from termloom.sources.corpus import read_corpus
from termloom.sources.layouts import (
    COUNTS,
    PRUNED,
    TOTALS,
    WEIGHTS,
    Layout,
    select_rejected_lines,
    parse_lines,
)
from termloom.sources.saved_text import ValidationResult
from termloom.sources.tables import write_and_count, write_table

log = logging.getLogger(__name__)


def load_corpus(
    spark: SparkSession, root: str, output: str, decompress: bool = False
) -> DataFrame:
    """Load a directory tree of articles into a ``(path, line_no, text)`` table."""
    return Output(spark, output).write_table(read_corpus(spark, root, decompress))


def load_word_lists(
    spark: SparkSession,
    stop_words_path: str,
    terms_path: str,
    documents_path: str,
    output: str,
) -> Lexicon:
    """Load three word lists into deduplicated tables, with each entry's id as ``line_no``."""
    writer = Output(spark, output)
    term_lines = word_lists.read_term_dictionary(spark, terms_path)
    doc_lines = word_lists.read_doc_dictionary(spark, documents_path)
    tables = {
        "stop_words": word_lists.read_stop_words(spark, stop_words_path),
        "term_dictionary": build_entry_ids(term_lines, "term", "line_no"),
        "doc_dictionary": build_entry_ids(doc_lines, "doc_key", "line_no"),
    }
    saved = {
        name: write_table(tables[name], writer.part(f"{name}.parquet"))
        for name in tables
    }
    writer.finish()
    return Lexicon(**saved)


def load_matrix(
    lines: DataFrame, output: str, strict: bool = False
) -> ValidationResult:
    """Load the valid lines of a count or pruned matrix into a typed table."""
    writer = Output(lines.sparkSession, output)
    validation = writer.screen(lines, COUNTS, strict)
    return replace(validation, rows=writer.write_table(validation.rows))


def load_weights(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Load ``(line_id, kind, line)`` weights into a table, keeping the latest per kind and cell."""
    writer = Output(lines.sparkSession, output)
    return writer.write_table(
        weighting.get_latest_weights(writer.screen(lines, WEIGHTS, strict).rows)
    )


def merge_totals(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Sum ``(run_name, line)`` totals across runs and write them as ``term_id<TAB>total``."""
    writer = Output(lines.sparkSession, output)
    merged = checkpoint(
        statistics.merge_totals(writer.screen(lines, TOTALS, strict).rows)
    )
    writer.write_text(merged, TOTALS)
    return merged


def apply_saved_weights(
    pruned: DataFrame, weights: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Join saved TF and IDF weights to a pruned matrix and write their product as a table.

    Cells with a missing weight are also written to ``_unweighted``, or fail a ``strict`` job.
    """
    writer = Output(pruned.sparkSession, output)
    cells = writer.screen(pruned, PRUNED, strict, "rejected_cells").rows
    valid_weights = writer.screen(weights, WEIGHTS, strict, "rejected_weights").rows
    joined = weighting.join_weights(cells, valid_weights)
    is_unweighted = "tf IS NULL OR idf IS NULL"
    if strict:
        joined = stage(joined)
        if n_missing := (missing := joined.filter(is_unweighted)).count():
            raise MissingWeightsError(
                f"{n_missing} cells lack a weight, such as {missing.first()}"
            )
        return writer.write_table(joined)

    joined = writer.write_table(joined, finish=False)
    if n_missing := write_and_count(
        joined.filter(is_unweighted), writer.side("unweighted")
    ):
        log.warning(
            "%d cells lack a weight, see %s", n_missing, writer.side("unweighted")
        )
    writer.finish()
    return joined


def quarantine_bad_lines(
    tables: Mapping[str, tuple[DataFrame, Layout]], output: str
) -> DataFrame:
    """Write each malformed line verbatim, with its ``table_name`` in ``tables`` and the reason."""
    rejected_dfs = [
        select_rejected_lines(parse_lines(lines, layout), layout).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, (lines, layout) in tables.items()
    ]
    rejected = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rejected_dfs
    )
    return Output(rejected.sparkSession, output).write_table(rejected)
