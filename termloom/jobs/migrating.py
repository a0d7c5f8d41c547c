"""Migrate a count matrix to a new vocabulary without reprocessing its source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.jobs.output import Output
from termloom.operators import dictionaries
from termloom.operators.lexicon import Lexicon
from termloom.operators.pruning import MIN_TOTAL
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.sources.tables import write_table
from termloom.sources.word_lists import write_word_list


def migrate_vocabulary(
    matrix: DataFrame,
    lines: DataFrame,
    lexicon: Lexicon,
    output: str,
    min_total: int = MIN_TOTAL,
) -> DataFrame:
    """Remap ``matrix`` from the ids in ``lexicon`` to a vocabulary built from ``lines``.

    Writes a ``(term_id, doc_id, term, freq)`` table with one row per term and document, summing
    duplicate rows and old ids with the same term text. The new ids are the line numbers of the file
    in ``_dictionary``. Rows whose term text is unknown or has no exact match in the new vocabulary
    are written unchanged to ``_set_aside``. Together, the two tables preserve all counts.
    """
    writer = Output(matrix.sparkSession, output)
    vocabulary = dictionaries.build_term_dictionary(lines, lexicon, min_total)
    id_mapping = checkpoint_lookup_table(
        dictionaries.build_term_id_mapping(lexicon.term_dictionary, vocabulary)
    )
    write_word_list(
        vocabulary.select("term"), f"{writer.side('dictionary')}/dictionary.terms"
    )
    write_table(
        join_lookup(matrix, id_mapping, "term_id", "left_anti"),
        writer.side("set_aside"),
    )
    matched = join_lookup(matrix, id_mapping, "term_id")
    by_cell = matched.groupBy(F.col("new_id").alias("term_id"), "doc_id", "term")
    return writer.write_table(by_cell.agg(F.sum("freq").alias("freq")))
