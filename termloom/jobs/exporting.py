"""Jobs that export a typed matrix, or data derived from it, for downstream jobs and tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.jobs.output import Output
from termloom.operators import dictionaries, ranking, search, statistics, vectors
from termloom.operators.counting import prepare_listed_cells
from termloom.operators.lexicon import Lexicon
from termloom.operators.pruning import MIN_TOTAL
from termloom.plans.joins import join_lookup
from termloom.plans.scratch import checkpoint_with_metrics
from termloom.sources import storage
from termloom.sources.layouts import COUNTS, PRUNED, TOTALS
from termloom.sources.saved_text import write_text
from termloom.sources.tables import write_table
from termloom.sources.word_lists import write_word_list

# Header line of a Matrix Market file holding an integer matrix in coordinate format.
MATRIX_MARKET_BANNER = "%%MatrixMarket matrix coordinate integer general"


def export_layouts(matrix: DataFrame, output: str) -> dict[str, str]:
    """Write a matrix as text under ``counts``, ``pruned`` and ``totals``, and return the paths."""
    output_dir = Output(matrix.sparkSession, output)
    paths = {name: output_dir.part(name) for name in ("counts", "pruned", "totals")}
    write_text(matrix, paths["counts"], COUNTS)
    write_text(matrix, paths["pruned"], PRUNED)
    write_text(statistics.term_totals(matrix), paths["totals"], TOTALS)
    output_dir.finish()
    return paths


def export_sorted(matrix: DataFrame, output: str) -> DataFrame:
    """Write a count matrix sorted lexicographically by key, for comparison with older outputs."""
    output_dir = Output(matrix.sparkSession, output)
    numbered_cells = ranking.number_by_key(matrix)
    output_dir.write_lines(numbered_cells.select(F.concat_ws("\t", "sort_key", "freq")))
    return numbered_cells


def export_ranked_totals(matrix: DataFrame, output: str) -> DataFrame:
    """Write ``term_id<TAB>total`` for every term, in descending order of frequency."""
    output_dir = Output(matrix.sparkSession, output)
    ranked_terms = ranking.rank_vocabulary(statistics.term_totals(matrix))
    output_dir.write_text(ranking.sort_by_frequency(ranked_terms), TOTALS)
    return ranked_terms


def export_matrix_market(matrix: DataFrame, output: str) -> DataFrame:
    """Write the listed cells in Matrix Market coordinate format, with contiguous indices.

    Concatenate the files under ``matrix`` in name order to get the Matrix Market file. The ``rows``
    and ``columns`` tables map the new indices back to term and document ids.
    """
    output_dir = Output(matrix.sparkSession, output)
    cells = prepare_listed_cells(matrix)
    row_index = write_table(
        ranking.assign_dense_ids(cells, "term_id", "row_no"), output_dir.part("rows")
    )
    col_index = write_table(
        ranking.assign_dense_ids(cells, "doc_id", "col_no"), output_dir.part("columns")
    )
    indexed_cells, metrics = checkpoint_with_metrics(
        join_lookup(join_lookup(cells, row_index, "term_id"), col_index, "doc_id"),
        rows=F.max("row_no"),
        columns=F.max("col_no"),
        cells=F.count("*"),
    )
    header = f"{MATRIX_MARKET_BANNER}\n{metrics['rows'] or 0} {metrics['columns'] or 0} {metrics['cells']}\n"
    storage.write_small_file(
        output_dir.spark, f"{output}/matrix/header.txt", header.encode()
    )
    lines = indexed_cells.select(F.concat_ws(" ", "row_no", "col_no", "freq"))
    lines.write.mode("append").text(f"{output}/matrix")
    output_dir.finish()
    return indexed_cells.select("term_id", "doc_id", "row_no", "col_no", "freq")


def export_term_dictionary(
    lines: DataFrame, lexicon: Lexicon, output: str, min_total: int = MIN_TOTAL
) -> DataFrame:
    """Build a vocabulary from a corpus and write it to one file, with line numbers as term ids."""
    output_dir = Output(lines.sparkSession, output)
    terms = dictionaries.build_term_dictionary(lines, lexicon, min_total)
    write_word_list(terms.select("term"), output_dir.part("dictionary.terms"))
    output_dir.finish()
    return terms


def export_vectors(matrix: DataFrame, output: str) -> DataFrame:
    """Write every listed document's unit-length TF-IDF vector to a table."""
    output_dir = Output(matrix.sparkSession, output)
    return output_dir.write_table(
        vectors.document_vectors(prepare_listed_cells(matrix))
    )


def export_index(matrix: DataFrame, output: str) -> DataFrame:
    """Write the inverted index of a matrix as a table, with each file sorted by term."""
    output_dir = Output(matrix.sparkSession, output)
    index = search.inverted_index(prepare_listed_cells(matrix))
    return output_dir.write_table(index.sortWithinPartitions("term_id", "block_no"))
