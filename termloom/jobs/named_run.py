"""Run pruning, top terms and TF-IDF as one job on a count matrix keyed by document name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.jobs.output import Output
from termloom.operators import ranking, weighting
from termloom.operators.pruning import MIN_TOTAL
from termloom.plans.joins import join_lookup
from termloom.plans.ordering import number_rows
from termloom.sources.layouts import COUNTS, PRUNED, TFIDF, TOTALS
from termloom.sources.saved_text import write_text


def run_named_matrix(
    lines: DataFrame,
    output: str,
    min_total: int = MIN_TOTAL,
    k: int = ranking.TOP_TERMS,
    strict: bool = False,
) -> DataFrame:
    """Write ``pruned``, ``top_terms`` and ``tfidf`` directories from ``term_id name freq`` lines.

    Names are read verbatim, so ``07``, ``7`` and ``null`` are three distinct documents. Both
    matrices share a single sort: lexicographically by term and name, then by count.

    Returns ``(stage, pos, term_id, doc_name, freq, tfidf)`` for each output line, where ``pos`` is
    its position within the stage. For top terms, ``freq`` is the total frequency.
    """
    writer = Output(lines.sparkSession, output)
    matrix = writer.screen(lines, COUNTS.with_named_documents(), strict).rows
    frequent_terms = weighting.build_frequent_term_lookup(matrix, min_total)
    pruned = join_lookup(matrix, frequent_terms, "term_id", "left_semi")
    weights = weighting.with_tfidf(
        weighting.with_tf_and_idf(matrix, pruned, frequent_terms)
    )
    sort_keys = [F.col("term_id").cast("string"), "doc_id", "freq"]
    cells = number_rows(weights.select(*COUNTS.columns, "tfidf"), sort_keys, "pos")
    top_terms = ranking.top_k(frequent_terms.rows, k)

    write_text(cells, writer.part("pruned"), PRUNED)
    write_text(top_terms, writer.part("top_terms"), TOTALS)
    write_text(cells, writer.part("tfidf"), TFIDF)
    writer.finish()

    cell_columns = ["pos", "term_id", "doc_id AS doc_name", "freq"]
    return (
        cells.selectExpr("'pruned' AS stage", *cell_columns, "float(NULL) AS tfidf")
        .union(
            top_terms.selectExpr(
                "'top_terms'", "rank", "term_id", "NULL", "total_freq", "NULL"
            )
        )
        .union(cells.selectExpr("'tfidf'", *cell_columns, "tfidf"))
    )
