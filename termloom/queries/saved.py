"""Queries that read, validate and write the saved text layouts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs import exporting, loading
from termloom.queries import sql
from termloom.queries.inputs import QueryInputs
from termloom.sources.layouts import COUNTS, PRUNED, TOTALS, WEIGHTS
from termloom.sources.saved_text import read_lines

_LAYOUT_OF_TABLE = {
    "count_lines": COUNTS,
    "pruned_lines": PRUNED,
    "weight_lines": WEIGHTS,
    "total_lines": TOTALS,
}


def matrix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved count matrix into a typed table and flag malformed lines."""
    data = QueryInputs(spark, data_dir)
    load_result = loading.load_matrix(data.table("count_lines"), data.output("matrix"))
    valid_df = load_result.rows.selectExpr(
        "line_id", "true AS is_valid", *COUNTS.columns
    )
    invalid_df = load_result.rejected.selectExpr("line_id", "false AS is_valid")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


MATRIX_SCAN_SQL = f"""
    WITH {sql.SAVED_LINES_CTE}
    SELECT line_id, term_id IS NOT NULL AS is_valid, term_id, doc_id, freq
    FROM count_lines LEFT JOIN saved_counts USING (line_id)"""


def keyed_matrix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the saved pruned matrix; exactly one tab must follow the term."""
    return QueryInputs(spark, data_dir).parsed("pruned_lines", PRUNED)


KEYED_MATRIX_SCAN_SQL = f"""
    WITH {sql.SAVED_LINES_CTE} SELECT line_id, term_id, doc_id, freq FROM saved_pruned"""


def term_totals_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the term totals saved by previous runs."""
    return QueryInputs(spark, data_dir).parsed("total_lines", TOTALS).drop("line_id")


TERM_TOTALS_SCAN_SQL = f"WITH {sql.SAVED_LINES_CTE} FROM saved_totals"


def weights_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved TF and IDF files as 32-bit weights, keeping the last line for each cell."""
    data = QueryInputs(spark, data_dir)
    return loading.load_weights(data.table("weight_lines"), data.output("weights"))


WEIGHTS_SCAN_SQL = f"WITH {sql.SAVED_LINES_CTE} FROM saved_weights"


def merge_saved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum term totals across runs and save the result."""
    data = QueryInputs(spark, data_dir)
    return loading.merge_totals(data.table("total_lines"), data.output("totals"))


MERGE_SAVED_TOTALS_SQL = f"""
    WITH {sql.SAVED_LINES_CTE}
    SELECT term_id, sum(total_freq)::BIGINT AS total_freq, count(DISTINCT run_name) AS n_runs
    FROM saved_totals GROUP BY term_id"""


def join_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the saved TF and IDF weights to the pruned matrix and compute their product."""
    data = QueryInputs(spark, data_dir)
    pruned = data.table("pruned_lines")
    weights = data.table("weight_lines")
    return loading.apply_saved_weights(pruned, weights, data.output("weighted")).drop(
        "freq"
    )


JOIN_WEIGHTS_SQL = f"""
    WITH {sql.SAVED_LINES_CTE}
    SELECT line_id, p.term_id, p.doc_id, t.weight AS tf, i.weight AS idf, tf * idf AS tfidf
    FROM saved_pruned p
    LEFT JOIN (FROM saved_weights WHERE kind = 'tf') t
        ON t.term_id = p.term_id AND t.doc_id IS NOT DISTINCT FROM p.doc_id
    LEFT JOIN (FROM saved_weights WHERE kind = 'idf') i
        ON i.term_id = p.term_id AND i.doc_id IS NOT DISTINCT FROM p.doc_id"""


def validate_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the saved files and return their rejection reasons."""
    data = QueryInputs(spark, data_dir)
    tables = {
        name: (data.table(name), layout) for name, layout in _LAYOUT_OF_TABLE.items()
    }
    invalid_df = loading.quarantine_bad_lines(tables, data.output("quarantine"))
    return invalid_df.select("table_name", "line_id", "reason")


VALIDATE_SAVED_FILES_SQL = f"""
    WITH {sql.SAVED_LINES_CTE} SELECT table_name, line_id, reason FROM judged WHERE reason NOT NULL"""


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the typed matrix in the count, pruned and totals layouts, and return the saved lines."""
    data = QueryInputs(spark, data_dir)
    output_dirs = exporting.export_layouts(data.matrix(), data.output("layouts"))
    layout_dfs = (
        read_lines(spark, output_dir).select(F.lit(layout).alias("layout"), "line")
        for layout, output_dir in output_dirs.items()
    )
    return reduce(lambda acc, df: acc.union(df), layout_dfs)


TEXT_SINK_SQL = """
    WITH spelled AS (SELECT *, coalesce(doc_id::VARCHAR, 'null') AS doc FROM matrix_cells)
    SELECT 'counts' AS layout, term_id || ' ' || doc || chr(9) || freq AS line FROM spelled
    UNION ALL SELECT 'pruned', term_id || chr(9) || doc || ' ' || freq FROM spelled
    UNION ALL SELECT 'totals', term_id || chr(9) || sum(freq) FROM spelled GROUP BY term_id"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the matrix sorted lexicographically by key, to match legacy outputs."""
    data = QueryInputs(spark, data_dir)
    return exporting.export_sorted(data.matrix(), data.output("sorted"))


SORT_BY_KEY_SQL = """
    SELECT row_number() OVER (ORDER BY sort_key, freq) AS pos, sort_key, freq FROM (
        SELECT term_id || ' ' || coalesce(doc_id::VARCHAR, 'null') AS sort_key, freq
        FROM matrix_cells
    )"""


def export_compact_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex terms and documents contiguously and export the matrix in Matrix Market format."""
    data = QueryInputs(spark, data_dir)
    return exporting.export_matrix_market(data.matrix(), data.output("compact"))


EXPORT_COMPACT_MATRIX_SQL = f"""
    WITH {sql.CELLS_CTE}
    SELECT term_id, doc_id, dense_rank() OVER (ORDER BY term_id) AS row_no,
        dense_rank() OVER (ORDER BY doc_id) AS col_no, freq
    FROM cells"""
