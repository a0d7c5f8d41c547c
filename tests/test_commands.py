"""End-to-end tests for CLI commands outside the main pipeline, run on the edge-case dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.cli.main import main
from termloom.queries import core, matrix, models, retrieval, sql, streams, upkeep
from termloom.sources.tables import SCHEMAS
from tests.support import (
    assert_same_table,
    run_sql,
    read_saved_lines,
    settings,
    fetch_sql_rows,
)

TERM_ARGS = "--stop-words {stop_words} --term-dictionary {term_dictionary}"
DOC_ARGS = "--doc-dictionary {doc_dictionary}"
STATE_EXPORT_ARGS = "{out}/state --export {out}/result"

DOCUMENTS_WITH_VECTORS_SQL = f"WITH {sql.CELLS_CTE} SELECT DISTINCT doc_id FROM unit"

# Command -> (argument template, output table path, reference SQL for a subset of its columns).
COMMAND_CASES = {
    "query": ("{archive} {out} --name corpus_size", "", matrix.CORPUS_SIZE_SQL),
    "table-tfidf": ("{documents} {out}", "", core.TABLE_CORPUS_TFIDF_SQL),
    "load-matrix": (
        "{count_lines} {out}",
        "",
        f"WITH {sql.SAVED_LINES_CTE} SELECT line_id, term_id, doc_id, freq FROM saved_counts",
    ),
    "merge": (
        f"{{count_lines}} {STATE_EXPORT_ARGS} --batch first",
        "result",
        f"WITH {sql.SAVED_LINES_CTE} SELECT DISTINCT term_id, doc_id FROM saved_counts",
    ),
    "apply-changes": (
        f"{{article_lines}} {STATE_EXPORT_ARGS} --changes {{file_changes}}",
        "result",
        upkeep.APPLY_FILE_CHANGES_SQL,
    ),
    "refresh": (
        f"{{article_lines}} {STATE_EXPORT_ARGS} {TERM_ARGS} {DOC_ARGS} --changes {{file_changes}}",
        "result",
        upkeep.REFRESH_TERM_DOCUMENT_MATRIX_SQL,
    ),
    "extend-dictionary": (
        f"{{article_lines}} {STATE_EXPORT_ARGS} {DOC_ARGS}",
        "result",
        f"""FROM doc_dictionary
        UNION SELECT doc_id, doc_key FROM ({upkeep.EXTEND_DOC_DICTIONARY_SQL})""",
    ),
    "migrate": (
        f"{{article_lines}} {{out}} {TERM_ARGS} --matrix {{matrix_cells}}",
        "",
        upkeep.MIGRATE_MATRIX_VOCABULARY_SQL,
    ),
    "summarise": (
        f"{{article_lines}} {{out}} {TERM_ARGS}",
        "",
        retrieval.ARTICLE_SUMMARIES_SQL,
    ),
    "find-phrases": (
        "{article_lines} {out} --searches {saved_searches} --context 5",
        "",
        retrieval.PHRASE_CONCORDANCE_SQL,
    ),
    "cluster": ("{matrix_cells} {out} --k 3", "documents", DOCUMENTS_WITH_VECTORS_SQL),
    "reduce": ("{matrix_cells} {out} --k 2", "documents", DOCUMENTS_WITH_VECTORS_SQL),
    "topics": (
        "{matrix_cells} {out} --k 1 --term-dictionary {term_dictionary}",
        "documents",
        f"WITH {sql.CELLS_CTE} SELECT DISTINCT doc_id, 1::DOUBLE AS probability FROM cells",
    ),
    "suggest-categories": (
        f"{{matrix_cells}} {{out}} {DOC_ARGS}",
        "predictions",
        models.NEAREST_CENTROID_CATEGORIES_SQL,
    ),
    "stream-ingest": (
        f"{{article_lines}} {STATE_EXPORT_ARGS}",
        "result",
        streams.STREAM_CORPUS_INGEST_SQL,
    ),
    "stream-count": (
        f"{{article_lines}} {STATE_EXPORT_ARGS} {TERM_ARGS} {DOC_ARGS}",
        "result",
        streams.STREAM_TERM_DOCUMENT_MATRIX_SQL,
    ),
    "stream-prune": (
        f"{{matrix_cells}} {STATE_EXPORT_ARGS}",
        "result",
        streams.STREAM_PRUNE_RARE_TERMS_SQL,
    ),
    "stream-idf": (
        f"{{article_lines}} {STATE_EXPORT_ARGS} {TERM_ARGS} --files-per-batch 2",
        "result",
        streams.STREAM_DOCUMENT_FREQUENCY_SQL,
    ),
    "stream-windows": (
        f"{{article_lines}} {STATE_EXPORT_ARGS} {TERM_ARGS}",
        "result",
        streams.STREAM_WINDOWED_TERM_COUNTS_SQL,
    ),
    "stream-alerts": (
        f"{{article_lines}} {STATE_EXPORT_ARGS} {TERM_ARGS} --searches {{saved_searches}}",
        "result",
        streams.STREAM_SEARCH_ALERTS_SQL,
    ),
    "stream-totals": (
        f"{{file_changes}} {STATE_EXPORT_ARGS} {TERM_ARGS}",
        "result",
        streams.STREAM_CHANGED_TERM_TOTALS_SQL,
    ),
}


@pytest.fixture(scope="module")
def outputs(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("commands")
    input_paths = {name: f"{awkward_dir}/{name}.parquet" for name in SCHEMAS} | {
        "archive": awkward_dir
    }

    def run_command(command):
        templates = COMMAND_CASES[command][0].split()
        args = [
            template.format(out=output_dir / command, **input_paths)
            for template in templates
        ]
        assert main([command, *args]) == 0
        return output_dir / command

    with settings(spark, {"spark.sql.shuffle.partitions": 2}), ThreadPoolExecutor(
        6
    ) as pool:
        return {command: pool.submit(run_command, command) for command in COMMAND_CASES}


@pytest.mark.parametrize("command", COMMAND_CASES)
def test_command_output_matches_reference_sql(spark, awkward_dir, outputs, command):
    _, table, reference_sql = COMMAND_CASES[command]
    expected = run_sql(awkward_dir, reference_sql)
    output_df = spark.read.parquet(str(outputs[command].result() / table))
    assert_same_table(output_df.select(expected.column_names).toArrow(), expected)


def test_export_sorted_writes_parquet_matrix_in_key_order(spark, awkward_dir, tmp_path):
    assert (
        main(
            ["export-sorted", f"{awkward_dir}/matrix_cells.parquet", f"{tmp_path}/out"]
        )
        == 0
    )
    cells = fetch_sql_rows(awkward_dir, "FROM matrix_cells")
    expected = sorted((f"{term} {doc or 'null'}", freq) for term, doc, freq in cells)
    assert read_saved_lines(tmp_path / "out") == [
        f"{key}\t{freq}" for key, freq in expected
    ]


def test_count_reports_missing_stop_words_option(spark, awkward_dir, tmp_path, caplog):
    assert (
        main(["count", f"{awkward_dir}/article_lines.parquet", f"{tmp_path}/out"]) == 1
    )
    assert "give --stop-words" in caplog.text
