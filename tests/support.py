"""Helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.operators.lexicon import Lexicon
from termloom.sources.tables import SCHEMAS


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples. ``schema`` is a DDL string or an archive table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema="matrix_cells"):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_lexicon(spark, stop_words=(), terms=(), documents=()):
    return Lexicon(
        make_df(spark, enumerate(stop_words, 1), "stop_words"),
        make_df(spark, enumerate(terms, 1), "term_dictionary"),
        make_df(spark, enumerate(documents, 1), "doc_dictionary"),
    )


def to_multiset(rows):
    """Convert a DataFrame or iterable of tuples to a multiset, ignoring order but keeping duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def write_files(root, files):
    for name, content in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(root)


def read_saved_lines(directory):
    """Read the lines of a directory's non-hidden files, in filename order."""
    files = sorted(
        path for path in Path(directory).iterdir() if path.name[0] not in "_."
    )
    return [line for path in files for line in path.read_text("utf-8").split("\n")[:-1]]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def capture_stage_metrics(spark, action):
    """Run ``action`` and return the metrics for each Spark stage that ran during it."""
    sc = spark.sparkContext

    def get_stages():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        stage_list = (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )
        return map(stage_list.apply, range(stage_list.size()))

    last_stage_id = next((stage.stageId() for stage in get_stages()), -1)
    action()
    return list(takewhile(lambda stage: stage.stageId() > last_stage_id, get_stages()))


def run_sql(data_dir, statement, tables=SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order. Compare doubles with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type.id == expected_col.type.id, name
        if actual_col.type == pa.float64():
            actual_col = actual_col.to_numpy(False)
            expected_col = expected_col.to_numpy(False)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def compute_dense_tfidf(cells):
    """Return document ids, term ids and the dense L2-normalized TF-IDF matrix, computed with NumPy."""
    cell_term_ids, cell_doc_ids, freqs = np.array(
        [cell for cell in cells if cell[1] is not None]
    ).T
    term_ids, col_indices = np.unique(cell_term_ids, return_inverse=True)
    doc_ids, row_indices = np.unique(cell_doc_ids, return_inverse=True)
    counts = np.zeros((len(doc_ids), len(term_ids)))
    np.add.at(counts, (row_indices, col_indices), freqs)
    weights = counts * np.log(len(doc_ids) / np.count_nonzero(counts, axis=0))
    norms = np.linalg.norm(weights, axis=1)
    return (
        doc_ids[norms > 0],
        term_ids,
        weights[norms > 0] / norms[norms > 0, np.newaxis],
    )
