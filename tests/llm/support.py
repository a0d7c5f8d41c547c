"""Helpers for building small test inputs and inspecting query plans. All text is synthetic."""

from random import Random

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for intermediate columns, and a few that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "doc",
    "it",
    "hash",
    "count",
    "score",
    "start",
    "length",
    "_salt",
    "a.b c",
]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` tuples, adding conflicting columns."""
    return add_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def add_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def generate_text(seed, n_words, letters="abcdefghilmnoprstu"):
    rng = Random(seed)
    words = (rng.choices(letters, k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, words))


def read_sample_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def capture_executed_plans(spark, query_fn):
    """Run a query and return every physical plan it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_plans_by_id():
        listener_bus.waitUntilEmpty()
        execution_seq = status_store.executionsList()
        executions = (execution_seq.apply(i) for i in range(execution_seq.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_plans = get_plans_by_id()
    query_fn().collect()
    return [
        plan
        for execution_id, plan in get_plans_by_id().items()
        if execution_id not in previous_plans
    ]


def assert_no_python_udfs(spark, query_fn):
    """Assert that a query's plans contain no Python UDFs, Cartesian products or nested loop joins."""
    plans = capture_executed_plans(spark, query_fn)
    assert plans and not any(
        node in plan for plan in plans for node in ("Python", "InArrow", "Pandas")
    )
    assert not any(
        node in plan for plan in plans for node in ("Cartesian", "NestedLoop")
    )
