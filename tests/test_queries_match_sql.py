"""Check that every query with reference SQL exactly matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.plans.sizes import BROADCAST_SETTING
from termloom.queries.catalog import all_queries, sql_of
from tests.support import assert_same_table, run_sql, settings

QUERIES = {name: query for name, query in all_queries().items() if sql_of(query)}

# Simulate a large cluster in a non-UTC time zone: no broadcasts and no partition coalescing.
LARGE_SCALE_CONFIG = {
    BROADCAST_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def run_all_queries(spark, data_dir):
    """Run all queries concurrently to speed up the suite, as small queries mostly wait."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for name, query in QUERIES.items()
        }


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    with settings(spark, LARGE_SCALE_CONFIG):
        return run_all_queries(spark, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_data(name, sample_results, sample_dir):
    assert_same_table(
        sample_results[name].result(), run_sql(sample_dir, sql_of(QUERIES[name]))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases_without_broadcasts(
    name, awkward_results, awkward_dir
):
    expected = run_sql(awkward_dir, sql_of(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_table(awkward_results[name].result(), expected)
