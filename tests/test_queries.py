"""Tests for the catalogue queries against their reference SQL."""

import pytest

from tests.compare import assert_matches_sql
from tripmill.queries import get_query_catalogue

QUERIES = get_query_catalogue()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_realistic_data(spark, data_dir, name):
    assert_matches_sql(QUERIES[name].run(spark, data_dir), QUERIES[name].sql, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_table_config(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_dir), QUERIES[name].sql, awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name].run(spark, empty_dir)
    if QUERIES[name].sql:
        assert_matches_sql(result_df, QUERIES[name].sql, empty_dir)
    else:
        assert result_df.isEmpty()
