"""Tests that every query with reference SQL matches DuckDB's result on the same tables."""

import pytest

from sunledger.queries.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, small_dir), get_reference_sql(name), small_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, awkward_dir, many_tasks, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    assert_matches_sql(
        result_df, get_reference_sql(name), awkward_dir, allow_empty=False
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), get_reference_sql(name), empty_dir
    )
