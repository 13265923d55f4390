"""Tests that every query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from netsift.queries import (
    detection,
    detection_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profile,
    profile_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_same_rows, run_sql

SQL_MODULE_BY_QUERY_MODULE = {
    ingest: ingest_sql,
    profile: profile_sql,
    features: features_sql,
    evaluation: evaluation_sql,
    detection: detection_sql,
    streams: streams_sql,
}
pytestmark = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for query_module, sql_module in SQL_MODULE_BY_QUERY_MODULE.items()
        for name, query in vars(query_module).items()
        if getattr(query, "__module__", None) == query_module.__name__
        and hasattr(sql_module, name.upper())
    ],
)


def test_matches_sql_on_standard_tables(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), run_sql(sql, small_dir))


def test_matches_sql_on_edge_cases_across_many_partitions(
    spark, odd_dir, many_slices, query, sql
):
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_same_rows(query(spark, empty_dir), run_sql(sql, empty_dir))
