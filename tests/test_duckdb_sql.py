"""Every job and report with a SQL statement equals DuckDB's answer over the same tables."""

import os

import pytest

from basketry.plans import runs
from basketry.sql_statements import DUCKDB_SQL
from compare import diff, duck_connection

CORE = ["build_ad_calendar", "build_product_hierarchy", "process_transactions", "build_customer_status"]


@pytest.fixture(scope="module")
def small(data_dir):
    path = os.path.join(data_dir, "sf0.001")
    return path, duck_connection(path)


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_matches_sql_small(spark, small, name):
    path, con = small
    d = diff(getattr(runs, name)(spark, path), con, DUCKDB_SQL[name])
    assert d == "", d


@pytest.mark.parametrize("name", CORE)
def test_matches_sql_odd_rows(spark, odd, name):
    path, con = odd
    d = diff(getattr(runs, name)(spark, path), con, DUCKDB_SQL[name])
    assert d == "", d
