"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from tests.compare import assert_matches_sql
from tests.shop import ShopDataset
from tillcast.cli import discover_queries

QUERIES = discover_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := get_reference_sql(name))}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return ShopDataset().write(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_dirty_data(spark, shop_dir, name):
    assert_matches_sql(QUERIES[name](spark, shop_dir), shop_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, REFERENCE_SQL[name])
