"""Check each deterministic query against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from reelmark.queries.catalog import all_queries
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize("tables", metafunc.config.getoption("tables").split(","))


@pytest.fixture(scope="module")
def results(request, spark, table_folder):
    """Run the selected queries concurrently, since one query this small leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(QUERIES[name], spark, table_folder(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_its_sql(results, table_folder, capsys, tables, name):
    result = results[name, tables].result()
    assert_matches_sql(result, table_folder(tables), EXPECTED_SQL[name])
    plan = get_physical_plan(result, capsys)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "ratings_catch_up",
        "rating_corrections_upsert",
        "late_rating_split",
        "ledger_audit",
    ],
)
def test_query_matches_sql_without_watermark(spark, table_folder, name):
    data_dir = table_folder("no-ledger")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - EXPECTED_SQL.keys()))
def test_query_without_reference_sql_handles_empty_tables(spark, table_folder, name):
    row_count = QUERIES[name](spark, table_folder("empty")).count()
    assert row_count == (3 if name == "approx_source_profile" else 0)
