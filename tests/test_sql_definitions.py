"""Tests that every query with an SQL definition returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import inspect
import itertools
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgeline.queries.catalog import all_queries
from lodgeline.session import session_settings
from tests.comparing import (
    assert_matches_sql,
    assert_scalable,
    get_physical_plan,
    written_plans,
)

QUERIES = all_queries()
SQL_DEFINITIONS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(
    request,
    spark,
    sample_dir,
    awkward_dir,
    empty_dir,
    large_input_settings,
    tmp_path_factory,
):
    """Run the selected comparisons concurrently in separate sessions, since one small query leaves most cores idle."""
    input_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "awkward_as_if_large": awkward_dir,
        "empty": empty_dir,
    }
    shared_warehouse = str(tmp_path_factory.mktemp("warehouse"))
    write_lock = threading.Lock()

    def run_query(query, session, tables: str):
        """Run a query. On the "awkward" dataset, publishing queries share a warehouse and run twice to check idempotency."""
        if (
            tables != "awkward"
            or "output_dir" not in inspect.signature(query).parameters
        ):
            return query(session, input_dirs[tables])
        with write_lock:
            query(session, awkward_dir, output_dir=shared_warehouse)
            return query(session, awkward_dir, output_dir=shared_warehouse)

    def compare_with_sql(name: str, tables: str) -> None:
        session = spark.newSession()
        with session_settings(
            session, large_input_settings if tables == "awkward_as_if_large" else {}
        ):
            result = run_query(QUERIES[name], session, tables)
            for plan in [*plans.pop(session, []), get_physical_plan(result)]:
                assert_scalable(plan)
                assert "EvalPython" not in plan
            row_count = assert_matches_sql(
                result, SQL_DEFINITIONS[name], input_dirs[tables]
            )
        assert row_count > 0 or tables == "empty"

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with written_plans() as plans:
        yield {
            item.nodeid: pool.submit(compare_with_sql, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)
    # The remaining plans come from micro-batch writes, which run in their own sessions.
    for plan in itertools.chain(*plans.values()):
        assert_scalable(plan)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
@pytest.mark.parametrize(
    "tables", ["sample", "awkward", "awkward_as_if_large", "empty"]
)
def test_query_matches_sql_definition(request, comparisons, tables, name):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_DEFINITIONS]
)
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == {"snapshot_metadata": 1, "republish_dashboard": 4}.get(name, 0)
