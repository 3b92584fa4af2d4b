"""Test that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import (
    assert_native_and_without_cross_joins,
    assert_same_rows,
    run_sql_definition,
    executed_plans,
)
from turnout.catalog import QUERIES
from turnout.definitions import has_sql

# Session and data directory fixtures per case. Edge-case data runs with the large-table plans.
CASES = {
    "ordinary": ("spark", "small_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=CASES)
def case(request):
    """Yield the data directory and a future for each selected query's result.

    The queries spend most of their time waiting, so they run concurrently. For the "ordinary"
    case, every executed plan is also checked.
    """
    spark, data_dir = map(request.getfixturevalue, CASES[request.param])
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["case"] == request.param
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    with executed_plans() if request.param == "ordinary" else nullcontext([]) as plans:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)
    assert_native_and_without_cross_joins(plans)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_sql_definition(case, name):
    data_dir, futures = case
    assert_same_rows(futures[name].result(), run_sql_definition(name, data_dir))
