"""Test helpers for comparing query results and inspecting physical plans."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from turnout.definitions import sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL definition in DuckDB."""
    return run_sql(sql(query_name), data_dir)


def collect_records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def collect_as_map(rows: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a dictionary mapping the key column to the value column."""
    return {row[key_col]: row[value_col] for row in collect_records(rows)}


def plan_of(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(only: str | None = None) -> Iterator[list[str]]:
    """Capture physical plans for checkpoints, writes and fetches, or just the `only` action."""
    plans = []

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            plans.append(
                plan_of(target._df if isinstance(target, DataFrameWriter) else target)
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions_by_class = {
        ClassicDataFrame: ("checkpoint", "collect", "count", "isEmpty", "toArrow"),
        DataFrameWriter: ("parquet", "saveAsTable"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, action_names in actions_by_class.items():
            for name in action_names:
                if only in (None, name):
                    patch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        yield plans


def assert_native_and_without_cross_joins(plans: list[str]) -> None:
    """Assert that no plan has a Cartesian product, nested loop join, or Python or pandas UDF."""
    forbidden_nodes = re.compile(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
    )
    assert not (
        offending_plan := next(filter(forbidden_nodes.search, plans), None)
    ), offending_plan


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    # Sort by non-float columns first so that summation error does not reorder rows.
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
