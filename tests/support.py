"""Helpers for building small inputs and comparing results."""

import contextlib
import importlib
import io
import math
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame

from closebook.queries.catalog import all_queries


def collect_sql_statements() -> dict[str, str]:
    """Map each query name to the reference SQL constant of the same name, if one exists."""
    statements = {}
    for name, query in all_queries().items():
        module = importlib.import_module(f"{query.__module__}_sql")
        if hasattr(module, name.upper()):
            statements[name] = getattr(module, name.upper())
    return statements


def run_sql(data_dir: str, sql: str):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to sorted tuples.

    Non-float values are compared first to limit the effect of floating-point noise on the order.
    """
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if not isinstance(rows, list):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def sorted_column_values(df: DataFrame, column_name: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column_name).orderBy(column_name).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stopped_at(owner: object, step: str):
    """Inject a crash at ``owner.step`` and assert that the enclosed job fails with it."""
    with mock.patch.object(
        owner, step, side_effect=SimulatedCrash("stopped on purpose")
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
