"""Helpers for comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def sql_frame(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def read_csv_parts(csv_dir):
    """Read and concatenate the CSV files in ``csv_dir`` in filename order."""
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(csv_dir).glob("*.csv"))],
        ignore_index=True,
    )


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the physical plans of all queries in the block, including checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def _sort_key(row):
    non_float_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted):
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
