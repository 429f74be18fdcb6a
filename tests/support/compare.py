"""Helpers for comparing job output with expected rows and inspecting query plans."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from swingwatch.cross_checks import build_cross_check_sql


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [
        _normalize_row(row)
        for row in (df.select(*columns) if columns else df).collect()
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    records = rows(df, key, *columns)
    assert len({row[0] for row in records}) == len(records)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in records}


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            rows(data) if isinstance(data, DataFrame) else map(_normalize_row, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, statement: str, query: str = "SELECT * FROM result"):
    """Run ``query`` in DuckDB with a cross-check SQL statement exposed as the ``result`` CTE."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection.execute(
        f"WITH result AS ({build_cross_check_sql(statement)}) {query}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL statement's result."""
    expected = run_sql(data_dir, statement)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action in the block, including writes.

    The yielded list is populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    start_id = get_next_execution_id()
    yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(start_id, get_next_execution_id())
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the input record count of each stage in the block that reads rows from files.

    The yielded list is populated when the block exits.
    """
    sc, counts = spark.sparkContext._jsc.sc(), []

    def get_next_stage_id() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.dagScheduler().nextStageId()

    start_id = get_next_stage_id()
    yield counts
    stages = map(
        sc.statusStore().lastStageAttempt, range(start_id, get_next_stage_id())
    )
    counts += filter(None, (stage.inputRecords() for stage in stages))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
