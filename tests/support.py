"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import math
from collections import defaultdict
from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import dataclass
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, Row

from civiclake.operators.frames import create_small_df
from civiclake.sources.files import JsonLog
from civiclake.sources.tables import Table
from civiclake.sql_definitions import load_definition
from tests.made_up import TABLE_COLUMNS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@dataclass
class Result:
    columns: list[tuple[str, str]]
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.dtypes, df.collect())

    def values(self, *names: str) -> list[tuple]:
        return [tuple(row[name] for name in names) for row in self.rows]


class SqlTables:
    """DuckDB views over the Parquet tables in a folder."""

    def __init__(self, folder: str):
        self._connection = duckdb.connect()
        for name in TABLE_COLUMNS:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def run(self, statement: str) -> Result:
        cursor = self._connection.execute(statement)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        row_factory = Row(*[name for name, _ in columns])
        return Result(columns, [row_factory(*values) for values in cursor.fetchall()])

    def rows(self, name: str, where: str = "true") -> list[Row]:
        """Run one of the library's SQL definitions and return the rows matching `where`."""
        return self.run(f"FROM ({load_definition(name)}) WHERE {where}").rows


def make_df(spark, schema: str, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, schema)


def group_rows(rows: Iterable[Row], *keys: str) -> dict[tuple, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets. Floats match within a tolerance; NaN equals NaN."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"found {actual_row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in row]
    rounded_floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return repr(exact_values), [value is None for value in row], rounded_floats


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark):
    """Yield a list capturing the physical plan of each DataFrame the session writes as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        if writer._spark is spark:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def fail_before_publish(table: Table):
    """Return a context in which table writes fail after writing data files, before the commit."""
    return mock.patch.object(table.log, "put", side_effect=InterruptedError)


@contextmanager
def stop_after_every_publish(root: str, batch_id: int):
    """Fail right after each table under `root` commits `batch_id`; yield the tables' log paths."""
    original_put = JsonLog.put
    committed_log_paths = []

    def put_and_interrupt(log: JsonLog, version: int, entry: dict) -> None:
        original_put(log, version, entry)
        if log.path.startswith(root) and entry["progress"].get("batch_id") == batch_id:
            assert log.path not in committed_log_paths, "a batch was published twice"
            committed_log_paths.append(log.path)
            raise InterruptedError

    with mock.patch.object(JsonLog, "put", put_and_interrupt):
        yield committed_log_paths
