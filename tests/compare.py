"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same tables."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from tillworks.queries.catalog import Query
from tillworks.sources.extracts import SCHEMAS, extract_path

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on the extracts in `data_dir` and return (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(extract_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def run_sql_as_dicts(sql: str, data_dir: str) -> list[dict]:
    """Run SQL on the extracts in `data_dir` and return the rows as dictionaries."""
    columns, rows = run_sql(sql, data_dir)
    return [dict(zip(dict(columns), row)) for row in rows]


def same_value(left: object, right: object) -> bool:
    """Compare two values, with a tolerance for floating-point summation order."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _order(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        (i, round(value, 5)) for i, value in enumerate(row) if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass(frozen=True)
class Result:
    """The schema, rows and physical plan of a query run on a directory of extracts."""

    name: str
    data_dir: str
    columns: list[tuple[str, str]]
    rows: list[Row]
    plan: str

    @classmethod
    def of(cls, query: Query, spark: SparkSession, data_dir: str) -> "Result":
        """Run the query and collect its rows."""
        df = query(spark, data_dir)
        return cls(
            query.__name__, data_dir, df.dtypes, df.collect(), get_physical_plan(df)
        )

    def assert_matches(self, sql: str) -> None:
        """Assert that the columns, types and rows match the reference SQL."""
        columns, rows = run_sql(sql, self.data_dir)
        assert self.columns == columns, f"{self.columns} != {columns}"
        assert_same_rows(self.rows, rows)

    def assert_matches_on(self, column_names: Sequence[str], sql: str) -> None:
        """Assert that the rows match the reference SQL on the given columns."""
        records = run_sql_as_dicts(sql, self.data_dir)
        assert_same_rows(
            ([row[name] for name in column_names] for row in self.rows),
            ([record[name] for name in column_names] for record in records),
        )

    def beside(self, sql: str, *join_keys: str) -> list[tuple[Row, dict]]:
        """Pair each row with its reference SQL record by key, asserting that the keys match."""
        records = {
            tuple(map(record.get, join_keys)): record
            for record in run_sql_as_dicts(sql, self.data_dir)
        }
        actual_keys = [tuple(row[key] for key in join_keys) for row in self.rows]
        assert sorted(actual_keys) == sorted(records)
        return [(row, records[key]) for row, key in zip(self.rows, actual_keys)]


def parametrize_query_results(
    *queries: Query, on: Sequence[str] = ("sample", "odd")
) -> pytest.MarkDecorator:
    """Parametrize a test's `result` fixture over every combination of query and named dataset."""
    cases = [(query, dataset) for query in queries for dataset in on]
    case_ids = [f"{query.__name__}-{dataset}" for query, dataset in cases]
    return pytest.mark.parametrize("result", cases, ids=case_ids, indirect=True)
