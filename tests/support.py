"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starshelf.sources.tables import FEED_SCHEMA, LINE_SCHEMA, REVIEW_SCHEMA

TABLE_SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "review_feed": FEED_SCHEMA,
    "review_lines": LINE_SCHEMA,
}

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def unix_time(iso_date: str) -> int:
    """Convert a date like '2005-03-05' to epoch seconds at midnight UTC."""
    return int(datetime.fromisoformat(iso_date).replace(tzinfo=UTC).timestamp())


def make_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[dict], schema: StructType = REVIEW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_line_records(lines: Iterable[str]) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": f"part-{line_id % 2}.json", "raw_line": line}
        for line_id, line in enumerate(lines)
    ]


def write_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def sql_result(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return sql_result(data_dir, sql)[1]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert matches, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = sql_result(data_dir, sql)
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, wanted {expected_dtypes}"
    assert_rows(actual, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, without the initial AQE plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of an edge list as sets of vertices."""
    components: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ]
        components.append(set(edge).union(*overlapping))
    return components


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_call(target: object, function_name: str) -> AbstractContextManager:
    """Return a context manager that patches the function to raise SimulatedCrash."""
    return mock.patch.object(
        target, function_name, side_effect=SimulatedCrash("stopped by the test")
    )
