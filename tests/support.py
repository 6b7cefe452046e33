"""Test helpers for building small input tables, comparing results with reference SQL, and injecting failures."""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardfolio.check_sql import build_check_sql
from cardfolio.model import INPUT_TABLES, Table
from cardfolio.sources import versions
from cardfolio.sources.tables import table_path
from cardfolio.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}
_PARSERS = {
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows using the table's schema.

    Omitted columns are null. Decimals, dates and timestamps may be given as strings.
    """
    rows = list(rows)
    columns = {}
    for field in table.fields:
        parse = _PARSERS.get(field.type.partition("(")[0], str)
        values = [row.get(field.name) for row in rows]
        arrow_type = _ARROW_TYPES.get(field.type) or pa.decimal128(
            *map(int, re.findall(r"\d+", field.type))
        )
        columns[field.name] = pa.array(
            [parse(value) if isinstance(value, str) else value for value in values],
            arrow_type,
        )
    return pa.table(columns)


def add_file(source_dir: Path | str, table: Table, rows: Iterable[Mapping]) -> None:
    """Write rows to a new Parquet part file in the table's directory."""
    table_dir = Path(table_path(str(source_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_source(source_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write input tables from rows keyed by table name and return the source path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        add_file(source_dir, table, rows_by_table.pop(table.name, []))
    assert not rows_by_table, f"unknown tables: {sorted(rows_by_table)}"
    return str(source_dir)


def read_table_rows(source: str, table: Table) -> list[dict]:
    return pq.read_table(
        table_path(source, table), columns=table.columns, partitioning=None
    ).to_pylist()


def run_sql(source: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the source tables and return its schema, as Spark dtypes, and its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(table_path(source, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def sql_rows(source: str, query: str) -> list[tuple]:
    """Return the rows of a query that may reference the ``owned``, ``counted`` and ``eligible`` transaction CTEs."""
    return run_sql(source, f"WITH {build_check_sql('counted_rows.cte')} {query}")[1]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Float values are ignored when sorting."""

    def sort_key(row: tuple) -> list:
        return [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job: str, source: str) -> None:
    """Assert that the result has the same columns, types and rows as the job's reference SQL query."""
    expected_dtypes, expected_rows = run_sql(source, build_check_sql(job))
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_metrics(df: DataFrame) -> dict[str, int]:
    """Execute a shuffle-free DataFrame and return the number of ``files`` and ``rows`` its scan reads."""
    fresh_df = df.select("*")
    fresh_df.collect()
    metrics = (
        fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    metric_names = {"files": "numFiles", "rows": "numOutputRows"}
    return {
        name: metrics.apply(metric).value()
        for name, metric in metric_names.items()
        if metrics.contains(metric)
    }


def new_session(spark: SparkSession) -> SparkSession:
    """Create a session with isolated configuration for a job that runs concurrently with others."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def read_stored_rows(warehouse_dir: Path, table: Table) -> list[tuple]:
    """Read a warehouse table directly from disk and return its sorted rows."""
    return sort_rows(
        tuple(row.values()) for row in read_table_rows(str(warehouse_dir), table)
    )


@contextmanager
def _inject_failure(
    owner: object, name: str, applies: Callable[..., bool]
) -> Iterator[None]:
    original = getattr(owner, name)

    def fail_or_delegate(*args, **kwargs):
        if applies(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_or_delegate), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def fail_before_append(table: Table, after: int = 0):
    """Allow ``after`` appends to the table, then inject a failure and expect the ``with`` block to raise it."""
    append_counter = itertools.count()
    return _inject_failure(
        Warehouse,
        "append_rows",
        lambda _, target, *args: target == table and next(append_counter) >= after,
    )


def fail_before_publish(path_substring: str):
    """Inject a failure between writing and publishing a version's files, and expect the ``with`` block to raise it."""
    return _inject_failure(
        versions, "create_marker", lambda spark, path: path_substring in path
    )
