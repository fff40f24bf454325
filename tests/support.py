"""Shared test helpers."""

import math
import os
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockroom.schema import FEED_COLUMNS, FEED_SCHEMA

TABLES = (
    "inventory_feed",
    "inventory_typed",
    "feed_files",
    "inventory_store",
    "incoming_docs",
    "products",
    "product_exports",
    "stored_carts",
    "cart_adds",
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def query(data_path: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the shop's Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_path) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as deterministically sorted tuples, with timestamps in UTC."""
    table = _normalize_to_utc(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (
        _normalize_to_utc(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(rows_of(actual), rows_of(expected))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"\n{got}\nshould be\n{wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def make_feed_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a raw feed with one row per dict, each overriding the fields of a valid default row."""
    defaults = dict(
        zip(
            FEED_COLUMNS,
            ("R1", "P1", "W1", "10", "1", "0", "5", "2026-01-05T10:00:00Z", "B1"),
        )
    )
    return make_df(
        spark,
        f"{FEED_SCHEMA}, load_no int",
        [(*(defaults | {"load_no": 1} | row).values(),) for row in overrides],
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_stage_task_count(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def _normalize_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(value):
    if isinstance(value, float):
        return (True, float(f"{value:.9g}"))
    return (
        value is not None,
        repr(value) if isinstance(value, (dict, list)) else value,
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
