"""File sinks that overwrite the whole output directory, so reruns are idempotent.

Data is written to a staging directory and then swapped in, so a failed write preserves the previous output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stockroom import storage
from stockroom.operators.documents import JSON_OPTIONS
from stockroom.sinks.publication import Publication


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and return a DataFrame that reads the output."""
    _replace(rows, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON Lines, omitting null fields, and return a DataFrame that reads the output."""
    _replace(rows, path, rows.write.options(**JSON_OPTIONS).json)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def _replace(rows: DataFrame, path: str, write_fn: Callable[[str], None]) -> None:
    parent_dir, name = storage.split(rows.sparkSession, path)
    with Publication(
        rows.sparkSession, parent_dir, [name]
    ).replacing() as staging_paths:
        write_fn(staging_paths[name])
