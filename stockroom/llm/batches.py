"""Shared helpers for operators that process Arrow batches of text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import configure, ship_library

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays take about 50x the size of a batch's text, so this limit bounds worker memory.
BATCH_BYTES = 512 << 10


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for operators that run Python on the executors."""
    configure(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    ship_library(spark)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns of the same name."""
    temp_name = unique_column_name(df, "_fields")
    return (
        df.withColumn(temp_name, struct_col)
        .withColumns({field: F.col(temp_name)[field] for field in fields})
        .drop(temp_name)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_tokens(
    token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the token bytes of each id sequence delimited by ``offsets``."""
    data, token_offsets = flatten_bytes(token_bytes.take(ids))
    return binary_array(data, token_offsets[offsets])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an int32 list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.astype(np.int32, copy=False))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group tuples into record batches of about ``BATCH_BYTES``, estimating size from string lengths."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += sum(
            len(value) if isinstance(value, (bytes, str)) else 64 for value in row
        )
        if pending_bytes >= BATCH_BYTES:
            yield _to_record_batch(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield _to_record_batch(pending, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )
