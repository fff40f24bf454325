"""Read Parquet feeds whose files have different schemas.

Spark reads a directory with a single schema and fails on files that don't match it. Here the executors first
read every file's footer. Files are grouped by the schema of their feed columns, each group is scanned and
cleansed with its own types, and only the cleansed rows are unioned.
"""

import json
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    NullType,
    StructField,
    StructType,
    TimestampType,
)

from stockroom import storage, task_files
from stockroom.functions import uris
from stockroom.operators.cleansing import (
    FINDINGS_TYPE,
    cleanse_and_validate,
    find_schema_issues,
)
from stockroom.schema import FEED_COLUMNS
from stockroom.session import configure, ship_library
from stockroom.sources.addresses import CORRUPT_FILE_MESSAGE

# Limits the query plan size of each Spark job, regardless of the number of schemas.
GROUPS_PER_JOB = 16
# Spark plans a scan from its file list, so each group is hashed into buckets of roughly this many files.
FILES_PER_SCAN = 10_000

_FOOTER_SCHEMA = f"layout string, stored_rows bigint, findings {FINDINGS_TYPE}, absent_columns array<string>, error string"


def scan_footers(files: DataFrame) -> DataFrame:
    """Read the Parquet footer at each ``path`` and materialize the files with their footer metadata.

    Adds ``stored_rows``, ``findings`` and ``absent_columns`` (as for delivered files), and ``layout``, the schema
    of the feed columns. Only ``error`` is set for a file that isn't valid Parquet or has a feed column of a type
    that Spark can't read. Non-feed columns may have any type.
    """
    spark = configure(files.sparkSession)
    ship_library(spark)
    footer_schema = StructType.fromDDL(_FOOTER_SCHEMA)
    arrow_schema = to_arrow_schema(footer_schema)

    def add_footer_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            footers = pa.RecordBatch.from_pylist(
                [_read_footer(path) for path in batch["path"].to_pylist()], arrow_schema
            )
            yield pa.record_batch(
                batch.columns + footers.columns,
                batch.column_names + footers.column_names,
            )

    repartitioned = files.repartition(spark.sparkContext.defaultParallelism, "path")
    return storage.materialize(
        repartitioned.mapInArrow(
            add_footer_columns, StructType([*files.schema.toNullable(), *footer_schema])
        ),
        "footers",
    )


def read_by_layout(
    footers: DataFrame, build_file_columns: Callable[[Column], dict[str, Column]]
) -> Iterator[DataFrame]:
    """Yield the ``cleanse_and_validate`` output for all usable files, in batches to be written one at a time.

    ``build_file_columns`` derives the columns that identify a row's source file from its path. A file with a valid
    footer but corrupt data yields the rows before the corruption; ``read_error`` detects such files afterwards.
    """
    spark = footers.sparkSession
    usable_files = footers.where(F.size("absent_columns") == 0)
    file_columns = build_file_columns(
        uris.decode_file_uri(F.col("_metadata.file_path"))
    )
    scans = [
        (
            layout,
            F.pmod(F.xxhash64("path"), F.lit(file_count // FILES_PER_SCAN + 1))
            == bucket,
        )
        for layout, file_count in sorted(
            usable_files.groupBy("layout").count().collect()
        )
        for bucket in range(file_count // FILES_PER_SCAN + 1)
    ]

    def scan_files(layout: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(layout))
        null_columns = {
            field.name: F.lit(None).cast("string")
            for field in schema
            if field.dataType == NullType()
        }
        reader = spark.read.schema(
            StructType([field for field in schema if field.name not in null_columns])
        )
        rows = reader.option("ignoreCorruptFiles", "true").parquet(
            *map(storage.literal, paths)
        )
        return cleanse_and_validate(
            rows.withColumns(file_columns | null_columns), *file_columns
        )

    for start in range(0, len(scans), GROUPS_PER_JOB):
        job_scans = scans[start : start + GROUPS_PER_JOB]
        scan_index = F.coalesce(
            *(
                F.when((F.col("layout") == layout) & in_bucket, index)
                for index, (layout, in_bucket) in enumerate(job_scans)
            )
        )
        paths_by_scan = (
            usable_files.where(scan_index.isNotNull())
            .groupBy(scan_index)
            .agg(F.collect_list("path"))
            .collect()
        )
        if paths_by_scan:
            yield reduce(
                DataFrame.union,
                (
                    scan_files(job_scans[index][0], paths)
                    for index, paths in paths_by_scan
                ),
            )


def read_error(rows_read: Column) -> Column:
    """Return a scanned file's ``error``, flagging it as corrupt if ``rows_read`` differs from the footer's row count."""
    has_count_mismatch = (F.size("absent_columns") == 0) & (
        rows_read != F.col("stored_rows")
    )
    return F.coalesce("error", F.when(has_count_mismatch, CORRUPT_FILE_MESSAGE))


def _read_footer(path: str) -> dict:
    with task_files.open_file(path) as file:
        try:
            metadata = pq.read_metadata(file)
            arrow_schema = metadata.schema.to_arrow_schema()
        except (pa.ArrowException, OSError):
            return {"error": CORRUPT_FILE_MESSAGE}
    # An exact name match takes priority over a case-insensitive one.
    fields_by_name = {field.name.lower(): field for field in arrow_schema} | {
        field.name: field for field in arrow_schema
    }
    physical_types = {column.path: column.physical_type for column in metadata.schema}
    layout = StructType()
    for field in (
        fields_by_name[name] for name in FEED_COLUMNS if name in fields_by_name
    ):
        data_type = _to_spark_type(field.type, physical_types.get(field.name))
        if data_type is None:
            return {
                "error": f"Spark can't read {field.name} as it is stored: {field.type}"
            }
        layout.add(StructField(field.name, data_type))
    return {
        "layout": layout.json(),
        "stored_rows": metadata.num_rows,
        "findings": [
            (FEED_COLUMNS.index(issue.split(":")[1]) + 1, issue)
            for issue in find_schema_issues(layout)
        ],
        "absent_columns": [name for name in FEED_COLUMNS if name not in fields_by_name],
    }


def _to_spark_type(
    arrow_type: pa.DataType, physical_type: str | None
) -> DataType | None:
    if physical_type == "INT96":
        return TimestampType()
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return None
    if pa.types.is_unsigned_integer(arrow_type):
        return DecimalType(20, 0) if arrow_type.bit_width == 64 else LongType()
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
    except PySparkTypeError:
        return None
