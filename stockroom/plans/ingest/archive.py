"""Import folders of CSV or Parquet files with differing schemas into a single typed reports table.

Both importers store their tables in ``FileImports`` and may share a folder. Files are identified by their
path relative to the source folder, and re-importing a file replaces all of its existing rows.
With ``only_changed``, files whose size and modification time match their last import are skipped.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import uris
from stockroom.operators.cleansing import cleanse_and_validate
from stockroom.operators.joins import lookup_join
from stockroom.schema import REPORT_COLUMNS
from stockroom.sinks.imports import FileImports, ImportSnapshot
from stockroom.sources import deliveries, parquet_files
from stockroom.sources.addresses import Source
from stockroom.sources.feeds import Location, locate

# Takes a location and its file listing, and returns the arguments for ``FileImports.add``.
_Reader = Callable[[Location, DataFrame], tuple[DataFrame, Iterable[DataFrame]]]


class FileNameClashError(ValueError):
    """Raised when multiple files in one import resolve to the same name."""


def import_csv_archive(
    spark: SparkSession, archive_dir: str, output_dir: str, only_changed: bool = False
) -> DataFrame:
    """Cleanse and import a folder of CSV files, and return all reports imported so far.

    Files of any size are read in splits and parsed using their own header, without shuffling any lines. Files
    missing a feed column are rejected. ``load_no`` is the trailing number in the file name.
    """
    reports = _import_files(
        _folder(spark, archive_dir, "csv", output_dir),
        _read_csv,
        output_dir,
        only_changed,
    ).reports
    load_no = F.regexp_extract(
        "file", r"((?:(?<![^/])-)?\d+)(?:\.[a-zA-Z]\w*)+\z", 1
    ).try_cast("int")
    return reports.select(load_no.alias("load_no"), *REPORT_COLUMNS)


def import_parquet_files(
    spark: SparkSession, folder: str, output_dir: str, only_changed: bool = False
) -> DataFrame:
    """Cleanse and import a folder of Parquet files, each with its own schema, and return all reports imported so far.

    Columns are matched by name, ignoring case and order. Files that are missing a column or can't be fully read
    are rejected and contribute no rows. Each report includes its ``file`` and that file's ``schema_errors``.
    """
    location = _folder(spark, folder, "parquet", output_dir)
    reports, _, files = _import_files(location, _read_parquet, output_dir, only_changed)
    schema_errors = files.select(
        "file", F.array_join("findings.finding", ",").alias("schema_errors")
    )
    return lookup_join(reports, schema_errors, ["file"])


def _import_files(
    location: Location, reader: _Reader, output_dir: str, only_changed: bool
) -> ImportSnapshot:
    imports, files = FileImports(location.spark, output_dir), location.stamped_files()
    if (
        duplicate := location.files()
        .groupBy("file")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise FileNameClashError(
            f"Several files are named {duplicate.file}; give the folder above them, not a pattern"
        )
    if only_changed:
        files = storage.materialize(imports.changed(files), "changed-files")
        # Collecting is safe: Spark needs a file list to plan the scan, and already holds the full folder listing.
        location = replace(
            location, only=[row.path for row in files.select("path").collect()]
        )
        if not location.only:
            return imports.read()
    return imports.add(*reader(location, files))


def _read_csv(
    location: Location, files: DataFrame
) -> tuple[DataFrame, Iterable[DataFrame]]:
    records = location.records()
    layouts = deliveries.infer_csv_layouts(records).withColumn(
        "file", location.name_of(uris.decode_file_uri(F.col("source_uri")))
    )
    headers = (
        files.select("file")
        .join(layouts, "file", "left")
        .select(F.col("file").alias("file_id"), "types")
    )
    null_columns = {
        "error": F.lit(None).cast("string"),
        "stored_rows": F.lit(None).cast("bigint"),
    }
    schema_checks = (
        deliveries.check_file_schemas(headers)
        .withColumnRenamed("file_id", "file")
        .withColumns(null_columns)
    )
    complete_layouts = layouts.filter(
        F.forall("places", lambda position: position.isNotNull())
    )
    feed = deliveries.parse_csv_records(records, complete_layouts, "file").filter(
        "is_row"
    )
    return files.join(schema_checks, "file"), [cleanse_and_validate(feed, "file")]


def _read_parquet(
    location: Location, files: DataFrame
) -> tuple[DataFrame, Iterable[DataFrame]]:
    footers = parquet_files.scan_footers(files)
    return footers, parquet_files.read_by_layout(
        footers, lambda path: {"file": location.name_of(path)}
    )


def _folder(
    spark: SparkSession, folder: str, source_format: str, output_dir: str
) -> Location:
    location = locate(spark, Source.resolve(folder, source_format))
    if location.source.kind != "blob":
        storage.require_no_overlap(spark, output_dir, location.path)
    return replace(
        location, options={**location.options, "recursiveFileLookup": "true"}
    )
