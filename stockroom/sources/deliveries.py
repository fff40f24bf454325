"""Read delivered CSV and JSON Lines files, resolving the schema of each file separately.

Spark's file readers assume one schema for all files. Deliveries come from many senders, so this module
reads files as lines, from storage or from a table of file bodies, and resolves columns by name at runtime.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import delimited, variants
from stockroom.functions.numbers import floor_div
from stockroom.functions.planning import once
from stockroom.functions.text import non_blank_lines
from stockroom.operators.cleansing import MISSING_COLUMN, TYPE_MISMATCH
from stockroom.operators.joins import lookup_join
from stockroom.schema import FEED_COLUMNS, TEXT_COLUMNS
from stockroom.sources.addresses import delivery_format
from stockroom.sources.csv_records import find_header_records

TEXT_FORMATS = ("csv", "json")
# A row's source file, and its raw text if parsing failed. Rejected rows retain these columns.
PROVENANCE_COLUMNS = ("file_id", "broken_line")

# Bodies up to this size are parsed without a shuffle. Larger ones are repartitioned in chunks of ``_CHUNK_LINES``.
_LARGE_BODY_BYTES = 1 << 20
_CHUNK_LINES = 1000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Sentinel type for a column whose name only matches case-insensitively.
_OTHER_CASE = "other_case"
_CSV_CELL_SQL = "nullif(get(`values`, places[%d]), '')"


def is_readable(formats: tuple[str, ...] = TEXT_FORMATS) -> Column:
    """Return whether a delivery has a body in one of the given formats."""
    return F.col("body").isNotNull() & delivery_format().isin(*formats)


def parse_lines(files: DataFrame, formats: tuple[str, ...] = TEXT_FORMATS) -> DataFrame:
    """Parse readable files into one row per non-blank line, with at least one row per file.

    The nine feed columns are strings. ``is_row`` is false for a CSV header and for the placeholder row of
    an empty file. ``types`` holds the type of each feed column present in a CSV header or JSON line, for
    use by ``check_file_schemas``.
    """
    parsers = {
        "csv": _parse_csv_bodies,
        "json": lambda bodies: _parse_json_cells(_explode_lines(bodies, lambda df: df)),
    }
    parsed = (
        parsers[file_format](files.filter(is_readable((file_format,))))
        for file_format in formats
    )
    return _select_feed_columns(reduce(DataFrame.unionByName, parsed))


def parse_file_lines(lines: DataFrame, source_format: str) -> DataFrame:
    """Parse text file records like ``parse_lines``, keeping each file's ``source_uri``. Lines are not shuffled.

    Files of any size are read in splits. CSV needs a first pass to build a lookup table with one header per
    file, which is then joined to the lines. Blank lines are kept, with ``is_row`` set to false.
    """
    if source_format == "json":
        return _select_feed_columns(
            _parse_json_cells(_blank_as_null(lines), "source_uri"), "source_uri"
        )
    return parse_csv_records(lines, infer_csv_layouts(lines), "source_uri")


def infer_csv_layouts(records: DataFrame) -> DataFrame:
    """Materialize each file's layout: feed column positions (``places``) and ``types`` for ``check_file_schemas``."""
    layouts = _with_layout(find_header_records(records), F.col("header.line")).select(
        "file_id",
        "source_uri",
        F.col("header.position").alias("header_position"),
        "places",
        "types",
    )
    return storage.materialize(layouts, "headers")


def parse_csv_records(
    records: DataFrame, layouts: DataFrame, *keep_columns: str
) -> DataFrame:
    """Parse the records of files in ``layouts`` like ``parse_lines``, passing through the requested layout columns."""
    joined = lookup_join(
        _blank_as_null(records).drop("source_uri"), layouts, ["file_id"]
    )
    is_row = F.col("line").isNotNull() & (F.col("position") != F.col("header_position"))
    return _select_feed_columns(
        _parse_csv_cells(joined, is_row, F.col("is_broken"), *keep_columns),
        *keep_columns,
    )


def check_file_schemas(lines: DataFrame) -> DataFrame:
    """Validate each file's schema from its parsed lines.

    ``findings`` lists (position, finding) pairs, matching what ``find_schema_issues`` reports for that file alone.
    ``absent_columns`` lists the columns with no case-insensitive match, which make the file unusable.
    """
    observed_types = (
        F.expr(f"collect_set(types[{index}])") for index in range(len(FEED_COLUMNS))
    )
    files = (
        lines.select("file_id", "types")
        .distinct()
        .groupBy("file_id")
        .agg(F.array(*observed_types).alias("seen"))
    )

    def check_column(name: Column, index: Column) -> Column:
        types = F.array_remove(F.get("seen", index), _OTHER_CASE)
        actual_type = _infer_column_type(types)
        mismatch_message = F.format_string(TYPE_MISMATCH, name, actual_type)
        message = F.when(
            F.size(types) == 0, F.format_string(MISSING_COLUMN, name)
        ).when(name.isin(*TEXT_COLUMNS) & (actual_type != "string"), mismatch_message)
        return F.when(
            message.isNotNull(),
            F.struct((index + 1).alias("position"), message.alias("finding")),
        )

    names = _feed_column_names()
    return files.select(
        "file_id",
        F.array_compact(F.transform(names, check_column)).alias("findings"),
        F.filter(names, lambda _, index: F.size(F.get("seen", index)) == 0).alias(
            "absent_columns"
        ),
    )


def find_unusable_files(schema_checks: DataFrame) -> DataFrame:
    """Return the files that are missing required columns, with their ``absent_columns``."""
    return schema_checks.filter(F.size("absent_columns") > 0).select(
        "file_id", "absent_columns"
    )


def extract_feed_rows(lines: DataFrame, excluded_files: DataFrame) -> DataFrame:
    """Return the data rows of all files not in ``excluded_files`` as one raw feed, with provenance columns."""
    rows = lines.filter("is_row").select(*FEED_COLUMNS, *PROVENANCE_COLUMNS)
    return lookup_join(rows, excluded_files.select("file_id"), ["file_id"], "left_anti")


def _explode_lines(
    files: DataFrame, add_file_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Explode file bodies into one row per ``line`` with its ``index``; both are null for an empty file.

    ``add_file_columns`` may derive columns from a file's ``lines`` array, which are copied to each of its rows.
    """
    is_large = F.octet_length("body") > _LARGE_BODY_BYTES
    lines_array = non_blank_lines(F.ltrim("body", F.lit(_BYTE_ORDER_MARK))).alias(
        "lines"
    )
    small_file_lines, large_file_lines = (
        add_file_columns(files.filter(condition).select("file_id", lines_array))
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
        .drop("lines")
        for condition in (~is_large, is_large)
    )
    return small_file_lines.union(
        large_file_lines.repartition("file_id", floor_div(F.col("index"), _CHUNK_LINES))
    )


def _blank_as_null(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", F.when(F.col("line").rlike(r"\S"), F.col("line")))


def _select_feed_columns(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    column_exprs = (
        f"get(cells, {index}) AS {name}" for index, name in enumerate(FEED_COLUMNS)
    )
    return parsed.selectExpr(
        "file_id", "is_row", *column_exprs, "broken_line", "types", *keep_columns
    )


def _parse_csv_bodies(files: DataFrame) -> DataFrame:
    lines = _explode_lines(
        files, lambda df: _with_layout(df, F.get("lines", 0)).drop("names")
    )
    return _parse_csv_cells(
        lines, F.coalesce(F.col("index") > 0, F.lit(False)), F.lit(False)
    )


def _with_layout(files: DataFrame, header: Column) -> DataFrame:
    """Resolve feed column positions and types once per file, from its header."""
    resolved = _resolve_column_positions(
        files.withColumn("names", delimited.cells(header))
    )
    return resolved.withColumn("types", _feed_column_types(lambda _: F.lit("string")))


def _parse_csv_cells(
    lines: DataFrame, is_row: Column, is_broken: Column, *keep_columns: str
) -> DataFrame:
    return lines.select(
        "*", once(F.when(~is_broken, delimited.cells(F.col("line")))).alias("values")
    ).select(
        "file_id",
        is_row.alias("is_row"),
        F.expr(
            f"array({', '.join(_CSV_CELL_SQL % index for index in range(len(FEED_COLUMNS)))})"
        ).alias("cells"),
        F.when(is_broken, F.col("line")).alias("broken_line"),
        F.when(~is_row, F.col("types")).alias("types"),
        *keep_columns,
    )


def _parse_json_cells(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Parse JSON lines, resolving columns per line. A line that isn't a valid JSON object has no columns."""
    parsed = lines.select(
        "file_id",
        "line",
        *keep_columns,
        once(variants.parse(F.col("line"))).alias("object"),
    )
    with_fields = parsed.withColumn("fields", variants.fields(F.col("object")))
    resolved = _resolve_column_positions(
        with_fields.withColumns(
            {"names": F.map_keys("fields"), "values": F.map_values("fields")}
        )
    )
    return resolved.select(
        "file_id",
        F.col("line").isNotNull().alias("is_row"),
        F.transform(
            "places", lambda position: _json_value_to_cell(F.get("values", position))
        ).alias("cells"),
        F.when(F.col("names").isNull(), F.col("line")).alias("broken_line"),
        _feed_column_types(
            lambda position: _infer_value_type(F.get("values", position))
        ).alias("types"),
        *keep_columns,
    )


def _resolve_column_positions(df: DataFrame) -> DataFrame:
    """Add ``places``, each feed column's index in ``names``. An exact match takes priority over a case-insensitive one."""

    def find_position(name: Column) -> Column:
        exact_match = F.array_position("names", name)
        case_insensitive_match = F.array_position(
            F.transform("names", lambda candidate: F.lower(candidate)), name
        )
        return (
            F.when(exact_match > 0, exact_match).otherwise(
                F.nullif(case_insensitive_match, F.lit(0))
            )
            - 1
        ).cast("int")

    return df.withColumn("places", F.transform(_feed_column_names(), find_position))


def _feed_column_types(get_type_at: Callable[[Column], Column]) -> Column:
    """Return each feed column's type by applying ``get_type_at`` to its position. Missing columns are null."""

    def resolve_type(position: Column, name: Column) -> Column:
        return F.when(F.get("names", position) == name, get_type_at(position)).when(
            position.isNotNull(), _OTHER_CASE
        )

    return F.zip_with("places", _feed_column_names(), resolve_type)


def _feed_column_names() -> Column:
    return F.split(F.lit(",".join(FEED_COLUMNS)), ",")


def _infer_value_type(value: Column) -> Column:
    """Infer the column type of a single JSON value. Arrays and objects are treated as strings."""
    json_type = variants.json_type(value)
    return (
        F.when(variants.is_string(value), "string")
        .when(variants.is_integer(value), "bigint")
        .when(json_type == "number", "double")
        .when(json_type.isin("boolean", "null"), json_type)
        .otherwise("string")
    )


def _infer_column_type(value_types: Column) -> Column:
    """Return the narrowest type that can hold all of a column's values."""
    types = F.sort_array(F.array_remove(value_types, "null"))
    return (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )


def _json_value_to_cell(value: Column) -> Column:
    """Format a JSON value as a CSV cell. The number 2e3 is expanded to decimal notation, but the string "2e3" isn't."""
    has_exponent = F.schema_of_variant(value) == "DOUBLE"
    decimal_string = F.when(
        has_exponent, value.try_cast("decimal(38,18)").cast("string")
    )
    return F.coalesce(decimal_string, value.cast("string"))
