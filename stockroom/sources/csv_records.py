"""Read multiline CSV, where quoted cells contain line breaks, in parallel splits.

A task that starts mid-file can't tell whether it is inside a quoted cell, which is why Spark reads such a
file in a single task. However, each line maps a starting quote state (inside or outside) to a definite ending
state, and so does a whole split. The first pass computes that transition for every split, and a prefix scan
over each file's splits gives their starting states. For well-formed CSV this is equivalent to quote parity,
but unlike parity it tolerates stray quotes, as in ``5" nail``.

The second pass joins lines into records within each partition. Only fragments of records that span a split
or batch boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.functions import delimited
from stockroom.functions.planning import once
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering, RunningMax
from stockroom.session import ship_library

# Longer records are assumed to be caused by an unclosed quote.
MAX_RECORD_BYTES = 64 << 20
# Broadcast threshold for the splits that start inside a quoted cell. Each split is keyed by just two numbers.
MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_KEY_COLUMNS = ["file_id", "_split"]
# Whether a line or split ends inside a quoted cell, for each starting state: outside quotes and inside quotes.
_ENDS_IN_QUOTES_COLUMNS = ["_from_outside", "_from_inside"]
# Equivalent of ``delimited.has_unclosed_quote`` for both starting states, for Arrow's linear-time regex engine.
_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_TEXT_PATTERN = r'(?:[^",][^,]*)?'
_UNCLOSED_CELL_PATTERN = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}")?{_UNQUOTED_TEXT_PATTERN},)*"{_QUOTED_TEXT_PATTERN}'
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UNCLOSED_CELL_PATTERN}\z",
    rf'^{_QUOTED_TEXT_PATTERN}(?:"{_UNQUOTED_TEXT_PATTERN},{_UNCLOSED_CELL_PATTERN})?\z',
)


class MixedHeadersError(ValueError):
    """Raised when files read as a single table have different headers."""


def has_multiline_records(lines: DataFrame, column: str = "line") -> bool:
    """Return whether any line has an unclosed quoted cell. The scan stops at the first match."""
    return not lines.filter(delimited.has_unclosed_quote(F.col(column))).isEmpty()


def single_line_records(lines: DataFrame) -> DataFrame:
    """Convert lines to the output format of ``assemble_records``, for files with one record per line."""
    return lines.withColumns(
        {"line": _strip_carriage_return(F.col("line")), "is_broken": F.lit(False)}
    )


def assemble_records(lines: DataFrame, max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Assemble (file_id, position, line) rows into records, taking the other columns from each record's first line.

    Lines must be split on LF only, so that line breaks inside cells are preserved exactly. The record is returned
    in ``line``, without its line terminator. ``is_broken`` is true if the file ends inside a quoted cell or the
    record exceeds ``max_bytes``. A broken record may span several rows, but none of its text is lost.
    """
    ship_library(lines.sparkSession)
    line = F.col("line")
    keyed_lines = lines.withColumn("_split", F.col("position.file_block_start"))
    in_quote_splits, split_count = storage.materialize_with_count(
        _find_splits_starting_in_quotes(keyed_lines), "splits"
    )
    if split_count <= MAX_BROADCAST_SPLITS:
        keyed_lines = keyed_lines.join(
            F.broadcast(in_quote_splits), _SPLIT_KEY_COLUMNS, "left"
        )
    else:
        keyed_lines = (
            keyed_lines.join(in_quote_splits, _SPLIT_KEY_COLUMNS, "left")
            .repartition(*_SPLIT_KEY_COLUMNS)
            .sortWithinPartitions("file_id", "position")
        )
    schema = (
        lines.schema.toNullable().add("_opens", "boolean").add("_closes", "boolean")
    )
    joined = keyed_lines.mapInArrow(
        lambda batches: _join_lines(batches, schema.names), schema
    )
    joined = storage.materialize(joined, "records")
    is_complete = F.col("_opens") & F.col("_closes")

    other_columns = [name for name in lines.columns if name != "line"]
    merged_fragments = _merge_record_fragments(
        joined.filter(~is_complete), other_columns, max_bytes
    )
    records = joined.filter(is_complete).drop("_opens").unionByName(merged_fragments)
    is_broken = ~F.col("_closes") | (F.octet_length(line) > max_bytes)
    return records.select(
        *other_columns,
        _strip_carriage_return(line).alias("line"),
        is_broken.alias("is_broken"),
    )


def find_header_records(records: DataFrame) -> DataFrame:
    """Return each file's ``source_uri`` and ``header``, the position and line of its first non-blank record."""
    header = F.min(
        F.when(F.col("line").rlike(r"\S"), F.struct("position", "line"))
    ).alias("header")
    # Each file has a single URI. ``collect_set`` allows hash aggregation, whereas ``max`` would sort every record.
    return records.groupBy("file_id").agg(
        header, F.array_max(F.collect_set("source_uri")).alias("source_uri")
    )


def records_to_table(records: DataFrame, *keep_columns: str) -> DataFrame:
    """Parse records into string columns named after the header that all their files share.

    As in Spark's CSV reader, blank lines are skipped, empty and missing cells are null, and extra cells are
    dropped. A broken record has null cells, with its raw text in ``_corrupt_record``.
    """
    headers = find_header_records(records).filter(F.isnotnull("header"))
    records = records.filter(F.col("line").rlike(r"\S"))
    headers = storage.materialize(
        headers.withColumn("names", delimited.cells(F.col("header.line"))), "headers"
    )
    distinct_headers = (
        headers.groupBy(F.transform("names", lambda name: F.lower(name)))
        .agg(F.max("names"))
        .take(2)
    )
    if len(distinct_headers) > 1:
        raise MixedHeadersError(
            "The files don't all have the same header, so they have to be read one by one"
        )
    lowercase_names, names = distinct_headers[0] if distinct_headers else ([], [])

    def build_column(index: int, name: str) -> Column:
        unique_name = (
            f"{name}{index}"
            if lowercase_names.count(lowercase_names[index]) > 1
            else name
        )
        return F.nullif(F.get("_cells", index), F.lit("")).alias(
            unique_name if name else f"_c{index}"
        )

    data_rows = lookup_join(
        records,
        headers.select("file_id", "header.position"),
        ["file_id", "position"],
        "left_anti",
    )
    cells = F.when(~F.col("is_broken"), delimited.cells(F.col("line")))
    return data_rows.select("*", once(cells).alias("_cells")).select(
        *(build_column(index, name) for index, name in enumerate(names)),
        F.when(F.col("is_broken"), F.col("line")).alias("_corrupt_record"),
        *keep_columns,
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _find_splits_starting_in_quotes(keyed_lines: DataFrame) -> DataFrame:
    """Return the splits that start inside quotes, using the ``_scan_quote_state`` prefix scan on one row per split."""
    summary_schema = keyed_lines.select(
        *_SPLIT_KEY_COLUMNS,
        *(F.lit(False).alias(name) for name in _ENDS_IN_QUOTES_COLUMNS),
    ).schema.toNullable()
    splits = keyed_lines.select(*_SPLIT_KEY_COLUMNS, "line").mapInArrow(
        _summarize_splits, summary_schema
    )
    from_outside, from_inside = map(F.col, _ENDS_IN_QUOTES_COLUMNS)
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn(
        "flipped",
        F.count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1,
    )
    last_reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("flipped")), True
    ).over(preceding_window)
    starts_inside = F.coalesce(last_reset_state, F.lit(False)) != F.col("flipped")
    return splits.select(
        *_SPLIT_KEY_COLUMNS, starts_inside.alias("_starts_inside")
    ).filter("_starts_inside")


def _ends_in_quotes(lines: pa.RecordBatch) -> list[np.ndarray]:
    """Compute both ``_ENDS_IN_QUOTES_COLUMNS`` for each line. Matches raw bytes, so invalid UTF-8 is safe."""
    line_bytes = lines["line"].cast(pa.large_binary())
    return [
        pc.match_substring_regex(line_bytes, pattern).to_numpy(zero_copy_only=False)
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    ]


def _scan_quote_state(
    from_outside: np.ndarray, from_inside: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return the quote state after each line. A line preserves the state, flips it, or resets it to a fixed value."""
    flipped = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(flipped)), -1)
    )
    return (
        np.where(
            last_reset_index >= 0,
            (from_outside ^ flipped)[last_reset_index],
            starts_inside,
        )
        ^ flipped
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group batches by split key, since a task may read several splits in sequence."""

    def slice_batches() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            file_ids, offsets = (batch[name].to_numpy() for name in _SPLIT_KEY_COLUMNS)
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (offsets[1:] != offsets[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield (file_ids[start], offsets[start]), batch.slice(start, end - start)

    return (
        (split_key, map(itemgetter(1), slices))
        for split_key, slices in groupby(slice_batches(), itemgetter(0))
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split_key, split_batches in _group_by_split(batches):
        states = False, True
        for transitions in map(_ends_in_quotes, split_batches):
            states = [_scan_quote_state(*transitions, state)[-1] for state in states]
        yield pa.record_batch(
            [[value] for value in (*split_key, *states)],
            [*_SPLIT_KEY_COLUMNS, *_ENDS_IN_QUOTES_COLUMNS],
        )


def _join_lines(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for _, split_batches in _group_by_split(batches):
        in_quotes = None
        for lines in split_batches:
            starts_inside = (
                lines["_starts_inside"][0].is_valid if in_quotes is None else in_quotes
            )
            states = _scan_quote_state(*_ends_in_quotes(lines), starts_inside)
            in_quotes = states[-1]
            record_offsets = np.concatenate(
                [[0], np.flatnonzero(~states[:-1]) + 1, [len(lines)]]
            )
            first_lines = lines.drop_columns("line").take(record_offsets[:-1])
            computed_columns = {
                "line": pc.binary_join(
                    pa.ListArray.from_arrays(record_offsets, lines["line"]), "\n"
                ),
                "_opens": (record_offsets[:-1] > 0) | (not starts_inside),
                "_closes": ~states[record_offsets[1:] - 1],
            }
            yield pa.record_batch(
                [
                    (
                        computed_columns[name]
                        if name in computed_columns
                        else first_lines[name]
                    )
                    for name in names
                ],
                names,
            )


def _merge_record_fragments(
    fragments: DataFrame, other_columns: list[str], max_bytes: int
) -> DataFrame:
    """Merge each fragment into the most recently opened record. Fragments of an oversized record stay separate."""
    fragments = storage.materialize(fragments, "pieces")
    record_key = ["file_id", "_record"]
    fragments = Ordering.sample(fragments, "file_id", ["position"]).with_columns(
        fragments, _record=RunningMax(F.when(F.col("_opens"), F.col("position")))
    )
    size_checks = fragments.groupBy(*record_key).agg(
        (F.sum(F.octet_length("line")) <= max_bytes).alias("_fits")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("position", "line")))
    merged = (
        lookup_join(fragments, size_checks, record_key)
        .groupBy(*record_key, F.when(~F.col("_fits"), F.col("position")))
        .agg(
            F.min_by(F.struct(*other_columns), "position").alias("_first"),
            F.array_join(sorted_fragments["line"], "\n").alias("line"),
            F.bool_or(F.col("_closes") & F.col("_fits")).alias("_closes"),
        )
    )
    return merged.select("_first.*", "line", "_closes")
