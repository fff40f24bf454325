"""Write web pages to WARC archives, and read archives of any size in parallel.

An archive has no index, and its magic bytes can also occur inside a payload, which may even contain
whole records. Each task therefore scans one split (byte range) for candidate records and computes each
one's successor offset. The real records are those reachable from the start of the file. They are found by
pointer jumping: inside the task within a split, and with a logarithmic number of joins across splits.
"""

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockroom import storage, task_files
from stockroom.llm.batches import (
    rows_to_batches,
    configure_session,
    batches_to_rows,
    get_shuffle_partitions,
    text_or_empty,
)
from stockroom.llm.warc_records import (
    Record,
    Split,
    gzip_member,
    parse_http_message,
    build_page_record,
)
from stockroom.operators.joins import lookup_join

SPLIT_BYTES = 4 << 20

_CANDIDATES_SCHEMA = "path string, size bigint, offset bigint, jump bigint"
_RECORDS_SCHEMA = (
    "path string, offset bigint, record_type string, url string, page_id bigint, refers_to bigint,"
    " payload binary, payload_bytes bigint, payload_digest string, headers map<string, string>"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row (page_id, url, html) to a new or empty directory, and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is
    written as a response and the others as revisits of it. Each task writes one archive, which is
    committed atomically and overwritten if the task is retried.

    Null html is written as empty, a null or empty url as ``about:blank``, and characters not allowed in
    a header are percent-encoded. A revisit never refers to a null id. Duplicate rows each get a record,
    and all those with the smallest id are responses. Other columns are ignored. Empty input writes no archives.
    """
    spark = configure_session(pages_df.sparkSession)
    output_dir = storage.require_empty_output(spark, output_dir)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload,
        F.sha2(payload, 256).alias("digest"),
    )
    duplicates_df = (
        payloads_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    # Materialize the duplicates so Spark knows whether it can broadcast them and avoid shuffling the payloads.
    joined_df = lookup_join(
        payloads_df,
        storage.materialize(duplicates_df.drop("copies"), "repeated"),
        ["digest"],
        "left",
    )
    original_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = storage.join(
            output_dir, f"{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
        )
        stream, count = None, 0
        with ExitStack() as stack:
            for count, page in enumerate(batches_to_rows(batches), 1):
                stream = stream or stack.enter_context(
                    task_files.whole_file(path, buffer_size=1 << 20)
                )
                record = build_page_record(*page, warc_date)
                stream.write(gzip_member(record) if compress else record)
        if count:
            yield pa.record_batch({"path": [path], "records": [count]})

    records_df = joined_df.select("page_id", "url", "payload", "digest", original_id)
    files_df = storage.materialize(
        records_df.mapInArrow(write_archive, "path string, records bigint"), "archives"
    )
    storage.write_text(spark, storage.join(output_dir, "_SUCCESS"), "")
    return files_df


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a path into one row per record.

    ``payload`` is the HTTP body, the whole block for a non-HTTP record, or null for a revisit.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the payload, or taken from
    the headers for a revisit. ``headers`` holds all fields, keyed by lower-case name. A file that is
    truncated or corrupt, or has several records in one gzip member, raises an error with the offset.
    """
    configure_session(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    split_offset = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("offset")
    splits_df = files_df.where("length > 0").select(
        "path", F.col("length").alias("size"), split_offset
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                row
                for split in batches_to_rows(batches)
                for row in _scan_candidate_offsets(*split, split_bytes)
            ),
            candidate_schema,
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                row
                for split in batches_to_rows(batches)
                for row in _read_split_records(*split, split_bytes)
            ),
            record_schema,
        )

    candidate_schema, record_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_CANDIDATES_SCHEMA, _RECORDS_SCHEMA)
    )
    size_observation = Observation()
    candidates_df = (
        _repartition_splits(splits_df)
        .mapInArrow(scan_splits, _CANDIDATES_SCHEMA)
        .observe(size_observation, F.max("size").alias("size"))
    )
    candidates_df = storage.materialize(candidates_df, "candidates")
    max_chain_length = max((size_observation.get["size"] or 0) - 1, 0) // split_bytes
    return _repartition_splits(
        _resolve_split_starts(candidates_df, max_chain_length)
    ).mapInArrow(read_splits, _RECORDS_SCHEMA)


def _repartition_splits(splits_df: DataFrame) -> DataFrame:
    """Use a fixed partition count. Each row represents megabytes of work, so Spark must not coalesce by row size."""
    num_partitions = get_shuffle_partitions(splits_df.sparkSession)
    return splits_df.select("path", "size", "offset").repartition(
        num_partitions, "path", "offset"
    )


def _scan_candidate_offsets(
    path: str, size: int, start: int, split_bytes: int
) -> Iterator[tuple]:
    """Return the candidate records of one split, each with the offset where its successor chain exits the split.

    The exit offset is null if the chain is broken. Offset 0 is always included, so that reading fails
    if the file doesn't start with a record.
    """
    end = min(start + split_bytes, size)
    with task_files.open_file(path) as file:
        successors = list(Split(file, start, end, path.endswith(".gz")).candidates())
    jumps = {} if start else {0: None}
    for offset, successor in reversed(successors):
        jumps[offset] = successor if successor >= end else jumps.get(successor)
    return ((path, size, offset, jump) for offset, jump in jumps.items())


def _resolve_split_starts(candidates_df: DataFrame, max_chain_length: int) -> DataFrame:
    """Find the first real record of each split by pointer jumping. Each iteration doubles the jump length."""
    join_keys = ["path", "offset"]

    def select_jump_targets(df: DataFrame, *extra_columns: Column) -> DataFrame:
        return df.where("jump < size").select(
            "path", F.col("jump").alias("offset"), *extra_columns
        )

    # A split can only be entered at a jump target, which leaves about one candidate per split.
    entry_points_df = candidates_df.join(
        select_jump_targets(candidates_df).distinct(), join_keys, "left_semi"
    )
    nodes_df = (
        candidates_df.where("offset = 0")
        .unionByName(entry_points_df)
        .withColumn("is_reached", F.col("offset") == 0)
    )
    for _ in range(max_chain_length.bit_length()):
        nodes_df = storage.materialize(nodes_df, "jumps")
        reached_df = select_jump_targets(
            nodes_df.where("is_reached"), F.lit(True).alias("is_hit")
        )
        next_jumps_df = nodes_df.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("next_jump")
        )
        nodes_df = (
            nodes_df.join(reached_df, join_keys, "left")
            .join(next_jumps_df, ["path", "jump"], "left")
            .select(
                "path",
                "size",
                "offset",
                F.col("next_jump").alias("jump"),
                (F.col("is_reached") | F.isnotnull("is_hit")).alias("is_reached"),
            )
        )
    return nodes_df.where("is_reached")


def _read_split_records(
    path: str, size: int, offset: int, split_bytes: int
) -> Iterator[tuple]:
    """Yield the records from a verified offset to the end of its split."""
    end = min((offset // split_bytes + 1) * split_bytes, size)
    with task_files.open_file(path) as file:
        split = Split(file, offset, end, path.endswith(".gz"))
        while offset < end and (result := split.read(offset)):
            yield path, offset, *_record_to_row(result[0])
            offset = result[1]
        # If the next split's first record is corrupt, no task reads that split, so report the error here.
        if offset < end or offset < size and not split.successor(offset):
            raise ValueError(f"{path} has no whole WARC record at offset {offset}")


def _record_to_row(record: Record) -> tuple:
    fields = record.fields
    record_type = record.fields.get("warc-type")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_http_message(record.block) if is_http else ({}, record.block)
    )
    if record_type == "revisit":
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        payload_values = (
            None,
            _parse_int(http_headers.get("content-length")),
            digest if algorithm == "sha256" else None,
        )
    else:
        payload_values = payload, len(payload), hashlib.sha256(payload).hexdigest()
    page_ids = _parse_int(fields.get("page-id")), _parse_int(
        fields.get("refers-to-page-id")
    )
    return (
        record_type,
        fields.get("warc-target-uri"),
        *page_ids,
        *payload_values,
        fields,
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
