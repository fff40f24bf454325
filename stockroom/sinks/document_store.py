"""Upsert documents into an external document store from the executors."""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from math import ceil
from time import time_ns
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.ranking import latest_per_key
from stockroom.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from stockroom.session import ship_library
from stockroom.sinks.store_replies import INSERTED, QUEUED, REFUSED, Reply
from stockroom.sinks.table import empty_dataframe
from stockroom.task_files import read_if_present, whole_file

REQUESTS_PER_BULK = 1000
# Sending is far more expensive than reading, so tasks are sized by document count rather than file size.
DOCUMENTS_PER_TASK = 25_000

#: Unordered bulk upsert by ``_id``. A rejected document does not block the others.
BulkUpsert = Callable[[list[dict]], Reply]

_REPLY_SCHEMA = f"""
    _id string, outcome string, reasons array<struct<path: string, rule: string>>,
    written bigint, document struct<{DOCUMENT_SCHEMA}>
"""
_REASONS_ARROW_TYPE = pa.list_(pa.struct({"path": pa.string(), "rule": pa.string()}))


class DocumentStore(Protocol):
    """A document sink. It is serialized to the executors, so it holds configuration but no open connection."""

    def connect(self) -> AbstractContextManager[BulkUpsert]:
        """Open a connection. This runs on an executor."""


class LoadCounts(NamedTuple):
    """Document counts for one load, as reported by the store."""

    sent: int
    refused: int
    inserted: int
    #: Documents that were inserted or modified.
    written: int


class StoreLoadResult(NamedTuple):
    """The result of one load. The DataFrames are materialized, so reading them does not resend documents."""

    receipt: LoadCounts
    #: Each ``_id`` with its ``outcome``: inserted, matched, refused, or queued in an outbox. Rejected
    #: documents include the store's ``reasons``.
    outcomes: DataFrame
    #: The rejected documents, unchanged, with their ``reasons``.
    refused: DataFrame


@dataclass(frozen=True)
class MongoStore:
    """A MongoDB collection. Requires ``pymongo`` on the executors."""

    uri: str = field(repr=False)
    database: str
    collection: str

    @contextmanager
    def connect(self) -> Iterator[BulkUpsert]:
        import pymongo

        def bulk_upsert(documents: list[dict]) -> Reply:
            requests = [
                pymongo.ReplaceOne({"_id": doc["_id"]}, doc, upsert=True)
                for doc in documents
            ]
            try:
                result = target.bulk_write(requests, ordered=False).bulk_api_result
            except pymongo.errors.BulkWriteError as error:
                result = error.details
            return Reply.of_bulk_result(result, len(documents))

        with pymongo.MongoClient(self.uri) as client:
            target = client.get_database(self.database).get_collection(self.collection)
            yield bulk_upsert


@dataclass(frozen=True)
class OutboxStore:
    """A sink that queues upsert requests in a shared directory as Extended JSON Lines.

    Use it for dry runs, or for stores that the cluster can't reach. An import tool in upsert mode
    applies the files later in file name order; each name is prefixed with the send timestamp.
    """

    folder: str = field(repr=False)
    database: str
    collection: str

    @property
    def path(self) -> str:
        return storage.join(self.folder, self.database, self.collection)

    @contextmanager
    def connect(self) -> Iterator[BulkUpsert]:
        def bulk_upsert(documents: list[dict]) -> Reply:
            lines = (
                json.dumps(doc, default=_to_extended_date, ensure_ascii=False)
                for doc in documents
            )
            outbox_file.write("".join(f"{line}\n" for line in lines).encode())
            return Reply([QUEUED] * len(documents), [None] * len(documents), written=0)

        with whole_file(
            f"{self.path}/{time_ns()}-{uuid.uuid4().hex}.json"
        ) as outbox_file:
            yield bulk_upsert

    def received(self, spark: SparkSession) -> DataFrame:
        """Return the state the store would have: the latest document sent for each ``_id`` across all loads."""
        schema = DOCUMENT_SCHEMA.replace("timestamp", "struct<`$date`: timestamp>")
        if storage.exists(spark, self.path):
            requests = (
                spark.read.schema(schema)
                .json(self.path)
                .select("*", "_metadata.file_name")
            )
        else:
            requests = empty_dataframe(spark, f"{schema}, file_name string")
        loaded_at = F.col("pipeline_loaded_at")["$date"]
        documents = requests.withColumn("pipeline_loaded_at", loaded_at)
        return latest_per_key(documents, ["_id"], ["file_name"]).drop("file_name")


def open_store(
    spark: SparkSession, address: str, database: str, collection: str
) -> DocumentStore:
    """Return a ``MongoStore`` for a ``mongodb://`` or ``mongodb+srv://`` URI, or an ``OutboxStore`` for a path."""
    if address.lower().startswith(("mongodb://", "mongodb+srv://")):
        return MongoStore(address, database, collection)
    return OutboxStore(storage.qualify_path(spark, address), database, collection)


def upsert_documents(
    documents: DataFrame, store: DocumentStore, bulk_size: int = REQUESTS_PER_BULK
) -> StoreLoadResult:
    """Upsert every document by ``_id`` and return the store's outcome for each.

    Each task handles a range of about ``DOCUMENTS_PER_TASK`` ids, opens one connection and sends bulk requests of
    consecutive ids, so that each request touches a contiguous range of the store's index. Null fields are omitted
    and the load timestamp is sent as a date.

    Upserts are idempotent, but the store would report a resent document as matched and unmodified. Each reply is
    therefore checkpointed to shared storage on arrival, and a retried task sends only the bulk requests without a
    saved reply. This requires deterministic partitions, so ``documents`` should be a materialized table.
    """
    spark = documents.sparkSession
    ship_library(spark)
    saved_replies = storage.qualify_path(
        spark, storage.create_scratch_folder(spark, "replies")
    )
    send_partition = partial(_send_partition, store, bulk_size, saved_replies)
    metrics, outcome = Observation(), F.col("outcome")
    replies = (
        _partition_by_id_range(documents)
        .mapInArrow(send_partition, _REPLY_SCHEMA)
        .observe(
            metrics,
            F.count("*").alias("sent"),
            *(F.count_if(outcome == kind).alias(kind) for kind in (REFUSED, INSERTED)),
            F.coalesce(F.sum("written"), F.lit(0)).alias("written"),
        )
    )
    replies = storage.materialize(replies, "outcomes")
    rejected = replies.filter(outcome == REFUSED).select("document.*", "reasons")
    return StoreLoadResult(
        LoadCounts(**metrics.get), replies.select("_id", "outcome", "reasons"), rejected
    )


def _partition_by_id_range(documents: DataFrame) -> DataFrame:
    """Range-partition and sort by ``_id``. Documents with the same id share a partition and keep their input order."""
    num_partitions = max(ceil(documents.count() / DOCUMENTS_PER_TASK), 1)
    numbered = documents.select(
        *DOCUMENT_COLUMNS, F.monotonically_increasing_id().alias("_number")
    )
    return (
        numbered.repartitionByRange(num_partitions, "_id")
        .sortWithinPartitions("_id", "_number")
        .drop("_number")
    )


def _send_partition(
    store: DocumentStore,
    bulk_size: int,
    saved_replies: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bulk_upsert = None
    chunks = (
        batch.slice(start, bulk_size)
        for batch in batches
        for start in range(0, len(batch), bulk_size)
    )
    with ExitStack() as stack:
        for index, chunk in enumerate(chunks):
            ids_hash = hashlib.sha256(
                json.dumps(chunk["_id"].to_pylist()).encode()
            ).hexdigest()
            reply_path = f"{saved_replies}/{ids_hash}-{index}"
            if saved_reply := read_if_present(reply_path):
                reply = Reply(*json.loads(saved_reply))
            else:
                bulk_upsert = bulk_upsert or stack.enter_context(store.connect())
                reply = bulk_upsert(list(map(_drop_null_fields, chunk.to_pylist())))
                # Don't checkpoint queued requests: they are lost if the task fails, so a retry must resend them.
                if QUEUED not in reply.outcomes:
                    with whole_file(reply_path) as file:
                        file.write(json.dumps(reply).encode())
            yield _reply_to_record_batch(reply, chunk)


def _reply_to_record_batch(reply: Reply, chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Convert a bulk reply to one row per request.

    The first row holds the ``written`` count for the whole chunk. Only rejected rows include their document.
    """
    is_accepted = pa.array([outcome != REFUSED for outcome in reply.outcomes])
    return pa.record_batch(
        {
            "_id": chunk["_id"],
            "outcome": pa.array(reply.outcomes, pa.string()),
            "reasons": pa.array(
                [errors and list(map(tuple, errors)) for errors in reply.reasons],
                _REASONS_ARROW_TYPE,
            ),
            "written": pa.array([reply.written] + [0] * (len(chunk) - 1), pa.int64()),
            "document": pa.StructArray.from_arrays(
                chunk.columns, chunk.column_names, mask=is_accepted
            ),
        }
    )


def _drop_null_fields(document: dict) -> dict:
    return {
        name: _drop_null_fields(value) if isinstance(value, dict) else value
        for name, value in document.items()
        if value is not None
    }


def _to_extended_date(time: datetime) -> dict:
    return {
        "$date": time.astimezone(UTC)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    }
