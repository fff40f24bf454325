"""Read a full collection from an external document store, one range per task."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockroom.session import configure, ship_library

DOCUMENTS_PER_RANGE = 200_000
_SAMPLES_PER_RANGE = 16
_DOCUMENTS_PER_BATCH = 1000


class StoreReadError(RuntimeError):
    """Raised when a document store can't be read. The message never includes its URI or credentials."""


class Collection(Protocol):
    """A readable document collection. It is serialized to the executors, so it holds settings but no connection."""

    def ranges(self) -> list[str]:
        """Return serialized ranges that together cover every document exactly once."""

    def documents(self, range_spec: str) -> Iterator[str]:
        """Yield the documents in one range as Extended JSON. Runs on an executor."""


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection, range-partitioned on sampled ids. Requires ``pymongo`` on the driver and executors."""

    uri: str = field(repr=False)
    database: str
    collection: str

    def ranges(self) -> list[str]:
        import pymongo
        from bson import json_util

        with pymongo.MongoClient(self.uri) as client:
            source = client.get_database(self.database).get_collection(self.collection)
            sample_size = (
                source.estimated_document_count() // DOCUMENTS_PER_RANGE + 1
            ) * _SAMPLES_PER_RANGE
            pipeline = [
                {"$sample": {"size": sample_size}},
                {"$group": {"_id": "$_id"}},
                {"$sort": {"_id": 1}},
            ]
            split_points = list(source.aggregate(pipeline, allowDiskUse=True))[
                _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
            ]
        return [
            json_util.dumps(bounds)
            for bounds in zip([None, *split_points], [*split_points, None])
        ]

    def documents(self, range_spec: str) -> Iterator[str]:
        import pymongo
        from bson import json_util

        lower_bound, upper_bound = json_util.loads(range_spec)
        with pymongo.MongoClient(self.uri) as client:
            # Use index bounds, which span all BSON types. A range filter would only match ids of one type.
            cursor = (
                client.get_database(self.database)
                .get_collection(self.collection)
                .find()
                .hint("_id_")
            )
            cursor = cursor.min(list(lower_bound.items())) if lower_bound else cursor
            cursor = cursor.max(list(upper_bound.items())) if upper_bound else cursor
            yield from map(json_util.dumps, cursor)


def read_collection(spark: SparkSession, collection: Collection) -> DataFrame:
    """Read every document as a string in the ``doc`` column. A retried task rereads its entire range."""
    ship_library(configure(spark))
    try:
        ranges = collection.ranges()
    except Exception as error:
        raise _sanitize_error(error) from None

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_ids = [
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ]
        documents = (
            document
            for range_id in range_ids
            for document in collection.documents(ranges[range_id])
        )
        try:
            while document_batch := list(islice(documents, _DOCUMENTS_PER_BATCH)):
                yield pa.record_batch({"doc": pa.array(document_batch, pa.string())})
        except Exception as error:
            raise _sanitize_error(error) from None

    return spark.range(0, len(ranges), 1, max(len(ranges), 1)).mapInArrow(
        read_ranges, "doc string"
    )


def _sanitize_error(error: Exception) -> StoreReadError:
    """Keep only the exception type, because client error messages can include the connection URI."""
    return StoreReadError(f"Couldn't read the collection: {type(error).__name__}")
