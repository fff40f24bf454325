"""Store token ids in fixed-width bit-packed files, with random access by document.

A token dataset is a directory with this layout:

``ids/<shard>.bin``  blocks of whole documents in ascending ``doc_id`` order. Ids use the minimum bit width
                     for the vocabulary, least significant bit first. Blocks are padded to a multiple of eight ids
``documents/``       Parquet: each document's shard, block byte offset and position within the block
``shards/``          Parquet: each shard's start offset, i.e. the total number of ids in preceding shards
``format.json``      the bit width and end-of-document id. Written last, so it serves as the commit marker

Each task writes its shard to a hidden file and renames it on completion. Retries are idempotent: a retried
task receives the same documents and overwrites the file with identical content.
"""

import json
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import storage, task_files
from stockroom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    list_array,
    configure_session,
    ranges,
    batches_to_rows,
    get_shuffle_partitions,
    text_or_empty,
)
from stockroom.llm.vocabulary import Vocabulary, worker_encoder
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering

_INDEX_SCHEMA = "doc_id bigint, shard int, block_offset bigint, position bigint, shard_position bigint, n_tokens bigint"


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids below ``2 ** bit_width``, zero-padded to a multiple of eight. Eight ids take ``bit_width`` bytes."""
    lanes = np.concatenate([ids, np.zeros(-len(ids) % 8, ids.dtype)]).reshape(-1, 8)
    packed = np.zeros((len(lanes), bit_width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = lanes[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack_ids(packed: bytes, bit_width: int) -> np.ndarray:
    """Decode the output of ``pack_ids``. The result includes the zero padding."""
    padded = packed + bytes(bit_width + 8)
    lanes = np.empty((len(packed) // bit_width, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        lanes[:, lane] = (
            np.ndarray(len(lanes), "<u8", padded, byte_offset, (bit_width,)) >> shift
            & (1 << bit_width) - 1
        )
    return lanes.ravel()


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int
) -> "TokenFiles":
    """Tokenize each full ``text``, append ``end_id`` and write the ids to a new or empty directory.

    The texts are range-partitioned by ``doc_id`` in a single shuffle, with one shard per partition. A null
    text is treated as empty and produces only ``end_id``. Null ids sort first. Rows with duplicate ids are
    all written, ordered by text hash. Other columns are ignored, and empty input produces an empty dataset.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} isn't a token id")
    spark = configure_session(docs.sparkSession)
    folder = storage.require_empty_output(spark, folder)
    bit_width = max(vocabulary.size - 1, end_id, 1).bit_length()
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        stream = None
        tokens_written = 0
        with ExitStack() as stack:
            for batch in batches:
                stream = stream or stack.enter_context(
                    task_files.whole_file(_shard_path(folder, shard))
                )
                ids, offsets = worker_encoder(broadcast_vocabulary.value).encode(
                    batch["text"]
                )
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "block_offset": np.full(len(batch), stream.tell()),
                        "position": offsets[:-1],
                        "shard_position": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                stream.write(pack_ids(ids, bit_width))
                tokens_written += len(ids)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    index = _range_partition_and_sort(texts).mapInArrow(write_shard, _INDEX_SCHEMA)
    index.write.parquet(storage.join(folder, "documents"))

    files = TokenFiles(spark, folder, bit_width, end_id)
    shard_sizes = (
        files._documents().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    # The unpartitioned window is safe because there is only one row per shard.
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        storage.join(folder, "shards")
    )
    storage.publish_text(
        spark,
        storage.join(folder, "format.json"),
        json.dumps({"bits": bit_width, "end_id": end_id}),
    )
    return files


def _range_partition_and_sort(texts: DataFrame) -> DataFrame:
    """Range-partition by ``doc_id`` into roughly equal row counts and sort within each partition.

    The boundaries are computed without reading ``text``, unless a single id fills an entire partition.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    quantiles = [index / num_partitions for index in range(num_partitions)]
    lower_bounds = (
        texts.agg(
            F.percentile_approx(
                F.coalesce("doc_id", F.lit(-(2**63))), quantiles, 100 * num_partitions
            )
        ).first()[0]
        or []
    )
    if len(set(lower_bounds)) < len(lower_bounds):
        return texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_ordering = Ordering(
        None,
        ("doc_id",),
        tuple(json.dumps({"doc_id": bound}) for bound in lower_bounds[1:]),
    )
    return (
        id_ordering.sliced(texts)
        .repartitionById(num_partitions, "_slice")
        .sortWithinPartitions(*sort_keys)
        .select(texts.columns)
    )


@dataclass(frozen=True)
class TokenFiles:
    """A handle to a fully written token dataset."""

    spark: SparkSession
    folder: str
    bits: int
    end_id: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenFiles":
        """Open the dataset in ``folder``. Raises an error if the write never completed."""
        metadata = json.loads(
            storage.read_text(spark, storage.join(folder, "format.json"))
        )
        return cls(
            configure_session(spark),
            storage.qualify_path(spark, folder),
            metadata["bits"],
            metadata["end_id"],
        )

    def index(self) -> DataFrame:
        """Return the location of each document. ``start`` is the total number of ids in all preceding documents."""
        shards = self.spark.read.schema("shard int, shard_start bigint").parquet(
            storage.join(self.folder, "shards")
        )
        start = (F.col("shard_start") + F.col("shard_position")).alias("start")
        return lookup_join(self._documents(), shards, ["shard"]).select(
            "doc_id", start, "n_tokens", "shard", "block_offset", "position"
        )

    def read(
        self, index_rows: DataFrame | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the given rows of ``index()``, or for all documents by default.

        Only the byte range from the first to the last requested document of each block is read. With ``as_bytes``,
        ``ids`` is a binary value of little-endian uint32s instead of an array, ready to load into a tensor.
        """
        folder, bit_width = self.folder, self.bits

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (shard, block_offset), rows in groupby(
                batches_to_rows(batches), itemgetter(0, 1)
            ):
                _, _, positions, lengths, doc_ids, starts = zip(*rows)
                positions = np.array(positions)
                lengths = np.array(lengths)
                start_group = positions[0] // 8
                end_group = -(-(positions[-1] + lengths[-1]) // 8)
                with task_files.open_file(_shard_path(folder, shard)) as file:
                    packed = file.read_at(
                        (end_group - start_group) * bit_width,
                        block_offset + start_group * bit_width,
                    )
                ids = unpack_ids(packed, bit_width).take(
                    ranges(positions - start_group * 8, lengths)
                )
                offsets = lengths_to_offsets(lengths)
                ids_column = (
                    binary_array(ids, offsets * 4).cast(pa.binary())
                    if as_bytes
                    else list_array(ids, offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": pa.array(starts, pa.int64()),
                        "ids": ids_column,
                    }
                )

        location_cols = ["shard", "block_offset", "position"]
        # The index is tiny relative to the ids it points to, so Spark must not derive the partition count from it.
        return (
            (self.index() if index_rows is None else index_rows)
            .select(*location_cols, "n_tokens", "doc_id", "start")
            .repartition(get_shuffle_partitions(self.spark), "shard", "block_offset")
            .sortWithinPartitions(*location_cols)
            .mapInArrow(
                read_blocks,
                f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}",
            )
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            storage.join(self.folder, "documents")
        )


def _shard_path(folder: str, shard: int) -> str:
    return storage.join(folder, "ids", f"{shard:06d}.bin")
