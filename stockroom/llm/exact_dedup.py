"""Exact deduplication using Patricia tries of the full texts.

Each input task first deduplicates map-side in a trie, so even a text that makes up a third of the corpus is
emitted once per task. The remaining rows are partitioned by length and content hash and inserted into tries
again, whose terminal nodes keep the lowest-ranked row. The hash is only used for partitioning: equality compares
all bytes. A trie that exceeds its memory budget spills subtrees to shared storage for another pass.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stockroom import storage
from stockroom.llm.batches import (
    rows_to_batches,
    configure_session,
    batches_to_rows,
    text_or_empty,
)
from stockroom.llm.trie import ENTRY_BYTES, RadixTrie
from stockroom.operators.joins import lookup_join

TRIE_BYTES = 64 << 20

KeepStrategy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared byte for byte, with null treated as empty. Each group keeps its smallest or largest
    integer ``doc_id``; a null id is kept only if the group has no other. Duplicate rows are counted
    separately, and all rows with the retained id are marked as kept. Other columns are ignored, and empty
    input gives empty output.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    groups = _aggregate_duplicates(
        texts, keep, trie_bytes, F.unhex(F.sha2("text", 256))
    ).select(
        F.col("text").alias("digest"),
        F.col("row.doc_id").alias("keep_id"),
        F.col("count").alias("group_size"),
    )
    # Use the digest as the join key to avoid shuffling the texts a second time.
    members = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    return lookup_join(members, groups, ["digest"], "left").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return exactly one full row per distinct ``text``, chosen as in ``find_exact_duplicates``.

    Ties on text and id are broken by a hash of the other columns, so the result is deterministic.
    Each row is shuffled once together with its text, so no join is needed.
    """
    deduplicated = _aggregate_duplicates(docs, keep, trie_bytes, F.col("text"))
    text = F.concat(F.col("row.text"), F.col("text").cast("string"))
    return deduplicated.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _aggregate_duplicates(
    docs: DataFrame, keep: KeepStrategy, trie_bytes: int, stored_text: Column
) -> DataFrame:
    """Return one row per distinct text, with ``stored_text`` as ``text``, its ``count`` and the retained ``row``."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    configure_session(docs.sparkSession)
    doc_id = F.col("doc_id").cast("bigint")
    # Replace the text inside the row struct with an empty string, preserving nulls.
    row = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
    entries = docs.select(
        text_or_empty().cast("binary").alias("text"),
        (doc_id if keep == "smallest" else F.bitwise_not(doc_id)).alias("rank"),
        row.alias("row"),
    ).select(
        "text",
        "rank",
        F.xxhash64(F.to_json("row")).alias("tiebreak"),
        "row",
        F.lit(1).cast("bigint").alias("count"),
        F.lit(False).alias("is_settled"),
    )
    schema = entries.schema.toNullable()
    deduplicate = partial(
        _deduplicate_with_trie, schema=to_arrow_schema(schema), budget=trie_bytes
    )
    partition_keys = [F.octet_length("text"), F.xxhash64("text")]
    pending = entries.mapInArrow(
        partial(deduplicate, sees_all_copies=False), schema
    ).repartition(*partition_keys)

    pass_results = []
    while True:
        spill_metrics = Observation()
        result = pending.mapInArrow(
            partial(deduplicate, sees_all_copies=True), schema
        ).observe(
            spill_metrics,
            F.sum(
                F.when(~F.col("is_settled"), F.octet_length("text") + ENTRY_BYTES)
            ).alias("bytes"),
        )
        text = F.when(F.col("is_settled"), stored_text).otherwise(F.col("text"))
        result = storage.materialize(result.withColumn("text", text), "owners")
        pass_results.append(result.where("is_settled").select("text", "row", "count"))
        if not spill_metrics.get["bytes"]:
            return reduce(DataFrame.union, pass_results)
        pending = result.where("NOT is_settled").repartition(
            2 * spill_metrics.get["bytes"] // trie_bytes + 1, *partition_keys
        )


def _deduplicate_with_trie(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    budget: int,
    sees_all_copies: bool,
) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[tuple]:
        trie = RadixTrie()
        for text, rank, tiebreak, row, count, _ in batches_to_rows(batches):
            owner = _Owner(rank, tiebreak, row)
            if not trie.insert(text, owner, count):
                yield text, owner, count, False
            elif trie.size > budget and not sees_all_copies:
                yield from ((*entry, False) for entry in trie.entries())
                trie = RadixTrie()
            while trie.size > budget and (subtree := trie.spill()):
                yield from ((*entry, False) for entry in subtree)
        yield from ((*entry, sees_all_copies) for entry in trie.entries())

    rows = (
        (text, owner.rank, owner.tiebreak, owner.row, count, is_settled)
        for text, owner, count, is_settled in iter_entries()
    )
    return rows_to_batches(rows, schema)


class _Owner:
    """A candidate row to keep for a text. The lowest (rank, tiebreak) is kept, and rows with a null id sort last."""

    __slots__ = ("rank", "tiebreak", "row")

    def __init__(self, rank: int | None, tiebreak: int, row: dict):
        self.rank = rank
        self.tiebreak = tiebreak
        self.row = row

    def __lt__(self, other: "_Owner") -> bool:
        return (self.rank is None, self.rank, self.tiebreak) < (
            other.rank is None,
            other.rank,
            other.tiebreak,
        )
