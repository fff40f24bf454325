"""Align the tokens that two tokenizers produce for the same texts, using sparse matrix products.

Each batch yields two token-by-byte incidence matrices, A and B. The nonzero entries of ``A @ B.T`` are the
overlapping token pairs. Connected overlaps form a group, which ends at a token boundary common to both sides.
The product of the two token-by-group incidence matrices gives the links: all token pairs in the same group.

Texts are never shuffled. For statistics, tokens with the same id in a text share one row of the group incidence
matrix, so the links of a long group are counted by multiplication without being enumerated. Very long texts are
aligned in slices that end at guaranteed boundaries of both tokenizers (so between groups), and the results are summed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.llm import pretokens, slices
from stockroom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_tokens,
    list_array,
    configure_session,
    text_or_empty,
    with_struct_fields,
)
from stockroom.llm.sentence_pieces import PieceModel, worker_piece_encoder
from stockroom.llm.sparse import Csr, SparseEntries, owners
from stockroom.llm.vocabulary import Vocabulary, worker_encoder
from stockroom.operators.joins import lookup_join

# Maximum number of most frequent id pairs to broadcast, at 17 bytes each. The rest are looked up with a join.
MAX_BROADCAST_PAIRS = 2_000_000
# Number of id pairs a task buffers before emitting partial counts.
MAX_PENDING_PAIRS = 1 << 21

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_overlaps", "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE vocabulary and a SentencePiece model. If the latter adds a prefix space, it applies to both."""

    a: Vocabulary
    b: PieceModel

    @classmethod
    def load(
        cls, name_a: str, name_b: str, folder: str | None = None
    ) -> "TokenizerPair":
        """Load both tokenizers. Both treat special-token strings in the input as plain text."""
        return cls(
            Vocabulary.load(name_a, folder).without_special_tokens(),
            PieceModel.load(name_b, folder),
        )


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, with_links: bool = False
) -> DataFrame:
    """Add both encodings of each full ``text`` and their alignment.

    ``ids_a`` and ``ids_b`` hold the token ids, and ``groups_a`` and ``groups_b`` each token's zero-based group.
    ``overlaps`` lists the positions ``a`` and ``b`` of overlapping tokens and their number of ``shared`` bytes.
    ``with_links`` adds ``links`` with the same schema, where ``shared`` is always 1 (one group). The number
    of links is quadratic in the group length.

    A text has no tokens if it is null, empty, or does not round-trip byte for byte through both tokenizers.
    Rows are aligned independently, including duplicates, and empty input gives empty output. Other columns
    pass through, but output columns replace existing columns of the same name.
    """
    broadcast_tokenizers = configure_session(docs.sparkSession).sparkContext.broadcast(
        tokenizers
    )
    pair_columns = ["overlaps", "links"] if with_links else ["overlaps"]
    fields = dict.fromkeys(["ids_a", "ids_b", "groups_a", "groups_b"], "array<int>")
    fields |= dict.fromkeys(pair_columns, "array<struct<a: int, b: int, shared: int>>")

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def align_batch(texts: pa.Array) -> pa.Array:
        alignment = _Alignment.of_texts(broadcast_tokenizers.value, texts)
        columns = [
            list_array(side.ids, side.texts) for side in (alignment.a, alignment.b)
        ]
        for side in (alignment.a, alignment.b):
            columns.append(
                list_array(
                    owners(side.groups) - alignment.text_groups[owners(side.texts)],
                    side.texts,
                )
            )
        columns.append(alignment.by_text(alignment.overlaps))
        if with_links:
            columns.append(alignment.by_text(alignment.links()))
        return pa.StructArray.from_arrays(columns, list(fields))

    return with_struct_fields(docs, align_batch(_alignable_text()), *fields)


def count_linked_pairs(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the ``documents`` in which each (``id_a``, ``id_b``) pair is linked.

    ``is_best`` flags the pairs with the highest count for their ``id_a``, including ties, so the result can be
    used as a translation table. The counts are materialized, with at most one row per pair of vocabulary ids.
    Duplicate rows are counted separately, texts without tokens contribute nothing, and other columns are ignored.
    """
    broadcast_tokenizers = configure_session(docs.sparkSession).sparkContext.broadcast(
        tokenizers
    )

    def count_pairs(pending: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(pending), return_counts=True)),
            ["pair", "documents"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, num_pending = [], 0
        for batch in batches:
            for pairs in _iter_distinct_pairs_per_text(
                broadcast_tokenizers.value, batch
            ):
                pending.append(pairs)
                num_pending += len(pairs)
                if num_pending >= MAX_PENDING_PAIRS:
                    yield count_pairs(pending)
                    pending, num_pending = [], 0
        if pending:
            yield count_pairs(pending)

    texts = docs.select(_alignable_text().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "pair bigint, documents bigint")
    counts = partial_counts.groupBy(*_unpack_pair_ids(F.col("pair"))).agg(
        F.sum("documents").alias("documents")
    )
    counts = storage.materialize(counts, "linked-pairs")
    # Small enough to broadcast: at most one row per vocabulary id.
    max_counts = F.broadcast(
        counts.groupBy("id_a").agg(F.max("documents").alias("highest"))
    )
    return counts.join(max_counts, "id_a").select(
        *counts.columns, F.expr("documents = highest").alias("is_best")
    )


def score_links(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: DataFrame,
    keep_groups_as: Callable[[Column], Column] = lambda groups: groups,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return the alignment sizes of each (doc_id, text) row and score its links by their frequency in ``counts``.

    The sizes are ``n_a``, ``n_b``, ``n_groups``, ``n_overlaps`` and ``n_links``. ``n_best`` counts the links whose
    id pair is flagged ``is_best``, and ``count_sum`` sums the counts of all links; pairs missing from ``counts``
    contribute 0. ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``; use ``keep_groups_as`` to reduce its size.

    Up to ``broadcast_pairs`` of the most frequent pairs are broadcast and looked up map-side. Links of any
    remaining pairs are scored with a shuffle join, which gives the same result.

    A text without tokens (see ``align_tokens``) gets zeros and an empty ``groups`` string. Rows with null or
    duplicate ids are scored separately, other columns are ignored, and empty input gives empty output.
    """
    sc = configure_session(docs.sparkSession).sparkContext
    frequent_counts, rare_counts = _split_by_frequency(counts, broadcast_pairs)
    broadcast_tokenizers = sc.broadcast(tokenizers)
    broadcast_counts = sc.broadcast(_PairCounts.of(frequent_counts))

    def score_batch(batch: pa.RecordBatch, alignment: _Alignment) -> pa.RecordBatch:
        offsets = (
            alignment.a.texts,
            alignment.b.texts,
            alignment.text_groups,
            alignment.text_bounds(alignment.overlaps),
        )
        columns = [
            batch["doc_id"],
            *map(np.diff, offsets),
            *broadcast_counts.value.totals(alignment),
            alignment.listings(),
        ]
        return pa.record_batch(
            columns, ["doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS, "missed", "groups"]
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short_rows, long_rows = _split_by_length(batch)
            if len(short_rows):
                yield score_batch(
                    short_rows,
                    _Alignment.of_texts(broadcast_tokenizers.value, short_rows["text"]),
                )
            for row in long_rows:
                yield _sum_slice_scores(
                    [
                        score_batch(row, alignment)
                        for alignment in _Alignment.of_slices(
                            broadcast_tokenizers.value, row["text"]
                        )
                    ]
                )

    numeric_ddl = ", ".join(
        f"{name} bigint" for name in ("doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS)
    )
    scored = docs.select(
        F.col("doc_id").cast("bigint"), _alignable_text().alias("text")
    ).mapInArrow(
        score_partition,
        f"{numeric_ddl}, missed array<struct<pair: bigint, links: bigint>>, groups string",
    )
    scored = scored.withColumn("groups", keep_groups_as(F.col("groups")))
    return (
        scored if rare_counts is None else _add_rare_pair_scores(scored, rare_counts)
    ).select("doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS, "groups")


def _split_by_length(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
    """Return one batch of short texts to align together, and a single-row batch for each text that needs slicing."""
    is_long = pc.binary_length(batch["text"]).to_numpy() > slices.SLICE_BYTES
    return batch.filter(~is_long), [
        batch.slice(index, 1) for index in np.flatnonzero(is_long)
    ]


def _iter_distinct_pairs_per_text(
    tokenizers: TokenizerPair, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield blocks of linked id pairs, deduplicated within each text."""
    short_rows, long_rows = _split_by_length(batch)
    if len(short_rows):
        yield from (
            pairs
            for _, pairs, _ in _Alignment.of_texts(
                tokenizers, short_rows["text"]
            ).linked_ids()
        )
    for row in long_rows:
        seen = np.zeros(0, np.int64)
        for alignment in _Alignment.of_slices(tokenizers, row["text"]):
            if not len(alignment.a.ids):
                break
            seen = np.unique(
                np.concatenate(
                    [seen, *(pairs for _, pairs, _ in alignment.linked_ids())]
                )
            )
        else:
            yield seen


def _sum_slice_scores(slice_scores: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Combine per-slice scores into one row. If any slice has no tokens, the whole text is treated as having none."""
    for slice_score in slice_scores:
        if slice_score["n_a"][0].as_py() == 0:
            return slice_score
    table = pa.Table.from_batches(slice_scores)
    missed = pc.list_flatten(table["missed"]).combine_chunks()
    group_strings = pa.ListArray.from_arrays(
        [0, len(slice_scores)], table["groups"].combine_chunks()
    )
    sums = (
        [table[name].to_numpy().sum()] for name in (*_SIZE_COLUMNS, *_SCORE_COLUMNS)
    )
    concatenated = pa.ListArray.from_arrays([0, len(missed)], missed), pc.binary_join(
        group_strings, ";"
    )
    return pa.record_batch(
        [slice_scores[0]["doc_id"], *sums, *concatenated], table.column_names
    )


def _split_by_frequency(
    counts: DataFrame, max_pairs: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return up to ``max_pairs`` of the most frequent pairs, and the remaining pairs (None if all fit)."""
    bucket = F.floor(F.log2("documents") * 4)
    total_pairs = 0
    # Log-scale histogram with four buckets per doubling of the count.
    for cutoff, num_pairs in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        total_pairs += num_pairs
        if total_pairs > max_pairs:
            return counts.filter(bucket > cutoff), counts.filter(bucket <= cutoff)
    return counts, None


def _add_rare_pair_scores(scored: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Add scores for links missing from the broadcast. Hot keys were broadcast, so they cannot skew this join."""
    scored = storage.materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scored-links"
    )
    missed = scored.select("row", F.inline("missed")).select(
        "row", "links", *_unpack_pair_ids(F.col("pair"))
    )
    rare_scores = (
        lookup_join(missed, rare_counts, ["id_a", "id_b"])
        .groupBy("row")
        .agg(
            F.struct(
                F.sum(F.when(F.col("is_best"), F.col("links"))).alias("n_best"),
                F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
            ).alias("more")
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("more")[name], F.lit(0))
        for name in _SCORE_COLUMNS
    }
    return scored.join(rare_scores, "row", "left").withColumns(totals)


def _alignable_text() -> Column:
    """Return ``text``, or an empty string if it is null or invalid UTF-8, which SentencePiece cannot round-trip."""
    return F.when(F.is_valid_utf8("text"), text_or_empty()).otherwise("")


def _unpack_pair_ids(pair: Column) -> list[Column]:
    return [
        F.shiftright(pair, 32).cast("int").alias("id_a"),
        pair.bitwiseAND(0x7FFFFFFF).cast("int").alias("id_b"),
    ]


class _TokenizedBatch(NamedTuple):
    """One tokenizer's ids for a batch, with the text offsets and group offsets into those ids."""

    ids: np.ndarray
    texts: np.ndarray
    groups: np.ndarray


class _Alignment:
    """The alignment of a batch of concatenated texts. Overlaps and groups never cross a text boundary."""

    def __init__(self, tokenizers: TokenizerPair, prefixed_texts: pa.Array):
        encoders = worker_encoder(tokenizers.a), worker_piece_encoder(tokenizers.b)
        encodings = encoders[0].encode(prefixed_texts), encoders[1].encode_spaced(
            prefixed_texts
        )
        decoded = (
            concat_tokens(encoder.token_bytes, *encoding)
            for encoder, encoding in zip(encoders, encodings)
        )
        round_trips = pc.and_(
            *(pc.equal(texts, prefixed_texts) for texts in decoded)
        ).to_numpy(zero_copy_only=False)
        ids = [
            all_ids[np.repeat(round_trips, np.diff(offsets))]
            for all_ids, offsets in encodings
        ]
        text_offsets = [
            lengths_to_offsets(np.diff(offsets) * round_trips)
            for _, offsets in encodings
        ]

        spans = [
            lengths_to_offsets(
                pc.binary_length(e.token_bytes).to_numpy().take(side_ids)
            )
            for e, side_ids in zip(encoders, ids)
        ]
        self.overlaps = Csr.of_spans(spans[0]).times(Csr.of_owners(spans[1]))
        # A new group starts at each overlap that shares neither token with the previous overlap.
        is_new_a, is_new_b = (
            np.diff(tokens, prepend=-1) > 0 for tokens in self.overlaps[:2]
        )
        group_starts = np.flatnonzero(is_new_a & is_new_b)
        self.a, self.b = (
            _TokenizedBatch(
                side_ids, offsets, np.append(tokens.take(group_starts), len(side_ids))
            )
            for side_ids, offsets, tokens in zip(ids, text_offsets, self.overlaps)
        )
        #: Offsets of each text into the groups.
        self.text_groups = np.searchsorted(self.a.groups, self.a.texts)
        self._id_count = max(len(encoder.token_bytes) for encoder in encoders)

    @classmethod
    def of_texts(cls, tokenizers: TokenizerPair, texts: pa.Array) -> "_Alignment":
        """Align a batch of texts without slicing them."""
        return cls(tokenizers, worker_piece_encoder(tokenizers.b).with_space(texts))

    @classmethod
    def of_slices(
        cls, tokenizers: TokenizerPair, text: pa.Array
    ) -> Iterator["_Alignment"]:
        """Yield the alignment of each slice of a single text, in order."""
        encoder = worker_piece_encoder(tokenizers.b)

        def to_text_array(chunk: np.ndarray) -> pa.Array:
            return binary_array(chunk, np.array([0, len(chunk)]))

        def find_common_boundaries(chunk: np.ndarray) -> np.ndarray:
            _, boundaries_a = flatten_bytes(pretokens.cut(to_text_array(chunk))[0])
            return encoder.safe_cuts(chunk) & np.isin(
                np.arange(len(chunk) + 1), boundaries_a
            )

        data, _ = flatten_bytes(encoder.with_space(text))
        return (
            cls(tokenizers, to_text_array(data[start:end]))
            for start, end in slices.iter_slice_bounds(data, find_common_boundaries)
        )

    def links(self) -> SparseEntries:
        """Return all pairs of A and B tokens that belong to the same group."""
        return Csr.of_owners(self.a.groups).times(Csr.of_spans(self.b.groups))

    def linked_ids(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of (text indices, distinct linked id pairs packed as ``a << 32 | b``, link counts)."""
        text_id_keys = (
            owners(self.a.texts).astype(np.int64) * self._id_count + self.a.ids
        )
        row_keys, a_by_group = Csr.of_counts(text_id_keys, owners(self.a.groups))
        _, group_by_b = Csr.of_counts(owners(self.b.groups), self.b.ids)
        text_indices, ids = np.divmod(row_keys, self._id_count)
        for block in a_by_group.row_products(group_by_b):
            yield text_indices.take(block.rows), ids.take(
                block.rows
            ) << 32 | block.columns, block.values

    def text_bounds(self, pairs: SparseEntries) -> np.ndarray:
        """Return the offsets of each text into the given token pairs."""
        return np.searchsorted(pairs.rows, self.a.texts)

    def by_text(self, pairs: SparseEntries) -> pa.ListArray:
        """Group token pairs into one list per text, with positions relative to the start of that text."""
        offsets = self.text_bounds(pairs)
        text_indices = owners(offsets)
        fields = [
            pairs.rows - self.a.texts[text_indices],
            pairs.columns - self.b.texts[text_indices],
            pairs.values,
        ]
        entries = pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], ["a", "b", "shared"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    def listings(self) -> pa.StringArray:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b, vocab_size = self.a, self.b, self._id_count
        string_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        string_indices[
            np.arange(len(a.ids)) + np.repeat(b.groups[:-1], np.diff(a.groups))
        ] = a.ids
        string_indices[
            np.arange(len(b.ids)) + np.repeat(a.groups[1:], np.diff(b.groups))
        ] = b.ids
        string_indices[a.groups[1:] + b.groups[:-1] - 1] += vocab_size
        string_indices[a.groups[1:] + b.groups[1:] - 1] += 2 * vocab_size
        offsets = a.texts + b.texts
        string_indices[offsets[1:][np.diff(offsets) > 0] - 1] += vocab_size
        return (
            concat_tokens(_build_id_strings(vocab_size), string_indices, offsets)
            .cast(pa.binary())
            .view(pa.string())
        )


@cache
def _build_id_strings(count: int) -> pa.Array:
    """Build a lookup table of every id with each delimiter: within a side, end of A, end of group, end of text."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for delimiter in (",", "|", ";", "")
            for token_id in range(count)
        ],
        pa.large_binary(),
    )


class _PairCounts(NamedTuple):
    """Sorted id pairs with their counts. The last entry is a sentinel that never matches a real pair."""

    pairs: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> "_PairCounts":
        pair = F.shiftleft(F.col("id_a").cast("bigint"), 32) + F.col("id_b")
        table = (
            counts.select(pair.alias("pair"), "documents", "is_best")
            .toArrow()
            .sort_by("pair")
        )
        return cls(
            *(
                np.append(column.to_numpy(), sentinel)
                for column, sentinel in zip(table.columns, (2**63 - 1, 0, False))
            )
        )

    def totals(self, alignment: _Alignment) -> list:
        """Return per-text ``n_links``, ``n_best`` and ``count_sum``, and the pairs missing from this lookup table."""
        totals = np.zeros((3, len(alignment.a.texts) - 1), np.int64)
        missed = [np.zeros((3, 0), np.int64)]
        for text_indices, pairs, link_counts in alignment.linked_ids():
            positions = np.searchsorted(self.pairs, pairs)
            is_matched = self.pairs.take(positions) == pairs
            text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            matched_counts = link_counts * is_matched
            for total, terms in zip(
                totals,
                (
                    link_counts,
                    matched_counts * self.is_best.take(positions),
                    matched_counts * self.documents.take(positions),
                ),
            ):
                total[text_indices[text_starts]] += np.add.reduceat(terms, text_starts)
            missed.append(
                np.stack(
                    [
                        column[~is_matched]
                        for column in (text_indices, pairs, link_counts)
                    ]
                )
            )
        text_indices, pairs, link_counts = np.hstack(missed)
        entries = pa.StructArray.from_arrays([pairs, link_counts], ["pair", "links"])
        return [
            *totals,
            pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(alignment.a.texts))),
                entries,
            ),
        ]
