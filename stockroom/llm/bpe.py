"""Byte-level BPE encoding and decoding over Arrow batches. Neither requires a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    configure_session,
    text_or_empty,
    with_struct_fields,
)
from stockroom.llm.vocabulary import Encoder, Vocabulary, worker_encoder


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, matching the vocabulary's reference implementation.

    With ``offsets``, ``starts`` and ``ends`` hold each token's span in code points; if a character is
    split across tokens, each of their spans includes it. With ``round_trip``, ``decoded`` holds the
    decoded bytes, which avoids a second Python UDF call.

    Null texts are treated as empty and have no ids. Rows are encoded independently, including duplicates, and empty
    input gives empty output. Other columns pass through, but output columns replace existing columns of the same name.
    """
    broadcast_vocab = configure_session(docs.sparkSession).sparkContext.broadcast(
        vocabulary
    )
    fields = {"ids": "array<int>"}
    if offsets:
        fields |= {"starts": "array<int>", "ends": "array<int>"}
    if round_trip:
        fields |= {"decoded": "binary"}

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder = worker_encoder(broadcast_vocab.value)
        ids, text_offsets = encoder.encode(texts)
        columns = [list_array(ids, text_offsets)]
        if offsets:
            columns += [
                list_array(positions, text_offsets)
                for positions in _character_spans(encoder, ids, text_offsets)
            ]
        if round_trip:
            columns.append(encoder.decode(ids, text_offsets))
        return pa.StructArray.from_arrays(columns, list(fields))

    return with_struct_fields(docs, encode_batch(text_or_empty()), *fields)


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, adding the bytes as ``decoded`` and the string as ``decoded_text``.

    Characters split across tokens are reassembled. If the ids start or end mid-character, ``decoded``
    keeps the partial bytes and ``decoded_text`` replaces them with U+FFFD. Null lists are treated as
    empty, null ids are skipped, and out-of-vocabulary ids raise an error.
    """
    broadcast_vocab = configure_session(df.sparkSession).sparkContext.broadcast(
        vocabulary
    )

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        text_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        return worker_encoder(broadcast_vocab.value).decode(
            ids.flatten().to_numpy(), text_offsets
        )

    decoded_df = df.withColumn("decoded", decode_batch(F.array_compact("ids")))
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _character_spans(
    encoder: Encoder, ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's start and end within its text by counting the characters that start in each token."""
    data, token_offsets = flatten_bytes(encoder.token_bytes)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    char_counts = np.diff(lengths_to_offsets(is_char_start)[token_offsets]).take(ids)
    starts_mid_char = ~is_char_start[token_offsets[:-1]]
    char_offsets = lengths_to_offsets(char_counts)
    ends = char_offsets[1:] - np.repeat(
        char_offsets[text_offsets[:-1]], np.diff(text_offsets)
    )
    return ends - char_counts - starts_mid_char.take(ids), ends
