"""Map-side token counting with a two-tier cache. Pre-tokens are never shuffled.

The first tier is a broadcast hash table holding the token counts of frequent pre-tokens. Misses fall
through to the second tier, a per-worker cache in front of the tokenizers library.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm import pretokens
from stockroom.llm.batches import lengths_to_offsets, configure_session, text_or_empty
from stockroom.llm.pretokens import PieceTable
from stockroom.llm.vocabulary import Encoder, Vocabulary, worker_encoder

# The broadcast table has 131,072 slots of 25 bytes each, regardless of corpus size.
TABLE_SLOT_BITS = 17
# Each sampled text contributes a substring of this length at a pseudo-random offset, to bound the sample size.
SAMPLE_CHARACTERS = 2048


def build_token_count_cache(
    docs: DataFrame, vocabulary: Vocabulary, sample_rows: int = 2000
) -> PieceTable:
    """Build the first-tier cache: token counts of the most frequent pre-tokens in about ``sample_rows`` texts.

    Sampling uniformly across partitions requires a scan, so reuse the result to avoid that in later runs.
    The sample only affects the cache hit rate. Counts are exact whichever pre-tokens are cached.
    """
    texts = docs.select(text_or_empty().alias("text"))
    start = (
        F.pmod(
            F.hash("text"),
            F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1,
        )
        + 1
    )
    sample = texts.sample(min(sample_rows / max(texts.count(), 1), 1.0), seed=0)
    snippets = sample.select(F.substring("text", start, SAMPLE_CHARACTERS)).toArrow()[0]
    pieces, _ = pretokens.cut(snippets.combine_chunks())
    frequencies = pc.value_counts(pieces)
    cache = PieceTable(TABLE_SLOT_BITS, np.int8)
    top_pieces = frequencies.field("values").take(
        np.argsort(-frequencies.field("counts").to_numpy(), kind="stable")[: cache.room]
    )
    keys = pretokens.pack_keys(top_pieces)
    cache.add(keys, Encoder(vocabulary).count(top_pieces, keys))
    return cache


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, cache: PieceTable | None = None
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full ``text``, without adding special tokens.

    ``cache`` must come from ``build_token_count_cache`` with the same vocabulary, and is built from ``docs``
    by default. Null and empty texts count as 0, duplicate rows are each counted, and empty input returns
    an empty DataFrame. Other columns are preserved, but an existing ``n_tokens`` column is overwritten.
    """
    sc = configure_session(docs.sparkSession).sparkContext
    broadcast_vocabulary = sc.broadcast(vocabulary)
    broadcast_cache = sc.broadcast(cache or build_token_count_cache(docs, vocabulary))

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        pieces, text_offsets = pretokens.cut(texts)
        keys = pretokens.pack_keys(pieces)
        token_counts = broadcast_cache.value.find(keys).astype(np.int64)
        cache_misses = np.flatnonzero(token_counts < 0)
        token_counts[cache_misses] = worker_encoder(broadcast_vocabulary.value).count(
            pieces.take(cache_misses), keys[cache_misses]
        )
        return pa.array(np.diff(lengths_to_offsets(token_counts)[text_offsets]))

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))
