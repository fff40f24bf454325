"""Jobs that run each operator on a directory of tables, using the corpus preparation settings.

Each job returns a compact, verifiable summary of its operator's actual output, such as digests of the token ids.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockroom import storage
from stockroom.llm.alignment import TokenizerPair, count_linked_pairs, score_links
from stockroom.llm.batches import rows_to_batches, batches_to_rows, text_or_empty
from stockroom.llm.bpe import encode_texts
from stockroom.llm.chat import InstructTemplate, format_conversations
from stockroom.llm.exact_dedup import find_exact_duplicates
from stockroom.llm.mixing import mix_sources
from stockroom.llm.neighbours import build_index, search_index
from stockroom.llm.prefix_trie import PrefixTrie
from stockroom.llm.sentence_pieces import PieceModel, encode_pieces
from stockroom.llm.simhash import find_near_duplicates
from stockroom.llm.token_counts import count_tokens
from stockroom.llm.token_files import TokenFiles, write_token_files
from stockroom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from stockroom.llm.vocabulary import Vocabulary
from stockroom.llm.warc import read_archives, write_archives
from stockroom.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
PART_TURNS = 512
END_ID = 2
TOKEN_LIMIT = 512
DEDUP_KEEP_STRATEGY = "largest"
SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4}
MIX_PARAMS = {"weights": (1, 2, 3), "share": 1.0, "max_copies": 3}
TOXICITY_THRESHOLD = 0.3
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

_CHAT_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_END_DIGESTS_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})
# The ids of conversations ending at a node are bucketed into runs of at most 2**_RUN_BITS.
_RUN_BITS = 12


def compute_chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns parsed back from it and the text covered by its loss mask.

    The parts of a long conversation are rendered in parallel and concatenate to exactly its full text. Hashing
    is sequential, so the parts are then streamed in order through a single task.
    """
    template = InstructTemplate()

    def hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(batches_to_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, loss_spans in parts:
                messages = list(template.parse(text))
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in loss_spans
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for role, content in messages
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(messages)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    parts_df = format_conversations(turns_df, template, part_turns=PART_TURNS)
    parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return parts_df.select(
        F.col("conv_id").cast("bigint"), "text", "loss_spans"
    ).mapInArrow(
        lambda batches: rows_to_batches(
            hash_conversations(batches), _CHAT_DIGESTS_SCHEMA
        ),
        from_arrow_schema(_CHAT_DIGESTS_SCHEMA),
    )


def encode_with_digests(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``ids`` with the token count, round-trip digests and number of characters covered."""
    return encode_texts(
        docs_df.select("doc_id", "text"), Vocabulary.load(RANKS_FILE), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias(
            "covered_chars"
        ),
        "ids",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the BPE ranks, and return the round-trip digests."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), DEDUP_KEEP_STRATEGY
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(TOKENIZER_FILE)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, with duplicate payloads as revisit records, and list the stored records."""
    archive_dir = storage.resolve_output_folder(spark, output_dir, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    mixed_df = mix_sources(read_table(spark, data_dir, "documents"), **MIX_PARAMS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_corpus_toxicity_model(
    spark: SparkSession, data_dir: str, docs_df: DataFrame
) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    return train_toxicity(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted class, and whether its label was held out."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs_df, train_corpus_toxicity_model(spark, data_dir, docs_df)
    ).select(
        "doc_id",
        F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of every 50th one."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    index_df = storage.materialize(build_index(vectors_df), "graph")
    return search_index(
        index_df, vectors_df.where(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each document's offset and checksum."""
    tokens_dir = storage.resolve_output_folder(spark, output_dir, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        Vocabulary.load(TOKENIZER_FILE),
        END_ID,
    )
    stored_df = TokenFiles.open(spark, tokens_dir).read(as_bytes=True)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return stored_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece, adding BOS and EOS ids, and return the round-trip digests."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        docs_df,
        PieceModel.load(PIECES_FILE),
        with_ends=True,
        round_trip=True,
        as_bytes=True,
    ).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compute_trie_digests(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with its counts and a digest of the ids of the conversations that end at it.

    Hashing is sequential, so a node's ids are sorted and serialized in parallel in bounded runs, and only
    the serialized runs are streamed through a single task.
    """

    def hash_conv_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for node, runs in groupby(batches_to_rows(batches), itemgetter(0)):
            digest = hashlib.sha256(next(runs)[1].encode())
            for _, ids_csv in runs:
                digest.update(f",{ids_csv}".encode())
            yield node, digest.hexdigest()

    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    runs_df = trie.ends.groupBy(
        "node", F.shiftright("conv_id", _RUN_BITS).alias("run")
    ).agg(ids_csv.alias("listing"))
    digests_df = (
        runs_df.repartition("node")
        .sortWithinPartitions("node", "run")
        .drop("run")
        .mapInArrow(
            lambda batches: rows_to_batches(
                hash_conv_ids(batches), _END_DIGESTS_SCHEMA
            ),
            from_arrow_schema(_END_DIGESTS_SCHEMA),
        )
    )
    return trie.nodes.join(digests_df, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    docs_df = read_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair.load(TOKENIZER_FILE, PIECES_FILE)

    def hash_groups(serialized_groups: Column) -> Column:
        return F.when(serialized_groups == "", "").otherwise(
            F.sha2(serialized_groups, 256)
        )

    scored_df = score_links(
        docs_df,
        tokenizers,
        count_linked_pairs(docs_df, tokenizers),
        keep_groups_as=hash_groups,
    )
    return scored_df.drop("n_overlaps").withColumnRenamed("groups", "groups_sha256")
