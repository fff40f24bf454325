"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full
output of the previous stage. All stages but the last preserve their input columns, whatever their names;
the last reads only ``doc_id`` and ``text``. Every stage treats null text as empty and returns no rows
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stockroom import storage
from stockroom.llm import queries
from stockroom.llm.exact_dedup import drop_exact_duplicates
from stockroom.llm.mixing import resample_documents
from stockroom.llm.simhash import drop_near_duplicates
from stockroom.llm.toxicity import drop_toxic_documents
from stockroom.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    If there are no labelled documents, all rows are kept. Text with no words is scored as non-toxic,
    and duplicate rows are kept or dropped together.
    """
    model = queries.train_corpus_toxicity_model(
        spark, sf_dir, read_table(spark, sf_dir, "documents")
    )
    return drop_toxic_documents(docs, model, queries.TOXICITY_THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty text are treated as equal."""
    return drop_exact_duplicates(docs, queries.DEDUP_KEEP_STRATEGY)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document to 0-3 rows based on its source's target share. Null counts as its own source."""
    return resample_documents(docs, **queries.MIX_PARAMS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row to token ids, with round-trip digests. Null text produces no ids."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Once a stage's output is written, its temporary tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = storage.create_scratch_folder(spark, name)
        with storage.passing_tables(spark):
            docs = storage.store(stage(spark, docs, sf_dir), stage_dir, spark)
        if previous_dir:
            storage.discard(spark, previous_dir)
        previous_dir = stage_dir
    return docs
