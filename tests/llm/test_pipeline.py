"""Test the output of each corpus pipeline stage, including edge-case rows. All texts and insults are synthetic."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from stockroom import storage
from stockroom.llm.batches import configure_session
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import rows_of, make_df


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    conflicting_columns = dict.fromkeys(
        ["score", "row", "copies", "size", "ids", "row_key"], F.lit("theirs")
    )
    make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        conflicting_columns
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_stages_remove_toxic_and_duplicate_documents_and_keep_clean_ones(
    spark, tmp_path
):
    toxic = [
        (n, f"{generate_text(n, 40)} blockhead {generate_text(-n, 20)} nincompoop", "a")
        for n in range(60)
    ]
    clean = [(n, generate_text(n, 62), ("a", "b", None)[n % 3]) for n in range(60, 300)]
    long_text = generate_text(1000, 30_000)
    duplicates = [
        (300, long_text, "a"),
        (301, long_text, "a"),
        (301, long_text, "a"),
        (302, f"{long_text} more", "a"),
    ]
    edge_cases = [
        (303, "", "b"),
        (304, None, "b"),
        (305, " ", "b"),
        (None, generate_text(1001, 62), None),
    ]
    labels = [(n, int(n < 60)) for n in range(10, 290)]
    corpus_dir = write_corpus(
        spark, tmp_path, toxic + clean + duplicates + edge_cases, labels
    )

    docs = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.materialize(stage(spark, docs, corpus_dir), name)
        assert (
            docs.dtypes == source_df.dtypes
            and docs.distinct().exceptAll(source_df).isEmpty()
        )
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in rows_of(docs.select("doc_id"))
        )
    assert ids_by_stage["toxicity"] == Counter(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        [*range(60, 300), 301, 302, 304, 305, None]
    )
    assert ids_by_stage["simhash_near_dedup"] == Counter(
        [*range(60, 300), 301, 304, None]
    )
    assert (
        set(ids_by_stage["source_mixing"]) <= set(ids_by_stage["simhash_near_dedup"])
        and max(ids_by_stage["source_mixing"].values()) == 3
    )

    digests = Counter(
        (i, hashlib.sha256((text or "").encode()).hexdigest())
        for i, text, *_ in rows_of(docs)
    )
    assert (
        Counter(
            rows_of(
                corpus_pipeline.run(spark, corpus_dir).select(
                    "doc_id", "decoded_sha256"
                )
            )
        )
        == digests
    )


def test_empty_corpus_yields_empty_output_and_intermediate_tables_are_removed(
    spark, tmp_path, monkeypatch
):
    configure_session(spark)
    monkeypatch.setattr(storage, "shared_root", lambda _: f"{tmp_path}/shared")
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
    assert [
        table_dir.name.partition("-")[0] for table_dir in tmp_path.glob("shared/*/*")
    ] == ["bpe_encoding"]
