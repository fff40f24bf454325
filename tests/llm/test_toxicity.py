"""Tests that the toxicity classifier generalises to held-out texts and misspellings. The insults are synthetic."""

import math
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.llm import queries, toxicity
from stockroom.llm.toxicity import (
    ToxicityModel,
    drop_toxic_documents,
    fit,
    score_toxicity,
    train_toxicity,
)
from stockroom.llm.words import split_words, split_words_batch
from tests import quality
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, stored
from tests.support import data_dir, physical_plan, rows_of, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 40)} {INSULTS[seed % 3]} {generate_text(-seed, 20)} {INSULTS[seed % 2]}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs_df = documents(
        spark,
        [
            generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 62)
            for n in range(400)
        ]
        + [None],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(401)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (999, 1),
    ]
    return train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))


def scores(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    return [
        score
        for _, score in rows_of(
            score_toxicity(documents(spark, texts), model).select("doc_id", "score")
        )
    ]


def test_detects_unseen_misspellings_and_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(900, 50_000)
    toxic_texts = [
        "You BLOCKHEADS, nincompooop!",
        "dunderpatte nincomp00p",
        f"{long_text} {' '.join(INSULTS * 2)}",
    ]
    assert min(scores(spark, model, toxic_texts)) > 0.5
    assert (
        max(
            scores(
                spark,
                model,
                [long_text, *(generate_text(n, 62) for n in range(1000, 1050))],
            )
        )
        < 0.1
    )


def test_splits_words_in_any_script():
    text = "Ünï\u00a0f@ke—ｗｉｄｅ，in\u200bvisible 你是笨蛋。ok字 " + "ab" * 17
    assert list(split_words(text))[:9] == [
        "Ünï",
        "f@ke",
        "wide",
        "invisible",
        "你是笨",
        "是笨蛋",
        "ok",
        "字",
        "ab" * 5,
    ]


@given(
    st.lists(
        st.lists(
            st.sampled_from([*" .aéяΩ語の\u00a0\u3000\u200b，🙂$ĳ", "x" * 15])
        ).map("".join),
        max_size=4,
    )
)
def test_split_words_batch_matches_split_words(texts):
    words, bounds = split_words_batch(pa.array(texts, pa.string()))
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in zip(bounds, bounds[1:])
    ]
    assert actual == [list(split_words(text)) for text in texts]


def test_scores_ignore_separator_type_and_detect_insults_without_spaces(model):
    texts = [generate_toxic_text(seed) for seed in range(500, 520)] + [
        generate_text(seed, 62) for seed in range(520, 540)
    ]

    def score_with(separator: str) -> list[float]:
        return model.scores(
            pa.array([text.replace(" ", separator) for text in texts])
        ).tolist()

    assert (
        score_with(" ")
        == score_with("\u00a0")
        == score_with("\u3000")
        == score_with("、")
    )
    assert min(score_with("")[:20]) >= 0.3 > max(score_with("")[20:])


@pytest.mark.parametrize("insult", ["笨蛋", "大笨蛋呀"])
def test_learns_insult_in_unspaced_text(insult):
    def generate_unspaced_text(seed: int) -> str:
        characters = [
            chr(0x4E00 + offset)
            for offset in random.Random(seed).choices(range(500), k=120)
        ]
        characters.insert(seed % 120, insult * (seed % 4 == 0))
        return "".join(characters)

    is_toxic = np.arange(1000) % 4 == 0
    texts = pa.array(map(generate_unspaced_text, range(1000)))
    held_out_scores = fit(
        texts[:800], is_toxic[:800].astype(int), {0: 600, 1: 200}
    ).scores(texts[800:])
    assert list(held_out_scores >= 0.3) == list(is_toxic[800:])


def test_scores_match_reference_implementation(model):
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings.astype(float)))
    zero_vector = np.zeros(toxicity.DIMENSIONS)

    def hash_to_bucket(ngram: str) -> int:
        hash_value = 0
        for character in ngram:
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        return hash_value >> 64 - toxicity.BUCKET_BITS

    def embed_word(word: str) -> np.ndarray:
        padded = f"<{word.lower()}>"
        ngrams = [
            padded[i : i + size]
            for size in toxicity.NGRAM_SIZES
            for i in range(len(padded) - size + 1)
        ]
        return np.mean(
            [embeddings.get(hash_to_bucket(ngram), zero_vector) for ngram in ngrams],
            axis=0,
        )

    def reference_score(text: str) -> float:
        words = list(split_words(text))
        size = toxicity.PASSAGE_WORDS
        odds = []
        for start in range(0, max(len(words), 1), size):
            clean_logit, toxic_logit = (
                sum(map(embed_word, words[start : start + size]), zero_vector)
                / size
                @ model.weights
                + model.bias
            )
            odds.append(math.exp(toxic_logit - clean_logit))
        return 1 - 1 / (1 + np.mean(odds))

    texts = [
        *EDGE_CASE_TEXTS[1:],
        "Blockhead!",
        "blockage",
        f"{generate_text(1, 700)} dunder {generate_text(2, 100)}",
        generate_toxic_text(3),
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts)), rel=1e-4
    )


def test_gradient_matches_finite_differences():
    bags = toxicity._Bags.of(
        pa.array([generate_text(1, 600), "", generate_text(2, 30)])
    )
    rng = np.random.default_rng(0)
    logits, direction = rng.normal(0, 50, (2, 1 << toxicity.BUCKET_BITS))
    errors = np.array([0.7, 1.0, -0.4])
    numeric_gradient = (
        errors
        @ (
            bags.pool(logits + 1e-5 * direction)[0]
            - bags.pool(logits - 1e-5 * direction)[0]
        )
        / 2e-5
    )
    assert bags.spread(
        errors, bags.pool(logits)[1], len(logits)
    ) @ direction == pytest.approx(numeric_gradient, rel=1e-6)


def test_repeated_benign_word_is_not_flagged(spark, model):
    words = sorted(set(generate_text(0, 40).split()))
    assert max(scores(spark, model, [f"{word} " * 300 for word in words])) < 0.3


def test_generalises_to_unseen_suffixes_from_few_examples(spark):
    toxic_texts = [
        f"{generate_text(n, 80)} grotz{generate_text(n, 1)} {generate_text(-n, 80)} grotz{generate_text(n + 50, 1)}"
        for n in range(8)
    ]
    docs_df = documents(
        spark, toxic_texts + [generate_text(n, 160) for n in range(100, 180)]
    )
    few_shot_model = train_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, [(n, int(n < 8)) for n in range(88)])
    )
    assert (
        min(
            scores(
                spark,
                few_shot_model,
                [f"grotzix {generate_text(n, 120)} grotzum" for n in range(200, 220)],
            )
        )
        >= 0.3
    )
    assert (
        max(
            scores(
                spark, few_shot_model, [generate_text(n, 160) for n in range(300, 400)]
            )
        )
        < 0.3
    )


def test_edge_case_scores_are_independent_of_other_rows(spark, model):
    batch_scores = scores(spark, model, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    assert (
        all(0 < score < 0.3 for score in batch_scores)
        and batch_scores[: len(EDGE_CASE_TEXTS)] == batch_scores[len(EDGE_CASE_TEXTS) :]
    )
    assert scores(spark, model, [None]) == [batch_scores[0]] == [batch_scores[1]]
    assert scores(spark, model, []) == []


def test_filter_preserves_columns_and_does_not_shuffle(spark, model):
    docs_df = documents(
        spark, [generate_toxic_text(700), generate_text(701, 60), None]
    ).withColumn("score", F.lit("theirs"))
    clean_df = drop_toxic_documents(docs_df, model, 0.3)
    assert rows_of(clean_df) == rows_of(docs_df)[
        1:
    ] and "Exchange" not in physical_plan(clean_df)


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.npz")
    texts = [generate_toxic_text(1), generate_text(2, 9)]
    assert scores(
        spark, ToxicityModel.load(spark, f"{tmp_path}/model.npz"), texts
    ) == scores(spark, model, texts)


@pytest.mark.parametrize("labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_training_without_both_classes_gives_constant_score(spark, labels, score):
    constant_model = train_toxicity(
        documents(spark, ["a"]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert scores(spark, constant_model, ["a", None]) == pytest.approx(
        [score, score], abs=1e-5
    )


def test_toxicity_job_is_accurate_on_held_out_documents(spark):
    data_path = data_dir("sf0.1")
    result = queries.toxicity_scores(spark, data_path).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all() and list(result.predicted) == list(
        result.score >= 0.3
    )
    held_out = result[result.held_out].merge(
        pd.DataFrame(stored(data_path, "labels")), on="doc_id"
    )
    is_toxic = held_out.toxic == 1
    assert quality.area_under_curve(is_toxic, held_out.score) >= 0.94
    assert (
        held_out.predicted[is_toxic].mean() >= 0.85
        and held_out.predicted[~is_toxic].mean() <= 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, shop, tmp_path):
    docs_df, labels_df = (
        spark.read.parquet(f"{shop}/{name}.parquet") for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(queries.toxicity_scores(spark, str(tmp_path))) == rows_of(
        queries.toxicity_scores(spark, shop)
    )
