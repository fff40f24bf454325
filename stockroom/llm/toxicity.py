"""Toxicity scoring with bags of subword embeddings and a linear softmax classifier (after Joulin et al., 2017).

A word's embedding is the mean of its character n-gram embeddings, so an unseen misspelling still shares
most of its features with the original. Each passage is embedded as the mean of its words and scored by
the classifier. A document's odds are the mean of its passages' odds. The most toxic passage dominates
that mean, so abuse at the end of a long text isn't diluted. The embeddings and classifier are trained
jointly on a bounded sample.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.llm.batches import (
    lengths_to_offsets,
    configure_session,
    ranges,
    text_or_empty,
)
from stockroom.llm.words import split_words_batch

BUCKET_BITS = 20
NGRAM_SIZES = (3, 4, 5, 6)
PASSAGE_WORDS = 256
DIMENSIONS = 8

STEPS = 60
LEARNING_RATE = 0.4
# Initialize the softmax weights at a large scale, since a single word contributes little to a passage's mean.
INITIAL_SCALE = 400
# An n-gram gets an embedding only if its association with toxic texts exceeds this log-likelihood ratio.
MIN_LOG_RATIO = 6
# An n-gram is counted once per distinct word containing it, capped at this value per text regardless of length.
MAX_VOTES = 3
# L1 penalty strength. An n-gram keeps its embedding only if the loss reduction outweighs the penalty.
SPARSITY = 1e-6
# Embeddings whose gradients stay below this get smaller updates, so that rare n-grams don't overfit.
GRADIENT_FLOOR = 0.01

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the selected hash ``buckets`` and a softmax classifier over (clean, toxic)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = _Bags.of(texts)
        # The logits are linear in the embeddings, so the weights can be applied before averaging.
        bucket_logits = np.zeros(1 << BUCKET_BITS, np.float32)
        bucket_logits[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return _sigmoid(bags.pool(bucket_logits)[0] + self.bias[1] - self.bias[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single NumPy archive."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        storage.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        return cls(**np.load(io.BytesIO(storage.read_bytes(spark, path))))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 6 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the full texts of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Randomly samples at most ``sample_rows`` documents and ``sample_bytes`` of text per class, and reweights
    them to match the full class sizes. Null labels and ids are ignored, and a document with both labels is
    treated as toxic. If either class has no examples, the model predicts a constant: the fraction of toxic
    documents, or 0 if there are no labels at all.
    """
    configure_session(docs.sparkSession)
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    doc_labels = storage.materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    clean_ids, toxic_ids = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(sample_rows)
        for label in (0, 1)
    )
    # Safe to broadcast: at most 2 * sample_rows ids.
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    examples = storage.materialize(examples, "examples")

    cumulative_window = (
        Window.partitionBy("toxic")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    doc_sizes = examples.groupBy("doc_id", "toxic").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    within_budget = F.col("bytes") <= sample_bytes
    selected_docs = (
        doc_sizes.filter(within_budget)
        .withColumn("bytes", F.sum("bytes").over(cumulative_window))
        .filter(within_budget)
    )
    sample = examples.join(
        F.broadcast(selected_docs.select("doc_id")), "doc_id"
    ).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), class_sizes, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each full ``text`` is toxic. No other column affects it.

    A null text or one with no words is scored as a passage of unknown words. Duplicate rows are each scored,
    and empty input returns an empty DataFrame. Other columns are preserved, but an existing ``score`` column
    is overwritten.
    """
    return docs.withColumn(
        "score", _make_scoring_udf(docs.sparkSession, model)(text_or_empty())
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, with all their columns."""
    return docs.filter(
        _make_scoring_udf(docs.sparkSession, model)(text_or_empty()) < threshold
    )


def fit(
    texts: pa.Array, labels: np.ndarray, class_sizes: dict[int, int], seed: int = 0
) -> ToxicityModel:
    """Jointly fit the embeddings and softmax by minimizing cross-entropy with an L1 penalty on n-gram logits.

    N-gram logits are constrained to be non-negative, so harmless words can't offset an insult.
    N-grams that fail feature selection keep a zero embedding.
    ``class_sizes`` holds the number of labelled documents per class before sampling.
    """
    sample_counts = np.bincount(labels, minlength=2)
    log_prior = np.log([class_sizes.get(0, 0) + 1e-6, class_sizes.get(1, 0) + 1e-12])
    if not sample_counts.all():
        return ToxicityModel(
            np.zeros(0, int),
            np.zeros((0, DIMENSIONS)),
            np.zeros((DIMENSIONS, 2)),
            log_prior,
        )
    bags = _Bags.of(texts)
    is_selected = _select_toxic_buckets(bags.votes(labels))
    bags = bags.only(is_selected)
    buckets = np.flatnonzero(is_selected)
    class_weights = np.exp(log_prior) / sample_counts
    sample_weights = (class_weights / class_weights[1])[labels]
    l1_penalty = SPARSITY * np.sqrt(sample_counts[1])

    embeddings = np.zeros((len(buckets), DIMENSIONS), np.float32)
    weights = np.random.default_rng(seed).normal(0, 1, (DIMENSIONS, 2))
    bias = log_prior - log_prior.mean()
    weights *= INITIAL_SCALE / np.linalg.norm(weights[:, 1] - weights[:, 0])
    embeddings_optimizer, weights_optimizer, bias_optimizer = map(
        _Adam, (embeddings, weights, bias)
    )
    for learning_rate in np.linspace(LEARNING_RATE, 0, STEPS, endpoint=False):
        weight_diff = (weights[:, 1] - weights[:, 0]).astype(np.float32)
        logits, attention = bags.pool(embeddings @ weight_diff)
        logit_grads = (_sigmoid(logits + bias[1] - bias[0]) - labels) * sample_weights
        bucket_grads = (
            bags.spread(logit_grads, attention, len(buckets)) + l1_penalty
        ).astype(np.float32)
        weights_optimizer.step(
            np.outer(bucket_grads @ embeddings, (-1, 1)), learning_rate
        )
        bias_optimizer.step(logit_grads.sum() * np.array([-1, 1]), learning_rate)
        embeddings_optimizer.step(
            np.outer(bucket_grads, weight_diff), learning_rate, GRADIENT_FLOOR
        )
        embeddings[embeddings @ weight_diff < 0] = 0
    is_nonzero = embeddings.any(axis=1)
    return ToxicityModel(buckets[is_nonzero], embeddings[is_nonzero], weights, bias)


def _select_toxic_buckets(bucket_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the buckets that are significantly overrepresented in toxic texts.

    N-grams far outnumber examples, so without feature selection some rare ones would fit the labels by chance.
    Uses a log-likelihood ratio test against the toxic fraction of all counts (Dunning, 1993).
    """
    class_fractions = bucket_counts.sum(axis=1, keepdims=True) / max(
        bucket_counts.sum(), 1
    )
    is_selected = bucket_counts[1] > 0
    observed = bucket_counts[:, is_selected]
    expected = observed.sum(axis=0) * class_fractions
    log_ratios = (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    is_selected[np.flatnonzero(is_selected)] = (observed[1] > expected[1]) & (
        log_ratios > MIN_LOG_RATIO
    )
    return is_selected


def _make_scoring_udf(spark: SparkSession, model: ToxicityModel):
    # Safe to broadcast: at most one embedding per bucket, or 40 MB.
    broadcast_model = configure_session(spark).sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return score_udf


@dataclass(frozen=True)
class _Bags:
    """Bag-of-n-grams features mapping texts to passages, passages to word occurrences, and words to buckets."""

    ngram_buckets: np.ndarray
    ngram_words: np.ndarray
    word_ngrams: np.ndarray
    use_words: np.ndarray
    use_passages: np.ndarray
    passage_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words, word_offsets = split_words_batch(texts)
        word_counts = np.diff(word_offsets)
        passage_offsets = lengths_to_offsets(
            np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
        )
        shifts = np.repeat(
            passage_offsets[:-1] * PASSAGE_WORDS - word_offsets[:-1], word_counts
        )
        passage_ids = (np.arange(len(words)) + shifts) // PASSAGE_WORDS
        buckets, word_ids = _hash_ngrams(words.dictionary)
        ngrams_per_word = np.maximum(
            np.bincount(word_ids, minlength=len(words.dictionary)), 1
        )
        return cls(
            buckets,
            word_ids,
            ngrams_per_word,
            words.indices.to_numpy(),
            passage_ids,
            passage_offsets,
        )

    def votes(self, labels: np.ndarray) -> np.ndarray:
        """Count n-grams by class and bucket over each text's distinct words, capped at ``MAX_VOTES`` per text."""
        buckets_by_word = self.ngram_buckets[
            np.argsort(self.ngram_words, kind="stable")
        ]
        lengths = np.bincount(self.ngram_words, minlength=len(self.word_ngrams))
        starts = lengths_to_offsets(lengths)
        bucket_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        words_by_text = np.split(
            self.use_words,
            np.searchsorted(self.use_passages, self.passage_bounds[1:-1]),
        )
        for label, word_ids in zip(labels, map(np.unique, words_by_text)):
            buckets, counts = np.unique(
                buckets_by_word[ranges(starts[word_ids], lengths[word_ids])],
                return_counts=True,
            )
            bucket_counts[label, buckets] += np.minimum(counts, MAX_VOTES)
        return bucket_counts

    def only(self, bucket_mask: np.ndarray) -> "_Bags":
        """Filter to the buckets in ``bucket_mask``, reindex them, and drop occurrences of words left without any."""
        ngram_mask = bucket_mask[self.ngram_buckets]
        reindexed_buckets = (np.cumsum(bucket_mask) - 1)[self.ngram_buckets[ngram_mask]]
        word_ids = self.ngram_words[ngram_mask]
        occurrence_mask = np.isin(self.use_words, word_ids)
        occurrences = (
            self.use_words[occurrence_mask],
            self.use_passages[occurrence_mask],
        )
        return _Bags(
            reindexed_buckets,
            word_ids,
            self.word_ngrams,
            *occurrences,
            self.passage_bounds
        )

    def pool(self, bucket_logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pool bucket logits, returning each text's logit (excluding the bias) and each passage's attention weight."""
        word_sums = np.bincount(
            self.ngram_words,
            bucket_logits.take(self.ngram_buckets),
            len(self.word_ngrams),
        )
        word_logits = word_sums / self.word_ngrams
        # Short passages are implicitly zero-padded, so a toxic word has the same weight in any text.
        passage_logits = (
            np.bincount(
                self.use_passages,
                word_logits.take(self.use_words),
                self.passage_bounds[-1],
            )
            / PASSAGE_WORDS
        )
        starts = self.passage_bounds[:-1]
        counts = np.diff(self.passage_bounds)
        max_logits = np.maximum.reduceat(passage_logits, starts)
        odds = np.exp(passage_logits - np.repeat(max_logits, counts))
        totals = np.add.reduceat(odds, starts)
        return max_logits + np.log(totals / counts), odds / np.repeat(totals, counts)

    def spread(
        self, logit_grads: np.ndarray, attention: np.ndarray, bucket_count: int
    ) -> np.ndarray:
        """Backpropagate per-text gradients through ``pool`` and return per-bucket gradients."""
        passage_grads = (
            np.repeat(logit_grads, np.diff(self.passage_bounds))
            * attention
            / PASSAGE_WORDS
        )
        word_grads = (
            np.bincount(
                self.use_words,
                passage_grads.take(self.use_passages),
                len(self.word_ngrams),
            )
            / self.word_ngrams
        )
        return np.bincount(
            self.ngram_buckets, word_grads.take(self.ngram_words), bucket_count
        )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of every character n-gram in each lowercased ``<word>``."""
    delimited = b"<" + b"><".join(words.to_numpy(zero_copy_only=False)) + b">"
    code_points = np.frombuffer(
        delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    char_word_ids = np.cumsum(code_points == ord("<"), dtype=np.int32) - 1
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = []
    ngram_word_ids = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        count = max(len(code_points) - size + 1, 0)
        hashes = (hashes[:count] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            within_word = char_word_ids[:count] == char_word_ids[size - 1 :]
            buckets.append((hashes[within_word] >> 64 - BUCKET_BITS).astype(np.int32))
            ngram_word_ids.append(char_word_ids[:count][within_word])
    return np.concatenate(buckets), np.concatenate(ngram_word_ids)


class _Adam:
    """Adam optimizer with one second-moment estimate per row, so that updates preserve the gradient's direction."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._momentum = np.zeros_like(values)
        self._scale = 0.0
        self._steps = 0

    def step(
        self, gradient: np.ndarray, learning_rate: float, epsilon: float = 1e-8
    ) -> None:
        """Update the parameters in place. Rows whose gradients stay below ``epsilon`` get smaller updates."""
        self._steps += 1
        self._momentum += 0.3 * (gradient - self._momentum)
        self._scale += 0.05 * (
            np.einsum("...i,...i", gradient, gradient)[..., None] - self._scale
        )
        grad_rms = np.sqrt(self._scale / (1 - 0.95**self._steps))
        self._values -= (
            float(learning_rate)
            / (1 - 0.7**self._steps)
            / (grad_rms + epsilon)
            * self._momentum
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, equivalent to a two-class softmax given the difference of the logits."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
