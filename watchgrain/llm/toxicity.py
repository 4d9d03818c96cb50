"""A bag-of-subwords toxicity classifier.

Each text is represented by the mean embedding of its words' character n-grams, which a linear layer
with softmax maps to a probability. Both are trained jointly (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017). A misspelled insult absent from the training data still
shares most of its n-grams, and therefore their embeddings, with the correct spelling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.arrays import (
    split_batches,
    flatten_list_array,
    list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    softmax,
    take_lists,
)
from watchgrain.llm.sampling import sample_keys_per_label, sample_texts
from watchgrain.llm.tables import store
from watchgrain.llm.words import character_ngrams, code_points, split_words
from watchgrain.operators.common.skew import repartition_evenly

_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 22
_OUTER_PUNCTUATION = r"^[^\pL\pN]+|[^\pL\pM\pN]+$"
# Training materializes every n-gram of every text, which takes far more memory than scoring.
_TRAINING_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and optimizer settings for the classifier.

    The sample contains at most ``per_label`` distinct texts per label. The top ``max_ngrams``
    n-grams by G statistic get an embedding, provided the statistic is at least ``least_evidence``
    and they are at least ``least_lift`` times as frequent in one class as in the other. All others
    map to the zero vector, which prevents overfitting to rare words. Spark reduces each sampled
    text to a sparse vector over the selected n-grams, and only those are collected for training.
    """

    per_label: int = 6000
    max_ngrams: int = 4096
    least_evidence: float = 7.0
    least_lift: float = 2.0
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.5
    weight_decay: float = 2e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Trained n-gram embeddings and linear classifier parameters.

    Row ``i + 1`` of ``vectors`` is the embedding of hash bucket ``ngrams[i]``. Row 0 is the zero
    vector used for all other buckets.
    """

    ngrams: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the whole text's toxicity probability. Null or empty text uses only the bias."""

        def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            embedding_index = _build_embedding_index(self.ngrams)
            return (
                pa.array(self._probabilities(texts, embedding_index))
                for texts in chunks
            )

        return map_texts(text, "double", score_chunks)

    def _probabilities(
        self, texts: pa.Array, embedding_index: np.ndarray
    ) -> np.ndarray:
        words = split_words(texts)
        word_idx, buckets = _hash_subwords(words.distinct)
        row_idx = embedding_index[buckets]
        text_idx = offsets_to_parent_indices(words.offsets)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(word_idx, values[row_idx], len(words.distinct))
            return np.bincount(text_idx, word_sums[words.ids], len(texts))

        # Averaging commutes with the linear layer, so each embedding is projected only once.
        sums = np.column_stack(
            [sum_per_text(logit) for logit in (self.vectors @ self.weights).T]
        )
        counts = sum_per_text(np.ones(len(self.vectors)))
        return softmax(sums / np.maximum(counts, 1)[:, None] + self.bias)[:, 1]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Null ids, null texts and labels other than 0 and 1 are ignored. Duplicate rows count once, and
    a text with both labels counts once per label. With no training examples, every score is 0.5.
    """
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled_keys_df = F.broadcast(
        sample_keys_per_label(valid_labels_df, "toxic", "doc_id", config.per_label)
    )
    labelled_df = docs.select("doc_id", "text").join(sampled_keys_df, "doc_id")
    sample_df = store(
        repartition_evenly(sample_texts(labelled_df, "toxic", config.per_label)),
        "examples",
    )

    ngrams = _select_informative_ngrams(sample_df, config)
    schema = "toxic int, hash bigint, rows array<int>, shares array<float>"
    hashed_df = sample_df.withColumn("hash", F.xxhash64("text", "toxic"))
    bags = hashed_df.mapInArrow(
        lambda batches: _build_ngram_bags(batches, ngrams), schema
    ).toArrow()
    return ToxicityModel(
        ngrams, *_fit_with_adam(bags.sort_by("hash"), len(ngrams) + 1, config)
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), _OUTER_PUNCTUATION, ""
    )
    return character_ngrams(*code_points(normalized), _NGRAM_SIZES, _BUCKET_BITS)


def _build_embedding_index(ngrams: np.ndarray) -> np.ndarray:
    embedding_index = np.zeros(1 << _BUCKET_BITS, np.min_scalar_type(len(ngrams)))
    embedding_index[ngrams] = np.arange(1, len(ngrams) + 1)
    return embedding_index


def _count_ngrams(
    texts: pa.Array, embedding_index: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return (text index, n-gram id, count) arrays, sorted by text and n-gram.

    The n-gram id is its hash bucket, or that bucket's entry in ``embedding_index`` if given.
    """
    words = split_words(texts)
    word_idx, buckets = _hash_subwords(words.distinct)
    ngram_ids = (buckets if embedding_index is None else embedding_index[buckets])[
        np.argsort(word_idx, kind="stable")
    ]
    word_offsets = lengths_to_offsets(
        np.bincount(word_idx, minlength=len(words.distinct))
    )
    occurrences, offsets = take_lists(ngram_ids, word_offsets, words.ids)
    pairs = (
        offsets_to_parent_indices(offsets[words.offsets]) << _BUCKET_BITS | occurrences
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs, 1 << _BUCKET_BITS), counts


def _select_informative_ngrams(
    sample_df: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Select the hash buckets to embed, using a G-test of n-gram presence against the label."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in split_batches(batches, _TRAINING_CHUNK_BYTES):
            text_idx, buckets, _ = _count_ngrams(batch["text"])
            np.add.at(
                doc_freqs, (batch["toxic"].to_numpy()[text_idx], buckets), np.int32(1)
            )
        seen = np.flatnonzero(doc_freqs.any(axis=0))
        yield pa.record_batch([seen, *doc_freqs[:, seen]], ["bucket", "clean", "toxic"])

    n_toxic, n_total = sample_df.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    counts_df = sample_df.mapInArrow(
        count_doc_freqs, "bucket bigint, clean int, toxic int"
    )
    clean_freq = F.sum("clean")
    toxic_freq = F.sum("toxic")
    g_statistic = 2 * (
        _log_likelihood(clean_freq, toxic_freq)
        + _log_likelihood(n_total - n_toxic - clean_freq, n_toxic - toxic_freq)
        - _log_likelihood(F.lit(n_total - n_toxic), F.lit(n_toxic))
    )
    lift = ((toxic_freq + 0.5) / (n_toxic + 1)) / (
        (clean_freq + 0.5) / (n_total - n_toxic + 1)
    )
    stats_df = counts_df.groupBy("bucket").agg(
        g_statistic.alias("evidence"), F.greatest(lift, 1 / lift).alias("lift")
    )
    informative_df = stats_df.filter(
        (F.col("evidence") >= config.least_evidence)
        & (F.col("lift") >= config.least_lift)
    )
    top_ngrams_df = informative_df.orderBy(F.desc("evidence"), "bucket").limit(
        config.max_ngrams
    )
    return np.array([row.bucket for row in top_ngrams_df.collect()], np.int64)


def _log_likelihood(n_clean: Column, n_toxic: Column) -> Column:
    """Return the log-likelihood of the class counts under their empirical distribution."""
    terms = [
        F.when(n > 0, n * F.log(n / (n_clean + n_toxic))).otherwise(0)
        for n in (n_clean, n_toxic)
    ]
    return terms[0] + terms[1]


def _build_ngram_bags(
    batches: Iterator[pa.RecordBatch], ngrams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Convert each text to embedding row indices and their weights in its mean embedding."""
    embedding_index = _build_embedding_index(ngrams)
    for batch in split_batches(batches, _TRAINING_CHUNK_BYTES):
        text_idx, row_idx, counts = _count_ngrams(batch["text"], embedding_index)
        freqs = counts / np.bincount(text_idx, counts)[text_idx]
        text_idx, row_idx, freqs = (
            values[row_idx > 0] for values in (text_idx, row_idx, freqs)
        )
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "hash": batch["hash"],
                "rows": list_array(row_idx.astype(np.int32), offsets),
                "shares": list_array(freqs.astype(np.float32), offsets),
            }
        )


def _fit_with_adam(
    bags: pa.Table, n_vectors: int, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit embeddings, weights and bias by minimizing cross-entropy with full-batch Adam."""
    (row_idx, offsets), (freqs, _) = flatten_list_array(
        bags["rows"]
    ), flatten_list_array(bags["shares"])
    text_idx = offsets_to_parent_indices(offsets)
    targets = np.eye(2)[bags["toxic"].to_numpy()]
    vectors = np.zeros((n_vectors, config.dimensions))
    bias = np.zeros(2)
    weights = np.random.default_rng(0).normal(size=(config.dimensions, 2))

    def compute_gradients() -> list[np.ndarray]:
        logits = [
            np.bincount(text_idx, freqs * coef[row_idx], len(targets))
            for coef in (vectors @ weights).T
        ]
        errors = softmax(np.column_stack(logits) + bias) - targets
        coef_grads = np.column_stack(
            [np.bincount(row_idx, freqs * e[text_idx], n_vectors) for e in errors.T]
        )
        return [
            coef_grads @ weights.T + config.weight_decay * vectors,
            vectors.T @ coef_grads + config.weight_decay * weights,
            errors.sum(axis=0),
        ]

    params = [vectors, weights, bias]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, config.steps + 1):
        lr = config.learning_rate * min(1, 2 * (1 - (step - 1) / config.steps))
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            params, compute_gradients(), moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-9)
            )
    return params
