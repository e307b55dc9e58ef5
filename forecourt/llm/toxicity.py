"""Toxicity classifier over hashed terms (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a low-dimensional latent vector. The dot product of two terms'
vectors is their interaction weight, so an insult and a group name can be toxic together even if
neither is alone. The sum over all pairwise interactions takes time linear in the number of terms.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from forecourt.llm.arrays import (
    letters_only,
    list_array,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    split_words,
    string_hashes,
    struct_array,
)
from forecourt.llm.batches import batch_udf, share
from forecourt.llm.columns import text_or_empty

_TERM_BITS = 20
_SLICE_BYTES = 1 << 20

# Terms are words plus fixed-length prefix stems, which group the inflections of long words.
_STEM_LETTERS = 5

# A term's feature value reaches half saturation at about one occurrence per this many words.
_WORDS_PER_MENTION = 200

# A term's count in toxic texts is not significant within this many standard deviations of expected.
_Z_SCORE_THRESHOLD = 3

_MIN_STEPS = 300
_EPOCHS = 3
_ROWS_PER_STEP = 64
_BIAS_RATE = 1.5
_WEIGHT_RATE = 0.3
_FACTOR_RATE = 0.1

# L2 penalty applied to each term's vector once per epoch, to keep rare terms from overfitting.
_FACTOR_PENALTY = 6


@dataclass(frozen=True)
class Terms:
    """Hashed term features for a batch of texts, in compressed sparse row (CSR) layout."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Terms":
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return Terms(
            self.buckets[indices], self.values[indices], lengths_to_offsets(lengths)
        )

    def only(self, bucket_mask: np.ndarray) -> "Terms":
        mask = bucket_mask[self.buckets]
        return Terms(
            self.buckets[mask],
            self.values[mask],
            lengths_to_offsets(mask)[self.offsets],
        )


@dataclass
class FactorizationMachine:
    """A linear weight and latent vector per hash bucket, both zero where ``is_used`` is false."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    is_used: np.ndarray

    def log_odds(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and the weighted sum of its terms' latent vectors."""
        vectors = self.factors.take(terms.buckets, axis=0) * terms.values[:, None]
        vector_sums = row_sums(vectors, terms.offsets)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        term_scores = self.weights[terms.buckets] * terms.values - squared_norms / 2
        return (
            self.bias
            + row_sums(term_scores, terms.offsets)
            + (vector_sums**2).sum(axis=1) / 2,
            vector_sums,
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, n_factors: int = 4
) -> FactorizationMachine:
    """Train on the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses the full texts of a stratified random sample of at most ``max_rows`` documents, up
    to half from each class. Null ids and labels are dropped, an id with conflicting labels is
    treated as toxic, and duplicate rows count once. With no labels, every text scores 0.5.
    """
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("is_toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    toxic, non_toxic = (
        doc_labels.filter(col("is_toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (True, False)
    )
    hash_terms_udf = batch_udf(
        _term_lists, "buckets array<int>, values array<float>", _SLICE_BYTES
    )
    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(toxic.union(non_toxic)), "doc_id")
        .groupBy("doc_id", "is_toxic")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "is_toxic", hash_terms_udf("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    buckets, values = sample["terms"].combine_chunks().flatten()
    offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
    terms = Terms(buckets.flatten().to_numpy(), values.flatten().to_numpy(), offsets)
    return _fit(terms, sample["is_toxic"].to_numpy(), n_factors)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the full, untruncated text, so duplicate rows get the same score.
    Text that is null or has no words is scored on the bias alone. Empty input produces an empty
    result.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict_proba(texts: pa.Array) -> pa.Array:
        log_odds, _ = broadcast_model.value.log_odds(
            _extract_term_features(texts).only(broadcast_model.value.is_used)
        )
        return pa.array(_logistic(log_odds.astype(np.float64)))

    score_udf = batch_udf(predict_proba, "double", _SLICE_BYTES)
    scored = docs.withColumn("score", score_udf(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _extract_term_features(texts: pa.Array) -> Terms:
    """Compute hashed term frequencies that saturate towards 1, more slowly for longer texts."""
    words, indices, offsets = split_words(letters_only(texts))
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS)
    has_stem = (pc.utf8_length(words).to_numpy() >= _STEM_LETTERS)[indices]
    n_words = np.diff(offsets)
    row_key = parent_row_indices(n_words) << _TERM_BITS

    def build_keys(hashes: np.ndarray) -> np.ndarray:
        return row_key | (hashes >> 64 - _TERM_BITS).astype(np.int64)[indices]

    term_keys = np.concatenate(
        [build_keys(string_hashes(words)), build_keys(~string_hashes(stems))[has_stem]]
    )
    key, count = np.unique(term_keys, return_counts=True)
    row = key >> _TERM_BITS
    values = count / (count + 0.5 + n_words[row] / _WORDS_PER_MENTION)
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    return Terms(
        (key & (1 << _TERM_BITS) - 1).astype(np.int32),
        values.astype(np.float32),
        bounds,
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    terms = _extract_term_features(texts)
    return struct_array(
        buckets=list_array(terms.buckets, terms.offsets),
        values=list_array(terms.values, terms.offsets),
    )


def _term_log_ratios(terms: Terms, is_toxic: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of toxic to non-toxic rate, or zero if not significant."""
    toxic_mask = np.repeat(is_toxic, np.diff(terms.offsets))
    n_toxic = np.bincount(terms.buckets[toxic_mask], minlength=1 << _TERM_BITS)
    n_non_toxic = np.bincount(terms.buckets[~toxic_mask], minlength=1 << _TERM_BITS)
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    stddev = np.sqrt(
        (n_toxic + n_non_toxic + _Z_SCORE_THRESHOLD) * base_rate * (1 - base_rate)
    )
    z_score = np.abs(n_toxic - base_rate * (n_toxic + n_non_toxic)) / stddev
    log_ratio = np.log((n_toxic / base_rate + 1) / (n_non_toxic / (1 - base_rate) + 1))
    return (log_ratio * (z_score - _Z_SCORE_THRESHOLD).clip(0, 1)).astype(np.float32)


def _fit(terms: Terms, is_toxic: np.ndarray, n_factors: int) -> FactorizationMachine:
    """Minimise the logistic loss with AdaGrad.

    Only a few terms among thousands are predictive, so each term's log ratio initialises its weight
    and scales its learning rate. Terms that occur in only one text are dropped.
    """
    rng = np.random.default_rng(0)
    doc_freq = np.bincount(terms.buckets, minlength=1 << _TERM_BITS)
    is_used = doc_freq > 1
    terms = terms.only(is_used)
    # Scale by 2 because a typical feature value is 0.5.
    initial_weights = 2 * _term_log_ratios(terms, is_toxic)
    factors = (
        rng.standard_normal((len(is_used), n_factors), np.float32)
        * is_used[:, None]
        / 100
    )
    prior = math.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1))
    model = FactorizationMachine(prior, initial_weights.copy(), factors, is_used)
    if not len(is_toxic):
        return model

    learning_rates = _WEIGHT_RATE * (np.abs(initial_weights) + 0.05)
    bias_grad_sq = 1.0
    weight_grad_sq = np.ones_like(learning_rates)
    factor_grad_sq = np.ones_like(factors)
    for _ in range(max(_MIN_STEPS, _EPOCHS * len(is_toxic) // _ROWS_PER_STEP)):
        rows = rng.integers(len(is_toxic), size=_ROWS_PER_STEP)
        batch = terms.take(rows)
        log_odds, vector_sums = model.log_odds(batch)
        error = is_toxic[rows] - _logistic(log_odds)
        bias_grad_sq += error.sum() ** 2
        model.bias += _BIAS_RATE * error.sum() / math.sqrt(bias_grad_sq)

        active_buckets, inverse = np.unique(batch.buckets, return_inverse=True)
        row = parent_row_indices(np.diff(batch.offsets))
        weighted_error = error[row] * batch.values
        gradient = np.bincount(inverse, weighted_error)
        weight_grad_sq[active_buckets] += gradient**2
        model.weights[active_buckets] += (
            learning_rates[active_buckets]
            * gradient
            / np.sqrt(weight_grad_sq[active_buckets])
        )

        shrinkage = np.bincount(
            inverse,
            weighted_error * batch.values + _FACTOR_PENALTY / doc_freq[batch.buckets],
        )
        gradient = -shrinkage[:, None] * factors[active_buckets]
        for k in range(n_factors):
            gradient[:, k] += np.bincount(inverse, weighted_error * vector_sums[row, k])
        factor_grad_sq[active_buckets] += gradient**2
        factors[active_buckets] += (
            _FACTOR_RATE * gradient / np.sqrt(factor_grad_sq[active_buckets])
        )
    return model
