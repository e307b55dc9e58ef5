"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each codeword bit has a logistic classifier over hashed
byte n-grams (Dietterich and Bakiri, 1995). Decoding picks the nearest codeword, weighting each
bit's loss by its classifier's accuracy on that language (Escalera, Pujol and Radeva, "Loss-Weighted
Decoding for Error-Correcting Output Coding", 2008), so predictions tolerate a few incorrect bits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from forecourt.llm.arrays import (
    flat_bytes,
    letters_only,
    parent_row_indices,
    row_sums,
    struct_array,
)
from forecourt.llm.batches import batch_udf, share, iter_slices
from forecourt.llm.columns import text_or_empty, with_fields
from forecourt.operators.joins import adaptive_join
from forecourt.storage.scratch import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 18
_SLICE_BYTES = 128 << 10
_WINDOWS_PER_STEP = 8192

# Train on chunks of this many characters, since short texts are the hardest to classify.
_PIECE_LENGTH = 64

_EPOCHS = 2
_PIECES_PER_STEP = 256
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` (+1 or -1) and ``trust`` (the decoding weights) have one row per language.
    ``weights`` has one row per n-gram hash bucket.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return each codeword's ``trust``-weighted logistic loss for each row of bit log-odds."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        is_positive = self.codewords > 0
        return (
            positive_loss @ (self.trust * is_positive).T
            + negative_loss @ (self.trust * ~is_positive).T
        )


def fit_language_model(
    labelled_docs: DataFrame, max_pieces: int = 24_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping null labels and null or letterless texts.

    Distinct texts are split into short chunks. The classifiers are trained on a random sample of
    at most ``max_pieces`` chunks, stratified to give each language an equal quota.
    """
    texts = labelled_docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        text_or_empty().alias("text"),
        xxhash64("text").alias("text_hash"),
    )
    text_sizes = texts.select(
        "lang", "text_hash", ceil(length("text") / _PIECE_LENGTH).alias("n_pieces")
    )
    lang_counts = (
        text_sizes.distinct().groupBy("lang").agg(F.sum("n_pieces").alias("n_pieces"))
    )
    lang_counts = materialize(lang_counts, "language-supply")
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_PIECE_LENGTH}}}"), 0)
    uniform_hash = pmod(xxhash64("text_hash", "place"), lit(1 << 52)) / (1 << 52)
    sample = (
        adaptive_join(texts, lang_counts, ["lang"])
        .select(
            "lang", "text_hash", "n_pieces", posexplode(chunks).alias("place", "piece")
        )
        .select("lang", "piece", (uniform_hash * col("n_pieces")).alias("turn"))
        .filter(
            (col("turn") < max_pieces / max(lang_counts.n_rows, 1))
            & col("piece").rlike(_LETTER_PATTERN)
        )
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_pieces)
        .toArrow()
    )
    languages = sorted(pc.unique(sample["lang"]).to_pylist())
    labels = pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy()
    return _fit(sample["piece"].combine_chunks(), labels, languages)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` between 0 and 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the distances to the two nearest codewords differ by less than
    ``min_gap``, in log-odds. Predictions use the full text and no other column, so duplicate rows
    get the same result. Ties are broken by language sort order.

    Null texts and texts without letters are labelled ``und``, marked ambiguous and scored 0, as
    are all texts if the model has no languages. Empty input produces an empty result.
    """
    shared_model = share(docs.sparkSession, model)
    predict_udf = batch_udf(
        lambda texts, has_letter: _predict(
            texts, has_letter, shared_model.value, min_gap
        ),
        "lang_pred string, score double, ambiguous boolean",
    )
    return with_fields(
        docs, predict_udf(text_or_empty(), text_or_empty().rlike(_LETTER_PATTERN))
    )


def design_codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for few languages, otherwise the best of several random codes."""
    n_bits = math.ceil(10 * math.log2(max(n_languages, 2)))
    if 2 ** (n_languages - 1) <= n_bits:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1.0, -1.0)
    balanced_code = np.resize([1.0, -1.0], (n_languages, 1)).repeat(n_bits, axis=1)
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(100)
    )
    return min(candidates, key=lambda code: np.triu(code @ code.T + n_bits, 1).max())


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding 4-byte windows of the normalized texts as uint32, and per-text offsets."""
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(" ", letters_only(texts), "   ", "")
    )
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    return windows, np.minimum(offsets, len(windows))


def _ngram_buckets(windows: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each window's leading n-gram, with one row per n-gram order."""
    buckets = np.empty((len(_NGRAM_ORDERS), len(windows)), np.intp)
    for row, order in enumerate(_NGRAM_ORDERS):
        ngrams = windows & np.uint32(256**order - 1)
        buckets[row] = ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    # Two leading spaces indicate padding or stripped punctuation, so use the zero-weight bucket.
    buckets[:, windows & 0xFFFF == 0x2020] = 1 << _BUCKET_BITS
    return buckets


def _margins(
    weights: np.ndarray, windows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the per-bit log-odds of each text, length-normalized for long texts."""
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    for start in range(0, len(windows), _WINDOWS_PER_STEP):
        buckets = _ngram_buckets(windows[start : start + _WINDOWS_PER_STEP])
        window_scores = sum(
            weights.take(order_buckets, axis=0) for order_buckets in buckets
        )
        sums += row_sums(window_scores, np.clip(offsets - start, 0, len(window_scores)))
    return sums * np.minimum(1, 2 * _PIECE_LENGTH / np.diff(offsets))[:, None]


def _text_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    row_slices = iter_slices(texts, _SLICE_BYTES)
    return np.concatenate(
        [
            _margins(weights, *_byte_windows(texts[row_slice]))
            for row_slice in row_slices
        ]
    )


def _fit(chunks: pa.Array, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train all per-bit classifiers together using mini-batch AdaGrad."""
    codewords = design_codewords(len(languages))
    n_bits = codewords.shape[1]
    weights = np.zeros(((1 << _BUCKET_BITS) + 1, n_bits), np.float32)
    if not n_bits:
        return LanguageModel(languages, codewords, codewords, weights)

    squared_grad_sums = np.ones_like(weights)
    rng = np.random.default_rng(0)
    n_steps = math.ceil(len(chunks) / _PIECES_PER_STEP)
    for _ in range(_EPOCHS):
        for batch_idx in np.array_split(rng.permutation(len(chunks)), n_steps):
            windows, offsets = _byte_windows(chunks.take(batch_idx))
            errors = codewords[labels[batch_idx]] - np.tanh(
                _margins(weights, windows, offsets) / 2
            )
            active_buckets, bucket_idx = np.unique(
                _ngram_buckets(windows).ravel(), return_inverse=True
            )
            chunk_idx = np.tile(
                parent_row_indices(np.diff(offsets)), len(_NGRAM_ORDERS)
            )
            gradient = np.stack(
                [
                    np.bincount(bucket_idx, bit_errors[chunk_idx])
                    for bit_errors in errors.T
                ],
                axis=1,
            )
            squared_grad_sums[active_buckets] += gradient**2
            weights[active_buckets] += (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_buckets])
            )
            weights[-1] = 0

    is_correct = _text_margins(weights, chunks) * codewords[labels] > 0
    n_correct = np.ones_like(codewords)
    np.add.at(n_correct, labels, is_correct)
    return LanguageModel(
        languages, codewords, n_correct / n_correct.mean(axis=1)[:, None], weights
    )


def _predict(
    texts: pa.Array, has_letter: pa.Array, model: LanguageModel, min_gap: float
) -> pa.Array:
    # Append a column for UNDETERMINED, with infinite distance for any classifiable text.
    is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(model.languages)
    distances = model.distances(_text_margins(model.weights, texts))
    distances = np.column_stack([distances, np.where(is_classifiable, np.inf, -1.0)])
    gaps = distances - distances.min(axis=1, keepdims=True)
    return struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(
            distances.argmin(axis=1)
        ),
        score=is_classifiable / np.exp(-gaps).sum(axis=1),
        ambiguous=~is_classifiable | ((gaps < min_gap).sum(axis=1) > 1),
    )
