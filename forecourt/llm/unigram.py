"""A word unigram model with add-one smoothing, the baseline for the context-mixing model.

Tokens are the ASCII-lowercased words of a text, followed by one end-of-sequence (EOS) token. Exact
counts are kept in a DataFrame, so vocabulary size is unbounded. The most frequent words are
broadcast for a map-side lookup, so only the remaining words are shuffled, which avoids skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from forecourt.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lookup_indices,
    row_sums,
    split_words,
    struct_array,
)
from forecourt.llm.batches import (
    BATCH_BYTES,
    batch_udf,
    map_batches,
    share,
    iter_slices,
)
from forecourt.llm.columns import (
    fingerprint,
    join_lookup,
    text_or_empty,
    unpack_columns,
)
from forecourt.session import broadcast_bytes
from forecourt.storage.scratch import materialize

# Per-word overhead in Arrow: an offset and a count.
_ENTRY_BYTES = 12

# Every batch is matched against all frequent words, so they should be no larger than one batch.
_FREQUENT_BYTES = BATCH_BYTES


@dataclass(frozen=True)
class UnigramModel:
    """Word ``counts`` (one row of ``word`` and ``n`` per word) and totals that include EOS."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count tokens across all rows, including duplicates. Null text contributes only EOS."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for texts in (
            batch[0][rows] for batch in batches for rows in iter_slices(batch[0])
        ):
            words, indices, _ = split_words(pc.ascii_lower(texts))
            n = np.bincount(indices, minlength=len(words))
            yield words.filter(n > 0), n[n > 0]

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_words, "word string, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "words", n=F.sum("n")
    )
    n_texts = docs.count()
    n_tokens = (counts.figures["n"] or 0) + n_texts
    return UnigramModel(counts.frame, n_texts, n_tokens, counts.n_rows + (n_texts > 0))


def score_unigrams(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``.

    The score is the sum over the tokens of log10((count + 1) / (tokens + distinct tokens + 1)).
    Null or empty text is a single EOS token. The score depends only on the full, untruncated text,
    so duplicate rows get the same score. Empty input produces an empty result.
    """
    broadcast_vocab = share(docs.sparkSession, _frequent_words(model.counts))
    score_frequent_udf = batch_udf(
        lambda texts: _score_frequent(texts, *broadcast_vocab.value),
        "n_words bigint, n_known bigint, log_counts double, rare array<string>",
        BATCH_BYTES,
    )
    text = text_or_empty()
    scored = docs.select(
        fingerprint(text).alias("key"), score_frequent_udf(text).alias("found")
    )
    scored = scored.select(
        "key", "found.*", monotonically_increasing_id().alias("row_id")
    )
    scored = materialize(scored, "frequent-scores").frame
    rare_scores = (
        scored.select("row_id", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_id")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare"))
    )
    text_stats = (
        scored.drop("rare")
        .join(rare_scores, "row_id", "left")
        .fillna(0)
        .dropDuplicates(["key"])
    )
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + col("log_rare") + math.log10(model.n_texts + 1)
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": col("n_known") + col("n_rare") + int(model.n_texts > 0),
        "base_score": log_counts
        - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1),
    }
    score_lookup = text_stats.withColumns(output_columns).select("key", *output_columns)
    joined = join_lookup(docs, fingerprint(text), score_lookup)
    return unpack_columns(joined, **{name: col(name) for name in output_columns})


def _frequent_words(counts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent words that fit the broadcast size limit, with their log counts."""
    freq_bucket = floor(log2("n"))
    bucket_sizes = (
        counts.groupBy(freq_bucket)
        .agg(F.sum(octet_length("word") + _ENTRY_BYTES))
        .collect()
    )
    remaining_bytes = min(_FREQUENT_BYTES, broadcast_bytes(counts.sparkSession))
    min_bucket = math.inf
    for bucket, n_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes >= 0:
            min_bucket = bucket
    words, n = counts.filter(freq_bucket >= min_bucket).toArrow().columns
    return words.combine_chunks(), np.log10(n.to_numpy() + 1.0)


def _score_frequent(
    texts: pa.Array, frequent_words: pa.Array, log_counts: np.ndarray
) -> pa.Array:
    words, indices, offsets = split_words(pc.ascii_lower(texts))
    vocab_idx = lookup_indices(frequent_words, words)
    word_log_counts = np.zeros(len(words))
    word_log_counts[vocab_idx >= 0] = log_counts[vocab_idx[vocab_idx >= 0]]
    is_rare = (vocab_idx < 0)[indices]
    rare_offsets = lengths_to_offsets(is_rare)[offsets]
    return struct_array(
        n_words=np.diff(offsets),
        n_known=np.diff(offsets - rare_offsets),
        log_counts=row_sums(word_log_counts[indices], offsets),
        rare=list_array(words.take(indices[is_rare]), rare_offsets),
    )
