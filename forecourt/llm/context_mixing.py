"""Bit-level language model based on logistic context mixing (Mahoney, "Adaptive Weighing of Context
Models for Lossless Data Compression", 2005).

Text is normalized by lowercasing ASCII, collapsing whitespace and appending an end-of-text byte.
Each bit is predicted from exact counts of its order-0 to order-5 byte contexts. A mixer computes a
weighted sum of their log-odds, with the weight set selected by a gate, and an adaptive probability
map (APM) refines the result. Both are trained online and frozen for scoring, so a text's score does
not depend on which other texts are in the same task.

An n-gram is a byte plus the five preceding bytes. Identical n-grams have the same cost (negative
log-likelihood), so counting, training and scoring all use distinct n-grams and their counts. The
count table stays distributed and can be any size. It is hash-partitioned into *pages* on the three
bytes before the last, so each page holds all counts for its high-order contexts. Only the low-order
counts, which are bounded in number, are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftright,
    size,
    when,
    xxhash64,
)

from forecourt.llm.arrays import (
    flat_bytes,
    list_array,
    lengths_to_offsets,
    run_bounds,
    splitmix64,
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
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from forecourt.session import broadcast_bytes, task_count
from forecourt.storage.scratch import MaterializedFrame, materialize

_MAX_ORDER = 5
_N_INPUTS = _MAX_ORDER + 1
_PAGE_ORDER = 3
_PAGE_MASK = (1 << 8 * _PAGE_ORDER) - 1
_END_OF_TEXT = "\n"
_ROW_BITS = 16
_PRIOR_COUNT = 0.4

# The gate encodes the bit's position in its byte and the confidence of the two longest contexts.
_N_CONFIDENCE_LEVELS = 4
_N_GATES = 8 * _N_CONFIDENCE_LEVELS**2

# The APM has one cell per partial byte and integer log-odds value within this limit.
_MAX_LOG_ODDS = 15
_N_KNOTS = 2 * _MAX_LOG_ODDS + 1

# Broadcast size of one n-gram and its cost.
_ENTRY_BYTES = 12

_GRAMS_PER_PAGE = 200_000
_GRAMS_PER_STEP = 1024
_INERTIA = 20.0


@dataclass(frozen=True)
class Mixer:
    """Mixer ``weights`` per input and gate, and log-odds ``refinements`` per APM cell."""

    weights: np.ndarray
    refinements: np.ndarray

    def mix(self, inputs: np.ndarray, prefixes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gate, mixed log-odds, APM cell and refined log-odds for each bit."""
        confidence = np.minimum(np.abs(inputs[-2:]), _N_CONFIDENCE_LEVELS - 1).astype(
            np.intp
        )
        gate = (
            np.arange(8)[:, None] * _N_CONFIDENCE_LEVELS + confidence[0]
        ) * _N_CONFIDENCE_LEVELS + confidence[1]
        mixed = (self.weights.take(gate, axis=1) * inputs).sum(axis=0)
        mixed = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        cell = prefixes * _N_KNOTS + (mixed + (_MAX_LOG_ODDS + 0.5)).astype(np.intp)
        return gate, mixed, cell, mixed + self.refinements.take(cell)


@dataclass(frozen=True)
class LogOdds:
    """Counts used to compute context log-odds: full ``grams`` and their ``short`` suffixes."""

    grams: MaterializedFrame
    short: Broadcast


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: the ``log_odds`` of a 1 bit in each context, and the trained mixer."""

    log_odds: LogOdds
    mixer: Mixer

    def costs(self, ngrams: DataFrame, n_rows: int) -> DataFrame:
        """Add the cost column ``nats`` to ``n_rows`` rows of ``gram`` and ``n``."""
        train_counts = self.log_odds.grams
        low_order_counts = self.log_odds.short
        mixer = self.mixer
        combined = ngrams.withColumn("wanted", lit(True))
        combined = combined.unionByName(
            train_counts.frame.withColumn("wanted", lit(False))
        )
        return _group_by_page(combined, n_rows + train_counts.n_rows).applyInArrow(
            lambda page: _ngram_costs(page, low_order_counts.value, mixer),
            "gram bigint, n bigint, nats float",
        )

    def nats(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood, in nats, of each n-gram's last byte."""
        distinct, inverse, counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        spark = self.log_odds.grams.frame.sparkSession
        ngram_counts = spark.createDataFrame(pa.table({"gram": distinct, "n": counts}))
        costs = self.costs(ngram_counts, len(distinct)).toArrow().sort_by("gram")
        return costs["nats"].to_numpy().astype(np.float64)[inverse]


def fit_context_model(docs: DataFrame) -> ContextModel:
    """Fit the model on the full text of every row. With no rows, every bit has probability 0.5.

    Counts are exact, with no collisions between contexts. One mixer is trained per page in a single
    online pass, and the resulting parameters are averaged.
    """
    ngram_counts = _build_ngram_counts(docs)
    suffix_counts = (
        ngram_counts.frame.groupBy(col("gram").bitwiseAND(_PAGE_MASK))
        .agg(F.sum("n"))
        .toArrow()
    )
    low_order_counts = share(
        docs.sparkSession, tuple(column.to_numpy() for column in suffix_counts.columns)
    )
    averaged = (
        _group_by_page(ngram_counts.frame, ngram_counts.n_rows)
        .applyInArrow(
            lambda page: _train_mixer(page, low_order_counts.value),
            "place bigint, value double, sureness double",
        )
        .groupBy("place")
        .agg((F.sum(col("value") * col("sureness")) / F.sum("sureness")).alias("value"))
        .toArrow()
    )
    parameters = _initial_parameters()
    parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return ContextModel(
        LogOdds(ngram_counts, low_order_counts), _mixer_from_parameters(parameters)
    )


def score_texts(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add ``score`` (log10 probability, including the end-of-text byte) and ``bits_per_byte``.

    Null or empty text is scored as the end-of-text byte alone. Text is never truncated and no other
    column affects the score, so duplicate rows score the same. Empty input gives an empty result.

    Each distinct n-gram is scored once. Costs are broadcast for the most frequent n-grams and
    joined for the rest.
    """
    ngram_counts = _build_ngram_counts(docs)
    text = text_or_empty()
    costs = materialize(
        model.costs(ngram_counts.frame, ngram_counts.n_rows), "gram-costs"
    )
    frequent, frequent_nats = _frequent_ngram_costs(costs)
    broadcast_costs = share(docs.sparkSession, (frequent, frequent_nats))
    score_udf = batch_udf(
        lambda texts: _score_frequent(texts, *broadcast_costs.value),
        "nats double, n_bytes bigint, rare array<bigint>",
        BATCH_BYTES,
    )
    if len(frequent) == costs.n_rows:
        scored = pack_columns(docs, found=score_udf(text)).select("row", "found.*")
        input_changed_error = raise_error(
            lit("The texts changed while they were scored")
        )
        nats = when(size("rare") == 0, col("nats")).otherwise(input_changed_error)
    else:
        partial_scores = docs.select(
            fingerprint(text).alias("key"), score_udf(text).alias("found")
        )
        scored = join_lookup(
            docs,
            fingerprint(text),
            _add_rare_ngram_costs(partial_scores.select("key", "found.*"), costs),
        )
        nats = col("nats")
    return unpack_columns(
        scored,
        score=-nats / math.log(10),
        bits_per_byte=nats / math.log(2) / col("n_bytes"),
    )


def _frequent_ngram_costs(costs: MaterializedFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequent n-grams that fit in a broadcast, sorted, and their costs."""
    selected = costs.frame
    capacity = broadcast_bytes(costs.frame.sparkSession) // _ENTRY_BYTES
    if costs.n_rows > capacity:
        frequency_bin = floor(log2("n"))
        min_bin = math.inf
        for bin_index, bin_size in sorted(
            selected.groupBy(frequency_bin).count().collect(), reverse=True
        ):
            capacity -= bin_size
            if capacity >= 0:
                min_bin = bin_index
        selected = selected.filter(frequency_bin >= min_bin)
    ngrams, nats = selected.select("gram", "nats").toArrow().sort_by("gram").columns
    return ngrams.to_numpy(), nats.to_numpy()


def _score_frequent(
    texts: pa.Array, frequent: np.ndarray, frequent_nats: np.ndarray
) -> pa.Array:
    ngrams, counts, row_ids = _extract_ngrams(texts)
    indices = np.searchsorted(frequent, ngrams)
    is_rare = indices == len(frequent)
    is_rare[~is_rare] = frequent[indices[~is_rare]] != ngrams[~is_rare]
    nats = np.zeros(len(ngrams))
    nats[~is_rare] = frequent_nats[indices[~is_rare]]
    rare_row_ids = row_ids[np.repeat(is_rare, counts)]
    rare = np.repeat(ngrams[is_rare], counts[is_rare])[
        np.argsort(rare_row_ids, kind="stable")
    ]
    return struct_array(
        nats=np.bincount(row_ids, np.repeat(nats, counts)),
        n_bytes=np.bincount(row_ids),
        rare=list_array(
            rare, lengths_to_offsets(np.bincount(rare_row_ids, minlength=len(texts)))
        ),
    )


def _add_rare_ngram_costs(scored: DataFrame, costs: MaterializedFrame) -> DataFrame:
    """Return ``n_bytes`` and total ``nats`` per text ``key``, including its ``rare`` n-grams."""
    scored = scored.withColumn("row_id", monotonically_increasing_id())
    scored = materialize(scored, "frequent-costs").frame
    rare_costs = (
        scored.select("row_id", explode("rare").alias("gram"))
        .join(costs.frame, "gram")
        .groupBy("row_id")
        .agg(F.sum("nats").alias("rare_nats"))
    )
    per_text = (
        scored.drop("rare")
        .join(rare_costs, "row_id", "left")
        .fillna(0)
        .dropDuplicates(["key"])
    )
    return per_text.selectExpr("key", "n_bytes", "nats + rare_nats AS nats")


def _build_ngram_counts(docs: DataFrame) -> MaterializedFrame:
    partial_counts = map_batches(
        docs.select(text_or_empty()), _count_ngrams, "gram bigint, n bigint"
    )
    return materialize(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n")), "grams"
    )


def _group_by_page(ngrams: DataFrame, n_rows: int) -> GroupedData:
    context = shiftright("gram", 8).bitwiseAND(_PAGE_MASK)
    page = pmod(xxhash64(context), lit(max(1, math.ceil(n_rows / _GRAMS_PER_PAGE))))
    paged = ngrams.withColumn("page", page)
    return paged.repartition(task_count(ngrams.sparkSession), "page").groupBy("page")


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, their counts and each occurrence's row index, in n-gram order."""
    lowered = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast("string")))
    normalized = pc.binary_join(pc.ascii_split_whitespace(lowered), " ")
    # Left padding provides the initial context. Two extra trailing bytes allow 8-byte reads.
    padded = pc.binary_join_element_wise(
        _END_OF_TEXT * _MAX_ORDER, normalized, _END_OF_TEXT * 3, ""
    )
    data, offsets = flat_bytes(padded)
    keys = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype("<u8")
    low_bits = keys.view("<u2")[::4]
    low_bits[:] = np.repeat(np.arange(len(texts), dtype=np.uint16), np.diff(offsets))[
        :-7
    ]
    boundary_indices = (offsets[1:-1, None] - np.arange(1, 8)).ravel()
    keys[boundary_indices] = np.iinfo(np.uint64).max
    keys.sort()
    n_valid = len(keys) - len(boundary_indices)
    row_ids = low_bits[:n_valid].copy()
    keys >>= _ROW_BITS
    bounds = run_bounds(keys[:n_valid])
    return keys[bounds[:-1]].view(np.int64), np.diff(bounds), row_ids


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        _extract_ngrams(batch[0][chunk])[:2]
        for batch in batches
        for chunk in iter_slices(batch[0])
    )


def _bit_prefixes(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading sentinel 1) and next bit, per bit position and byte."""
    shifted = (byte | 256) >> np.arange(7, -1, -1)[:, None]
    return shifted >> 1, shifted & 1


def _smoothed_log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))


def _mixer_inputs(
    ngrams: np.ndarray, page_counts: tuple, low_order_counts: tuple, left_out: int = 0
) -> np.ndarray:
    """Return the log-odds of a 1 bit, indexed by context order, bit position and n-gram.

    ``left_out`` is subtracted from the count of the observed bit. ``page_counts`` and
    ``low_order_counts`` are (n-grams, counts) pairs for the high- and low-order contexts. Sorting
    makes n-grams with a common bit prefix contiguous.
    """
    inputs = np.empty((_N_INPUTS, 8, len(ngrams)), np.float32)
    bit_mask = 1 << np.arange(7, -1, -1)[:, None]
    for order in range(_N_INPUTS):
        keys, counts = low_order_counts if order < _PAGE_ORDER else page_counts
        mask = (256 << 8 * order) - 1
        sort_indices = np.argsort(keys & mask)
        keys, cum_counts = keys[sort_indices] & mask, lengths_to_offsets(
            counts[sort_indices]
        )
        suffixes, inverse = np.unique(ngrams & mask, return_inverse=True)
        start, bit = suffixes & -2 * bit_mask, (suffixes & bit_mask) > 0
        low, middle, high = (
            cum_counts[np.searchsorted(keys, start + k * bit_mask)] for k in range(3)
        )
        log_odds = _smoothed_log_odds(
            middle - low - left_out * ~bit, high - middle - left_out * bit
        )
        inputs[order] = log_odds.astype(np.float32).take(inverse, axis=1)
    return inputs


def _ngram_costs(page: pa.Table, low_order_counts: tuple, mixer: Mixer) -> pa.Table:
    """Compute the costs of a page's ``wanted`` n-grams, using its other rows as training counts."""
    ngrams, counts, is_query = (
        page[name].to_numpy() for name in ("gram", "n", "wanted")
    )
    inputs = _mixer_inputs(
        ngrams[is_query], (ngrams[~is_query], counts[~is_query]), low_order_counts
    )
    ngrams = ngrams[is_query]
    counts = counts[is_query]
    nats = np.empty(len(ngrams), np.float32)
    for start in range(0, len(ngrams), _GRAMS_PER_STEP):
        batch = slice(start, start + _GRAMS_PER_STEP)
        prefixes, bit = _bit_prefixes(ngrams[batch] & 255)
        *_, refined = mixer.mix(inputs[..., batch], prefixes)
        nats[batch] = np.log1p(np.exp(refined * (1 - 2 * bit).astype(np.float32))).sum(
            axis=0
        )
    return pa.table({"gram": ngrams, "n": counts, "nats": nats})


def _initial_parameters() -> np.ndarray:
    """Return a flat vector of uniform mixer weights followed by zero APM refinements."""
    weights = np.full(_N_INPUTS * _N_GATES, 1 / _N_INPUTS, np.float32)
    return np.concatenate([weights, np.zeros(256 * _N_KNOTS, np.float32)])


def _mixer_from_parameters(parameters: np.ndarray) -> Mixer:
    weights, refinements = np.split(parameters, [_N_INPUTS * _N_GATES])
    return Mixer(weights.reshape(_N_INPUTS, _N_GATES), refinements)


def _train_mixer(page: pa.Table, low_order_counts: tuple) -> pa.Table:
    """Train on a page with one pass of online Newton steps (Hazan, Agarwal and Kale, 2007).

    Each bit is predicted from leave-one-out counts, so the mixer learns how reliable high-order
    contexts are on unseen text.
    """
    ngrams = page["gram"].to_numpy()
    counts = page["n"].to_numpy()
    log_odds = _mixer_inputs(ngrams, (ngrams, counts), low_order_counts, left_out=1)
    parameters = _initial_parameters()
    mixer = _mixer_from_parameters(parameters)
    gate_hessian = np.tile(_INERTIA * np.eye(_N_INPUTS), (_N_GATES, 1, 1))
    cell_hessian = np.full(len(mixer.refinements), _INERTIA)
    n_steps = math.ceil(len(ngrams) / _GRAMS_PER_STEP)
    for batch in np.array_split(np.argsort(splitmix64(ngrams)), n_steps):
        prefixes, bit = _bit_prefixes(ngrams[batch] & 255)
        inputs, bit = log_odds.take(batch, axis=2), bit.astype(np.float32)
        gate, mixed, cell, refined = mixer.mix(inputs, prefixes)
        gate, cell, inputs = gate.ravel(), cell.ravel(), inputs.reshape(_N_INPUTS, -1)

        grad, hess = _gradient_and_hessian(mixed, bit, counts[batch])
        for i, j in zip(*np.triu_indices(_N_INPUTS)):
            gate_hessian[:, i, j] += np.bincount(
                gate, hess * inputs[i] * inputs[j], _N_GATES
            )
            gate_hessian[:, j, i] = gate_hessian[:, i, j]
        gate_gradient = np.stack(
            [np.bincount(gate, grad * values, _N_GATES) for values in inputs], 1
        )
        mixer.weights[:] += np.linalg.solve(gate_hessian, gate_gradient[..., None])[
            ..., 0
        ].T

        grad, hess = _gradient_and_hessian(refined, bit, counts[batch])
        cell_hessian += np.bincount(cell, hess, len(cell_hessian))
        mixer.refinements[:] += (
            np.bincount(cell, grad, len(cell_hessian)) / cell_hessian
        )

    gate_confidence = np.trace(gate_hessian, axis1=1, axis2=2)
    return pa.table(
        {
            "place": np.arange(len(parameters)),
            "value": parameters.astype(np.float64),
            "sureness": np.concatenate(
                [np.tile(gate_confidence, _N_INPUTS), cell_hessian]
            ),
        }
    )


def _gradient_and_hessian(
    log_odds: np.ndarray, bit: np.ndarray, counts: np.ndarray
) -> tuple:
    """Return the log-likelihood gradient and curvature, flooring the latter to avoid overshoot."""
    prob_one = (1 + np.tanh(log_odds / 2)) / 2
    error = bit - prob_one
    return (counts * error).ravel(), (
        counts * np.maximum(prob_one * (1 - prob_one), error**2)
    ).ravel()
