"""Near-duplicate embedding detection using sorted random-projection LSH (Charikar, 2002).

Each pass hashes every vector to a code of 64 random-hyperplane signs and sorts by that code.
Similar vectors tend to share a long prefix and sort close together. Each vector is compared exactly
with the next ``window`` vectors, and the matches from all passes are merged into connected groups.

In a dense cluster, most links fall outside the window. The passes therefore only determine group
membership; ``embedding_cores`` then counts every link in each group, including those they missed.
"""

import math
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    forall,
    posexplode,
    size,
    when,
    xxhash64,
)

from forecourt.llm.arrays import list_array
from forecourt.llm.batches import batch_udf
from forecourt.llm.classes import (
    connected_groups,
    distinct_items,
    assign_classes,
    local_connected_components,
    resolve_classes,
)
from forecourt.llm.columns import fingerprint
from forecourt.llm.embedding_cores import links_within_groups, unit_vectors
from forecourt.operators.joins import adaptive_join
from forecourt.operators.ordering import running_count
from forecourt.storage.scratch import MaterializedFrame, materialize_and_clean_up

_CODE_BITS = 64

# Sorted vectors are compared in segments of this many windows, plus one overlapping the next segment.
_WINDOWS_PER_SEGMENT = 8

# Each pass shuffles all vectors. Passes are batched to fit this budget, at least two at a time.
_SHUFFLE_BYTES = 1 << 30


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    n_passes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, in double precision.

    Adds ``n_links`` (number of other rows linked directly), ``component_id`` (lowest ``vec_id`` in
    the connected component) and ``kept`` (whether the row has that id). There are no false
    positives. ``n_passes`` defaults to the result of ``required_passes``. Every link within a
    component is counted regardless of its size; only links between components can be missed.

    Identical vectors, including duplicate rows, are always linked. Vectors that are null, empty or
    zero, or contain a null or non-finite element, are never linked; neither are vectors of different
    dimensions. Ties between equal codes are broken differently in each pass. A component's id is
    null only if all its ids are null. Empty input gives an empty result.
    """
    vector = col("embedding")
    key = when(_is_finite_nonzero(vector), fingerprint(vector))
    valid_vectors = vectors.filter(_is_finite_nonzero(vector)).select(
        fingerprint(vector).alias("key"),
        col("vec_id").alias("id"),
        vector.alias("vector"),
    )
    classes = materialize_and_clean_up(
        vectors.sparkSession,
        "classes",
        lambda: _cluster_embeddings(valid_vectors, threshold, window, n_passes, seed),
    )
    return assign_classes(vectors, key, classes, "vec_id", "component_id")


def _cluster_embeddings(
    valid_vectors: DataFrame,
    threshold: float,
    window: int,
    n_passes: int | None,
    seed: int,
) -> DataFrame:
    items = distinct_items(valid_vectors)
    passes = range(n_passes or required_passes(items.n_rows, threshold, window))
    passes_per_round = max(2, _SHUFFLE_BYTES // max(items.n_bytes, 1))
    edges = []
    for start in passes[::passes_per_round]:
        run_round = partial(
            _run_lsh_passes,
            items,
            passes[start : start + passes_per_round],
            threshold,
            window,
            seed,
        )
        edges.append(
            materialize_and_clean_up(
                valid_vectors.sparkSession, "peers", run_round
            ).frame
        )
    groups = connected_groups(reduce(DataFrame.union, edges).distinct())
    links = links_within_groups(
        items.frame, groups, threshold, passes_per_round * items.n_bytes
    )
    return resolve_classes(items.frame, links)


def _run_lsh_passes(
    items: MaterializedFrame, passes: range, threshold: float, window: int, seed: int
) -> DataFrame:
    """Run the given passes and return (``item``, ``peer``) edges that connect each group found."""
    vectors = replace(items, frame=items.frame.select("item", "vector"))
    return (
        adaptive_join(
            _assign_segments(items.frame, window, passes, seed), vectors, ["item"]
        )
        .groupBy("pass", "n_dimensions", "stretch")
        .applyInArrow(
            lambda segment: _link_neighbours(
                segment.sort_by("rank"), threshold, window
            ),
            "item bigint, peer bigint",
        )
        .distinct()
    )


def required_passes(
    n_vectors: int, threshold: float, window: int, recall: float = 0.999
) -> int:
    """Return the number of passes needed to find a pair at the threshold with probability ``recall``.

    Assumes evenly distributed vectors. A pair is compared if its codes share a prefix long enough
    that only half a window of other vectors also shares it.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = bit_match_prob ** max(
        1.0, math.log2(2 * max(n_vectors, 1) / window)
    )
    return math.ceil(-math.log(1 - recall) / collision_prob)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & exists(vector, lambda x: x != 0)


def _assign_segments(
    items: DataFrame, window: int, passes: range, seed: int
) -> DataFrame:
    """Compute each item's ``rank`` per pass and assign it to one or two overlapping segments."""
    hash_udf = batch_udf(
        partial(_sign_codes, passes=passes, seed=seed), "array<bigint>"
    )
    hashed = items.select(
        "item",
        "key",
        size("vector").alias("n_dimensions"),
        posexplode(hash_udf("vector")).alias("pass", "code"),
    )
    hashed = hashed.withColumn("tie", xxhash64("key", "pass")).drop("key")
    ranked = running_count(
        hashed, ["pass", "n_dimensions"], ["code", "tie"], sliced=True
    )
    segment_size = window * _WINDOWS_PER_SEGMENT
    segment_ids = expr(
        f"sequence(greatest(rank - {window}, 0) div {segment_size}, rank div {segment_size})"
    )
    return ranked.withColumn("rank", col("n_through") - 1).select(
        "item", "pass", "n_dimensions", "rank", explode(segment_ids).alias("stretch")
    )


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return unit_vectors(vectors).flatten().to_numpy().reshape(len(vectors), -1)


def _sign_codes(vectors: pa.Array, passes: range, seed: int) -> pa.Array:
    codes = np.empty((len(vectors), len(passes)), np.int64)
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        mask = dims == dim
        normalized = _to_unit_matrix(vectors.filter(mask))
        for column, pass_id in enumerate(passes):
            planes = np.random.default_rng([seed, pass_id]).standard_normal(
                (dim, _CODE_BITS)
            )
            codes[mask, column] = np.packbits(normalized @ planes > 0, axis=1).view(
                ">i8"
            )[:, 0]
    return list_array(codes.ravel(), np.arange(len(vectors) + 1) * len(passes))


def _find_similar_pairs(
    segment: pa.Table, threshold: float, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs at most ``window`` apart that meet the threshold, and their cosines."""
    normalized = _to_unit_matrix(segment["vector"].combine_chunks())
    pairs, cosines = [], []
    for start in range(0, min(len(normalized), window * _WINDOWS_PER_SEGMENT), window):
        cosine = (
            normalized[start : start + window]
            @ normalized[start : start + 2 * window].T
        )
        is_similar = np.tril(np.triu(cosine >= threshold, 1), window)
        pairs.append(start + np.argwhere(is_similar))
        cosines.append(cosine[is_similar])
    return np.concatenate(pairs), np.concatenate(cosines)


def _link_neighbours(segment: pa.Table, threshold: float, window: int) -> pa.Table:
    """Connect items that meet the threshold, and items in dense regions to all their neighbours.

    Neighbours are within twice the threshold angle. An item is in a dense region if it has at least
    ``window / 2`` of them. A vector whose few matches lie inside a dense cluster is therefore
    grouped with that cluster even if it is never compared with those matches.
    """
    neighbour_threshold = math.cos(min(2 * math.acos(threshold), math.pi))
    pairs, cosines = _find_similar_pairs(segment, neighbour_threshold, window)
    is_dense = np.bincount(pairs.ravel(), minlength=len(segment)) >= window / 2
    pairs = pairs[(cosines >= threshold) | is_dense[pairs].any(axis=1)]
    item, inverse = np.unique(segment["item"].to_numpy(), return_inverse=True)
    peer = item[local_connected_components(len(item), *inverse[pairs].T)]
    return pa.table({"item": item[item != peer], "peer": peer[item != peer]})
