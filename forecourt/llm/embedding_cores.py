"""Count all similarity links within vector groups of any size, without materializing the pairs.

A large group is sorted by angle to its centroid and split into blocks. A *tile* is a pair of blocks.
By the triangle inequality, every pair in a tile is linked if the two angles sum to at most the
threshold angle, as in the core of a dense cluster, and none is if they differ by more than that.
The remaining tiles are compared exhaustively and emit a link count and one peer per vector.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.arrays import list_array, lengths_to_offsets
from forecourt.llm.batches import batch_udf, map_batches, rebatch_by_group
from forecourt.llm.classes import local_connected_components
from forecourt.operators.joins import adaptive_join, skew_join, add_column_suffix
from forecourt.operators.ordering import running_count
from forecourt.session import task_count
from forecourt.storage.scratch import (
    MaterializedFrame,
    materialize_and_clean_up,
    materialize,
)

# Well above the floating-point error of an angle, so rounding cannot accept or prune a link.
_MARGIN = 1e-5

_BLOCK_ROWS = 4096

# Number of rows compared at a time within a tile.
_CHUNK_ROWS = 256

_BLOCK_KEY = ["group", "block"]
_TILE_KEY = ["group", "first", "second"]


def links_within_groups(
    items: DataFrame, groups: DataFrame, threshold: float, shuffle_bytes: int
) -> DataFrame:
    """Return all links between items of the same group, in the format ``resolve_classes`` expects.

    ``groups`` has columns ``item`` and ``group``. Tiles are processed in rounds sized to fit in
    ``shuffle_bytes``.
    """
    with_sizes = adaptive_join(
        groups, groups.groupBy("group").agg(count("*").alias("size")), ["group"]
    )
    is_large = col("size") > _BLOCK_ROWS
    members = items.select("item", "copies", "vector").join(with_sizes, "item")
    members = materialize(members, "grouped", n_large=count_if(is_large))
    single_tile_columns = dict.fromkeys(("block", "first", "second"), lit(0))
    links = [
        _compare_tiles(
            members.frame.filter(~is_large).withColumns(single_tile_columns), threshold
        )
    ]
    if members.figures["n_large"]:
        blocked = materialize_and_clean_up(
            items.sparkSession,
            "blocked",
            lambda: _assign_blocks_by_angle(members.frame.filter(is_large)),
        )
        links += _find_block_links(blocked, threshold, shuffle_bytes)
    return reduce(DataFrame.unionByName, links)


def _assign_blocks_by_angle(members: DataFrame) -> DataFrame:
    """Add the ``angle`` to the group centroid and a ``block`` index assigned in angle order."""
    members = members.withColumn(
        "direction", batch_udf(unit_vectors, "array<double>")("vector")
    )
    members = materialize(members, "crowd").frame
    centroids = (
        members.select("group", posexplode("direction").alias("axis", "x"))
        .groupBy("group", "axis")
        .agg(F.sum("x").alias("x"))
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("axis", "x")))["x"].alias("centre"),
            sqrt(F.sum(col("x") ** 2)).alias("centre_length"),
        )
    )
    products = zip_with("direction", "centre", lambda x, y: x * y)
    dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    # Vectors that cancel out have no mean direction. Using 90 degrees forces a full comparison.
    cosine = when(col("centre_length") > _MARGIN, dot / col("centre_length")).otherwise(
        0.0
    )
    angle = acos(greatest(least(cosine, lit(1.0)), lit(-1.0))).alias("angle")
    with_angles = adaptive_join(members, centroids, ["group"]).select(
        "group", "item", "copies", "vector", angle
    )
    ranked = running_count(with_angles, ["group"], ["angle", "item"])
    return ranked.selectExpr(
        *with_angles.columns, f"(n_through - 1) div {_BLOCK_ROWS} AS block"
    )


def _find_block_links(
    members: MaterializedFrame, threshold: float, shuffle_bytes: int
) -> list[DataFrame]:
    """Return links guaranteed by the angle bounds, plus those found by comparing undecided tiles."""
    blocks = members.frame.groupBy(*_BLOCK_KEY).agg(
        F.min("angle").alias("inner"),
        F.max("angle").alias("outer"),
        F.sum("copies").alias("n_rows"),
        F.min("item").alias("peer"),
    )
    blocks = materialize(blocks, "blocks")
    left, right = (
        add_column_suffix(blocks.frame, suffix, ["group"]) for suffix in ("", "_other")
    )
    tiles = skew_join(left, right, ["group"])
    max_angle = math.acos(threshold)
    is_fully_linked = col("outer") + col("outer_other") < max_angle - _MARGIN
    gap = greatest("inner", "inner_other") - least("outer", "outer_other")

    # A block fully linked to any block is also fully linked to the innermost one, so that block's
    # peer connects them all.
    fully_linked = tiles.filter(is_fully_linked).groupBy(*_BLOCK_KEY)
    fully_linked = fully_linked.agg(
        F.sum("n_rows_other").alias("n_rows"),
        count_if(col("block") == col("block_other")).alias("n_own"),
        min_by("peer_other", "block_other").alias("peer"),
    )
    with_counts = adaptive_join(members.frame.drop("vector"), fully_linked, _BLOCK_KEY)
    links = [
        with_counts.selectExpr("item", "n_rows - n_own * copies AS n_linked", "peer")
    ]

    tile_blocks = tiles.filter(~is_fully_linked & (gap <= max_angle + _MARGIN)).select(
        *_BLOCK_KEY,
        least("block", "block_other").alias("first"),
        greatest("block", "block_other").alias("second"),
    )
    tile_blocks = materialize(tile_blocks, "open-tiles")
    n_rounds = math.ceil(
        tile_blocks.n_rows * members.n_bytes / blocks.n_rows / shuffle_bytes
    )

    def run_round(round_index: int) -> DataFrame:
        round_blocks = tile_blocks.frame.filter(
            pmod(xxhash64(*_TILE_KEY), lit(n_rounds)) == round_index
        )
        round_links = _compare_tiles(
            adaptive_join(members.frame, round_blocks, _BLOCK_KEY), threshold
        )
        return round_links.groupBy("item", "peer").agg(
            F.sum("n_linked").alias("n_linked")
        )

    spark = members.frame.sparkSession
    return links + [
        materialize_and_clean_up(spark, "tiled", partial(run_round, i)).frame
        for i in range(n_rounds)
    ]


def _compare_tiles(df: DataFrame, threshold: float) -> DataFrame:
    """Find links between each tile's ``first`` and ``second`` blocks, which may be the same."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, bounds in rebatch_by_group(batches, _TILE_KEY):
            item, copies, block = (
                batch[name].to_numpy() for name in ("item", "copies", "block")
            )
            normalized = unit_vectors(batch["vector"])
            values = normalized.values.to_numpy()
            offsets = normalized.offsets.to_numpy()
            n_linked = np.empty_like(item)
            peer = np.empty_like(item)
            for start, end in pairwise(bounds):
                tile = slice(start, end)
                tile_vectors = values[offsets[start] : offsets[end]].reshape(
                    end - start, -1
                )
                n_linked[tile], root = _count_links(
                    tile_vectors, copies[tile], block[tile], threshold
                )
                peer[tile] = item[tile][root]
            yield item[n_linked > 0], n_linked[n_linked > 0], peer[n_linked > 0]

    tiles = (
        df.select(*_TILE_KEY, "block", "item", "copies", "vector")
        .repartition(task_count(df.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )
    return map_batches(tiles, compare, "item bigint, n_linked bigint, peer bigint")


def _count_links(
    normalized: np.ndarray, copies: np.ndarray, block: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's link count, weighted by ``copies``, and its component's lowest row index."""
    n_first = np.count_nonzero(block == block[0])
    is_single_block = n_first == len(normalized)
    n_linked = np.zeros(len(normalized), np.int64)
    root = np.arange(len(normalized))
    for start in range(0, n_first, _CHUNK_ROWS):
        left = slice(start, min(start + _CHUNK_ROWS, n_first))
        right = slice(start if is_single_block else n_first, None)
        is_link = normalized[left] @ normalized[right].T >= threshold
        if is_single_block:
            is_link = np.triu(is_link, 1)
        n_linked[left] += np.einsum("ij,j->i", is_link, copies[right])
        n_linked[right] += np.einsum("ij,i->j", is_link, copies[left])
        # Merging on each row's first link connects most of a dense chunk, leaving few to enumerate.
        a = np.flatnonzero(is_link.any(axis=1))
        b = is_link.argmax(axis=1)[a]
        root = local_connected_components(len(root), root[left][a], root[right][b])[
            root
        ]
        a, b = np.nonzero(is_link & (root[left, None] != root[right]))
        root = local_connected_components(len(root), root[left][a], root[right][b])[
            root
        ]
    return n_linked, root


def unit_vectors(vectors: pa.Array) -> pa.Array:
    """L2-normalize non-zero vectors of any dimension, in double precision and without overflow."""
    sizes = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(sizes)
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1])).repeat(sizes)
    return list_array(values, offsets)
