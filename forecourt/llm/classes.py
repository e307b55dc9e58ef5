"""Assign rows to near-duplicate equivalence classes based on links between distinct values.

Rows with the same value, identified by the fingerprint ``key``, collapse into one *item* whose row
count is ``copies``. Only items are compared, so a heavily skewed value costs no more than a unique
one.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from forecourt.llm.columns import join_lookup, unpack_columns
from forecourt.operators.components import connected_components
from forecourt.operators.joins import adaptive_join
from forecourt.session import rows_per_task
from forecourt.storage.scratch import MaterializedFrame, materialize


def distinct_items(df: DataFrame) -> MaterializedFrame:
    """Deduplicate by ``key``, adding a unique ``item`` id and the row count ``copies``.

    Keeps the minimum ``id`` and the first value of every other column.
    """
    first_values = (
        first(name).alias(name) for name in df.columns if name not in ("key", "id")
    )
    items = df.groupBy("key").agg(
        count("*").alias("copies"), F.min("id").alias("id"), *first_values
    )
    return materialize(items.withColumn("item", monotonically_increasing_id()), "items")


def connected_groups(edges: DataFrame) -> DataFrame:
    """Label each ``item`` linked to another by (``item``, ``peer``) edges with its ``group``."""
    star_edges = _contract_edges(materialize(edges, "peers"))
    roots = connected_components(star_edges, "item", "peer").toDF("item", "group")
    return roots.union(roots.select("group", "group").distinct())


def resolve_classes(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_id`` and ``leads`` for each ``key`` with duplicates or links.

    ``leads`` flags the representative key of each class. ``links`` has the columns ``item``,
    ``n_linked`` and ``peer``. An item's ``n_linked`` values sum to the number of rows it is linked
    to, and the (``item``, ``peer``) edges connect the items of each class.
    """
    materialized_links = materialize(links, "links")
    degrees = materialized_links.frame.groupBy("item").agg(
        F.sum("n_linked").alias("n_linked")
    )
    roots = connected_components(
        _contract_edges(materialized_links), "item", "peer"
    ).toDF("item", "root")
    n_links = coalesce("n_linked", lit(0)) + col("copies") - 1
    members = materialize(
        items.join(degrees.join(roots, "item", "left"), "item", "left")
        .select(
            "key",
            "id",
            n_links.alias("n_links"),
            coalesce("root", "item").alias("root"),
        )
        .filter(col("n_links") > 0),
        "members",
    ).frame
    representative = F.min(struct(col("id").isNull(), "id", "key")).alias("first")
    return adaptive_join(
        members, members.groupBy("root").agg(representative), ["root"]
    ).select(
        "key",
        "n_links",
        col("first.id").alias("class_id"),
        (col("key") == col("first.key")).alias("leads"),
    )


def assign_classes(
    df: DataFrame, key: Column, classes: MaterializedFrame, id_col: str, class_col: str
) -> DataFrame:
    """Add ``n_links``, the class id as ``class_col``, and ``kept`` (class id equals row id)."""
    row_id = col("row")[id_col]
    class_id = coalesce("class_id", row_id).cast("bigint")
    return unpack_columns(
        join_lookup(df, key, classes),
        n_links=coalesce("n_links", lit(0)),
        **{class_col: class_id},
        kept=class_id.eqNullSafe(row_id),
    )


def deduplicate_by_class(
    df: DataFrame, key: Column, classes: MaterializedFrame, id_col: str
) -> DataFrame:
    """Keep the row with the lowest id in each class, retaining only one row on ties."""
    joined_df = join_lookup(df, key, classes)
    representatives = joined_df.filter(
        col("leads") & col("class_id").eqNullSafe(col("row")[id_col])
    )
    singletons = joined_df.filter(col("leads").isNull())
    return unpack_columns(singletons).union(
        unpack_columns(representatives.dropDuplicates(["key"]))
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the lowest node id in its connected component."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _contract_edges(links: MaterializedFrame) -> DataFrame:
    """Contract each partition's edges into star graphs to reduce passes over the full graph."""

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["item"].to_numpy(), partition["peer"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        root = local_connected_components(len(nodes), *node_indices.reshape(2, -1))
        return pa.table({"item": nodes, "peer": nodes[root]})

    n_partitions = max(
        1, math.ceil(links.n_rows / rows_per_task(links.frame.sparkSession))
    )
    partition_id = pmod(xxhash64("item", "peer"), lit(n_partitions)).alias("share")
    grouped_edges = links.frame.select("item", "peer", partition_id).groupBy("share")
    return grouped_edges.applyInArrow(contract_partition, "item bigint, peer bigint")
