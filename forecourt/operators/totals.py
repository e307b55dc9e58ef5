"""Add group-level aggregates to each row using a single compact shuffle.

Joining rows to their own aggregate shuffles both sides, which is wasteful for small groups. A
window shuffles only the rows, but processes a skewed group in a single task. Skewed groups are
therefore detected first, and only those are aggregated and joined back.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lit, struct

from forecourt.operators.joins import adaptive_join
from forecourt.session import rows_per_task
from forecourt.storage.scratch import COMPRESSION_OPTIONS, materialize

# Count rows per hash bucket rather than per key, so that skew detection shuffles very little data.
_N_BUCKETS = 4096


def with_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    subgroup_cols: Sequence[Column | str],
    aggregates: Mapping[str, Column],
    distinct_on: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``aggregates`` computed per group of ``partition_cols`` and ``subgroup_cols``.

    Shuffling by ``partition_cols`` co-locates similar rows, which compress well. With
    ``distinct_on``, only the distinct values of those columns are returned, which needs no extra
    shuffle if they include ``partition_cols``. Grouping is null-safe. The input is read more than
    once.

    If ``df`` is expensive to compute, pass ``census``, a cheaper DataFrame with the
    ``partition_cols`` of each row. ``df`` is then computed once, and materialized only if skewed.
    """
    keys = [*partition_cols, *subgroup_cols]
    skew_margin = rows_per_task(df.sparkSession)
    is_skewed, _ = _detect_skew(
        df if census is None else census, partition_cols, skew_margin
    )
    if census is not None and is_skewed is not None:
        df = materialize(df, "with-crowds", COMPRESSION_OPTIONS).frame
    window_aggs = {
        name: agg.over(Window.partitionBy(keys)) for name, agg in aggregates.items()
    }
    non_skewed_df = df if is_skewed is None else df.filter(~is_skewed)
    result_dfs = [non_skewed_df.repartition(*partition_cols).withColumns(window_aggs)]
    if is_skewed is not None:
        skewed_df = df.filter(is_skewed).withColumn("_group", struct(*keys))
        totals_df = skewed_df.groupBy("_group").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        result_dfs.append(
            adaptive_join(skewed_df, totals_df, ["_group"]).drop("_group")
        )
    if distinct_on:
        result_dfs = [
            result_df.select(*distinct_on).distinct() for result_df in result_dfs
        ]
    return reduce(DataFrame.unionByName, result_dfs)


def plan_block_shuffle(
    census: DataFrame, partition_cols: Sequence[str]
) -> tuple[Column, int]:
    """Return the skew condition and partition count for a shuffle by ``partition_cols``.

    Partitions are sized to half of a task's row budget, leaving the rest as headroom for a large
    key. ``census`` holds the ``partition_cols`` of each row. Extra rows in it can affect performance
    but not results, because all rows with the same key, including null, are classified alike.
    """
    spark = census.sparkSession
    rows_per_partition = rows_per_task(spark) / 2
    is_skewed, n_rows = _detect_skew(census, partition_cols, rows_per_partition)
    n_partitions = max(
        math.ceil(n_rows / rows_per_partition), spark.sparkContext.defaultParallelism
    )
    return lit(False) if is_skewed is None else is_skewed, n_partitions


def _detect_skew(
    df: DataFrame, partition_cols: Sequence[str], skew_margin: float
) -> tuple[Column | None, int]:
    """Return a condition matching rows in skewed buckets (None if no skew) and the total row count.

    A bucket is skewed if its row count exceeds the mean by more than ``skew_margin``.
    """
    quoted_cols = ", ".join(f"`{name}`" for name in partition_cols)
    bucket_expr = f"pmod(xxhash64({quoted_cols}), {_N_BUCKETS})"
    bucket_sizes = dict(df.groupBy(expr(bucket_expr)).count().collect())
    n_rows = sum(bucket_sizes.values())
    skew_threshold = n_rows / _N_BUCKETS + skew_margin
    skewed_buckets = ", ".join(
        str(bucket)
        for bucket, size in sorted(bucket_sizes.items())
        if size > skew_threshold
    )
    return (
        expr(f"{bucket_expr} IN ({skewed_buckets})") if skewed_buckets else None
    ), n_rows
