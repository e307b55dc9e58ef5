"""Ordered window operations that scale to groups of any size.

A Spark window sorts each group in a single task. If the largest group is too big for that, the rows
are first range-partitioned into evenly sized slices. The window then runs within each slice, and a
second window over per-slice summary rows propagates state across slice boundaries.

``order`` must uniquely identify each row within its group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from forecourt.session import rows_per_task, task_count
from forecourt.storage.scratch import MaterializedFrame, materialize

_SLICE_COLUMN = "_slice"


def running_count(
    df: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: str | None = None,
    sliced: bool = False,
) -> DataFrame:
    """Add each group's inclusive running row count, ``n_through``, and total count, ``n_total``.

    ``weight`` names a column to sum instead of counting rows. ``sliced`` forces range partitioning
    without checking group sizes, for callers that already expect heavy skew.
    """
    input_df, partition_cols = (_slice if sliced else _slice_large_groups)(
        df, keys, order
    )
    count_expr = F.sum(weight if weight else lit(1))
    cumulative_df = input_df.withColumn(
        "n_through", count_expr.over(_cumulative_window(partition_cols, order))
    )
    if _SLICE_COLUMN not in partition_cols:
        return cumulative_df.withColumn(
            "n_total", count_expr.over(Window.partitionBy(*keys))
        )

    # A struct makes the join null-safe, so null keys remain a group of their own.
    join_key = struct(*partition_cols).alias("_part")
    offsets_df = (
        input_df.groupBy(*partition_cols)
        .agg(count_expr.alias("_size"))
        .select(
            join_key,
            (
                F.sum("_size").over(_cumulative_window(keys, [_SLICE_COLUMN]))
                - col("_size")
            ).alias("_before"),
            F.sum("_size").over(Window.partitionBy(*keys)).alias("n_total"),
        )
    )
    return (
        cumulative_df.select("*", join_key)
        .join(offsets_df, "_part")
        .withColumn("n_through", col("n_through") + col("_before"))
        .drop("_part", "_before", _SLICE_COLUMN)
    )


def with_lag_columns(
    df: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    order: Sequence[str],
    names: Mapping[str, str],
) -> DataFrame:
    """Add values from the group's previous row; ``names`` maps source columns to lag columns."""
    result_df, partition_cols = _slice_large_groups(df, keys, order)
    lag_struct = struct(*(col(source).alias(alias) for source, alias in names.items()))
    partition_window = Window.partitionBy(*partition_cols).orderBy(*order)
    result_df = result_df.withColumn(
        "_previous", lag(lag_struct).over(partition_window)
    )
    if _SLICE_COLUMN in partition_cols:
        is_last = lead(lit(True)).over(partition_window).isNull()
        result_df = result_df.withColumn("_at_cut", col("_previous").isNull() | is_last)
        boundary_lag = lag(lag_struct).over(Window.partitionBy(*keys).orderBy(*order))
        boundary_df = result_df.filter("_at_cut").withColumn(
            "_previous", coalesce("_previous", boundary_lag)
        )
        result_df = (
            result_df.filter(~col("_at_cut"))
            .unionByName(boundary_df)
            .drop("_at_cut", _SLICE_COLUMN)
        )
    return result_df.select("*", "_previous.*").drop("_previous")


def _cumulative_window(keys: Sequence[str], order: Sequence[str]):
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _slice_large_groups(
    df: DataFrame | MaterializedFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the rows, sliced if any group is too large, and safe window partition columns."""
    materialized = materialize(df, "ordered") if isinstance(df, DataFrame) else df
    input_df = materialized.frame
    spark = materialized.frame.sparkSession
    max_rows = rows_per_task(spark)
    large_groups_df = input_df.groupBy(*keys).count().filter(col("count") > max_rows)
    if materialized.n_rows <= max_rows or large_groups_df.isEmpty():
        return input_df, list(keys)
    return _slice(input_df, keys, order)


def _slice(
    df: DataFrame | MaterializedFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    input_df = df if isinstance(df, DataFrame) else df.frame
    sliced = input_df.repartitionByRange(
        task_count(input_df.sparkSession), *keys, *order
    )
    # Range boundaries are sampled, so materialize to pin them before two query plans rely on them.
    sliced = materialize(
        sliced.withColumn(_SLICE_COLUMN, spark_partition_id()), "sliced"
    )
    return sliced.frame, [*keys, _SLICE_COLUMN]
