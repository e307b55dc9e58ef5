"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come straight from a shuffle,
which is not the case when joining rows to their own aggregate. It also measures skew by input size
rather than join output size. These joins measure their inputs and split skewed keys themselves.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forecourt.session import broadcast_bytes, rows_per_task, task_count
from forecourt.storage.scratch import MaterializedFrame, materialize

# Only the most skewed keys are salted; any other key accounts for under 1/10,000 of the work.
_MAX_SPLIT_KEYS = 10_000

_SALT_COLUMNS = ("_left_tile", "_right_tile")


def adaptive_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup``, choosing a strategy based on lookup size and key skew.

    The lookup table is materialized once. If it is small enough, it is broadcast and ``df`` is not
    shuffled. Otherwise only its rows for skewed keys are broadcast, which avoids shuffling those
    keys. If that subset is also too large, the join falls back to salting, as in ``skew_join``.
    """
    keys, broadcast_threshold = list(keys), broadcast_bytes(df.sparkSession)
    if isinstance(lookup, DataFrame):
        lookup = materialize(lookup, "facts")
    if lookup.n_bytes <= broadcast_threshold:
        return df.join(broadcast(lookup.frame), keys, how)
    salt_grid = _build_salt_grid(df, lookup.frame, keys, how)
    if salt_grid is None:
        return df.join(lookup.frame, keys, how)

    def filter_by_skew(input_df: DataFrame, join_type: str) -> DataFrame:
        return (
            input_df.withColumn("_key", _key_hash(keys))
            .join(salt_grid, "_key", join_type)
            .drop("_key")
        )

    skewed_lookup = materialize(
        filter_by_skew(lookup.frame, "left_semi"), "crowded-facts"
    )
    if skewed_lookup.n_bytes > broadcast_threshold:
        return _salted_join(df, lookup.frame, keys, how, salt_grid)
    skewed_df = filter_by_skew(df, "left_semi").join(
        broadcast(skewed_lookup.frame), keys, how
    )
    return skewed_df.unionByName(
        filter_by_skew(df, "left_anti").join(lookup.frame, keys, how)
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting skewed keys to spread them across tasks.

    A skewed key's rows are split into salt buckets on each side, and every left bucket is joined to
    every right bucket. The salt is a hash of the whole row, so it is stable across task retries.
    Duplicate rows get the same salt, so aggregate them into counts first. Both inputs are read
    twice.
    """
    salt_grid = _build_salt_grid(left, right, keys, how)
    if salt_grid is None:
        return left.join(right, list(keys), how)
    return _salted_join(left, right, keys, how, salt_grid)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_grid: DataFrame,
) -> DataFrame:
    def add_salt(df: DataFrame, salt_column: str, other_salt_column: str) -> DataFrame:
        n_buckets, n_other_buckets = (
            coalesce(name, lit(1)) for name in (salt_column, other_salt_column)
        )
        return (
            df.withColumn("_key", _key_hash(keys))
            .join(salt_grid, "_key", "left")
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), n_buckets).cast("int").alias(salt_column),
                explode(sequence(lit(0), n_other_buckets - 1)).alias(other_salt_column),
            )
            # An explicit partition count stops AQE from coalescing the small salted partitions.
            .repartition(task_count(df.sparkSession), *keys, *_SALT_COLUMNS)
        )

    joined = add_salt(left, *_SALT_COLUMNS).join(
        add_salt(right, *reversed(_SALT_COLUMNS)), [*keys, *_SALT_COLUMNS], how
    )
    return joined.drop(*_SALT_COLUMNS)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings, so that int and bigint keys produce the same hash."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def _build_salt_grid(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame | None:
    """Return each skewed key's hash and salt bucket count per side, or None if there is no skew.

    A key is skewed if it produces more row pairs than the per-task row limit.
    """
    max_rows = rows_per_task(left.sparkSession)
    key = _key_hash(keys).alias("key")
    n_pairs = col("n_left").cast("double") * col("n_right")
    skewed_keys = (
        left.select(key, lit(True).alias("is_left"))
        .union(right.select(key, lit(False)))
        .groupBy("key")
        .agg(
            greatest(count_if("is_left"), lit(1)).alias("n_left"),
            greatest(count_if(~col("is_left")), lit(1)).alias("n_right"),
        )
        .filter(n_pairs > max_rows)
        .orderBy(n_pairs.desc(), "key")
        .take(_MAX_SPLIT_KEYS)
    )
    if not skewed_keys:
        return None

    def get_bucket_count(n_rows: int, n_other_rows: int) -> int:
        return math.ceil(n_rows / max(math.isqrt(max_rows), max_rows // n_other_rows))

    # Only inner joins can split the right side; others need all of a left row's matches together.
    bucket_counts = [
        (
            key,
            get_bucket_count(n_left, n_right),
            get_bucket_count(n_right, n_left) if how == "inner" else 1,
        )
        for key, n_left, n_right in skewed_keys
    ]
    salt_grid = left.sparkSession.createDataFrame(
        bucket_counts, "_key bigint, _left_tile int, _right_tile int"
    )
    return broadcast(salt_grid)


def add_column_suffix(df: DataFrame, suffix: str, keys: Sequence[str]) -> DataFrame:
    """Append ``suffix`` to every column name except ``keys``, to disambiguate a self-join."""
    return df.toDF(*(name if name in keys else name + suffix for name in df.columns))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``.

    Counts are split into task-sized chunks and a remainder. Each full chunk is shuffled as a single
    row and then exploded, while the remainder is exploded without a shuffle.
    """
    spark = df.sparkSession
    chunk_size = rows_per_task(spark)
    n_copies = col(count_column)
    columns = [name for name in df.columns if name != count_column]
    full_chunks = (
        df.filter(n_copies >= chunk_size)
        .withColumn(
            "_chunk", explode(sequence(lit(chunk_size), n_copies, lit(chunk_size)))
        )
        .repartition(task_count(spark), *columns, "_chunk")
        .select(*columns, lit(chunk_size).alias(count_column))
    )
    all_chunks = (
        df.withColumn(count_column, n_copies % chunk_size)
        .filter(n_copies > 0)
        .unionByName(full_chunks)
    )
    return all_chunks.withColumn("_copy", explode(sequence(lit(1), n_copies))).select(
        columns
    )
