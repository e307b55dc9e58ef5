"""Table profiling metrics. Each takes one scan and shuffles only partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from forecourt.operators.cleaning import is_incomplete, is_missing
from forecourt.schema import REQUIRED_COLUMNS


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def count_removed(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return a single row with ``n_rows`` and how many ``drop_incomplete`` removes and keeps."""
    incomplete = is_incomplete(df, required)
    return df.agg(
        count("*").alias("n_rows"),
        count_if(incomplete).alias("n_removed"),
        count_if(~incomplete).alias("n_kept"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count each column's null or NaN values as ``n_null``, alongside the total ``n_rows``."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(is_missing(df, name)).alias("n_null"),
        )
        for name in df.columns
    ]
    totals_df = df.agg(array(null_counts).alias("counts"), count("*").alias("n_rows"))
    return totals_df.select(inline("counts"), "n_rows")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values, including null, as ``category`` with its ``n_rows``."""
    return (
        df.unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"))
    )


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
