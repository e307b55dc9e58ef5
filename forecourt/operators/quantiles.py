"""Exact quantiles computed without holding a whole group in memory.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one buffer. Here the
values are counted before the shuffle, and the quantiles are derived from the running count.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from forecourt.operators.ordering import running_count
from forecourt.storage.scratch import MaterializedFrame


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count ``n`` for each group and non-null value."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and the linearly interpolated quantiles of ``value_col`` per group."""
    return histogram_quantiles(
        histogram(df, keys, value_col), keys, value_col, quantiles
    )


def histogram_quantiles(
    counts: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``exact_quantiles`` from a ``histogram``. Decimal inputs give exact decimal results."""

    def quantile_expr(q: float) -> Column:
        # Scale the position q * (n - 1) to units of q's last decimal place to keep it an integer.
        unit = Decimal(1).scaleb(Decimal(str(q)).as_tuple().exponent)
        units_per_rank = int(1 / unit)
        position = (col("n_total") - 1) * round(q * units_per_rank)
        last_rank = (col("n_through") - 1) * units_per_rank
        lower = F.min(when(last_rank > position - units_per_rank, col(value_col)))
        upper = F.min(when(last_rank >= position, col(value_col)))
        scaled_fraction = F.min(position % units_per_rank).cast(
            f"decimal({len(str(units_per_rank))})"
        )
        return lower + (upper - lower) * (scaled_fraction * lit(unit))

    return (
        running_count(counts, keys, [value_col], weight="n")
        .groupBy(*keys)
        .agg(
            F.min("n_total").alias("n_values"),
            *(quantile_expr(q).alias(name) for name, q in quantiles.items()),
        )
    )
