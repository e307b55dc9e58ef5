"""Conform cleaned rows to the serving table's column types and limits."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, when

from forecourt.errors import JobAbortedError
from forecourt.schema import SERVING_COLUMNS, SERVING_PRICE_TYPE, SERVING_TEXT_LIMITS

# The smallest absolute price that overflows the serving type when rounded to three decimal places.
_PRICE_OVERFLOW = 9_999_999.9995


def limit_violation_conditions() -> dict[str, Column]:
    """Map each constrained column to a condition that is true if it exceeds its serving limit."""
    violations = {
        name: length(name) > limit for name, limit in SERVING_TEXT_LIMITS.items()
    }
    violations["valor_venda"] = F.abs("valor_venda") >= _PRICE_OVERFLOW
    return {
        name: coalesce(condition, lit(False)) for name, condition in violations.items()
    }


def within_limits() -> Column:
    """Return a condition that is true if a cleaned row is within all serving limits."""
    return ~reduce(operator.or_, limit_violation_conditions().values())


def to_serving_rows(clean_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep rows within the limits and select ``extra_cols`` plus the nine typed serving columns.

    The cast uses the price's shortest decimal representation and rounds half away from zero.
    """
    return _select_serving_columns(clean_df.filter(within_limits()), *extra_cols)


def conform_for_load(clean_df: DataFrame) -> DataFrame:
    """Like ``to_serving_rows``, but raise ``JobAbortedError`` if any row exceeds a limit."""
    violations_df = clean_df.filter(~within_limits()).agg(
        *(
            F.min(when(condition, col(name))).alias(name)
            for name, condition in limit_violation_conditions().items()
        )
    )
    for name, value in violations_df.first().asDict().items():
        if value is not None:
            raise JobAbortedError(
                f"The serving table cannot hold this {name}: {value!r}"
            )
    return _select_serving_columns(clean_df)


def _select_serving_columns(clean_df: DataFrame, *extra_cols: str) -> DataFrame:
    return clean_df.select(*extra_cols, *SERVING_COLUMNS).withColumn(
        "valor_venda", col("valor_venda").try_cast(SERVING_PRICE_TYPE)
    )
