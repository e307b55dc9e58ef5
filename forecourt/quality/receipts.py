"""Validation of manually entered prices against machine-printed pump receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    log10,
    lpad,
    rint,
    size,
    sort_array,
    split,
    when,
    zip_with,
)

from forecourt.functions.numbers import is_finite_positive
from forecourt.operators.observations import get_valid_price_rows, with_station
from forecourt.operators.totals import with_totals
from forecourt.schema import OBSERVATION_KEY, SERIES_KEY

# Pumps print three decimal places, so differences below this are due to rounding.
_ROUNDING_TOLERANCE = 0.00075

# Prices are compared digit by digit in thousandths, zero-padded to this width.
_N_DIGITS = 19


def with_receipts(prices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add each observation's ``receipt_price`` and an ``is_wrong`` flag for price mismatches.

    Both are null if the observation has no valid receipt or its valid receipts disagree.
    """
    printed_price = col("_printed")
    min_price = col("_lowest")
    valid_receipts = (
        receipts.select(*OBSERVATION_KEY, col("valor_recibo").alias("_printed"))
        .filter(is_finite_positive(printed_price))
        .dropna()
    )
    combined = prices.unionByName(valid_receipts, allowMissingColumns=True)
    aggregations = {"_lowest": F.min(printed_price), "_highest": F.max(printed_price)}
    is_mismatch = F.abs(col("valor_venda") - col("receipt_price")) > _ROUNDING_TOLERANCE
    return (
        with_totals(combined, SERIES_KEY, ["data_coleta"], aggregations)
        .filter(printed_price.isNull())
        .select(
            *OBSERVATION_KEY,
            *prices.drop(*OBSERVATION_KEY).columns,
            when(min_price == col("_highest"), min_price).alias("receipt_price"),
        )
        .withColumn("is_wrong", is_mismatch)
    )


def find_discrepancies(raw: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each reported price that differs from its receipt, with its row count.

    ``slip`` is the likely error type: 'decimal_shift', 'one_digit', 'swapped_digits' or 'other'.
    """
    group_columns = [*OBSERVATION_KEY, "valor_venda"]
    mismatches = (
        with_receipts(
            with_station(get_valid_price_rows(raw)).select(group_columns), receipts
        )
        .filter("is_wrong")
        .groupBy(group_columns)
        .agg(count("*").alias("n_rows"), F.min("receipt_price").alias("receipt_price"))
    )
    log_ratio = log10("valor_venda") - log10("receipt_price")
    is_decimal_shift = (F.abs(log_ratio) > 0.5) & (
        F.abs(log_ratio - F.round(log_ratio)) < 1e-3
    )
    reported_digits = _split_digits("valor_venda")
    receipt_digits = _split_digits("receipt_price")
    n_differing = size(
        array_remove(
            zip_with(reported_digits, receipt_digits, lambda a, b: a == b), True
        )
    )
    error_type = (
        when(is_decimal_shift, "decimal_shift")
        .when(n_differing == 1, "one_digit")
        .when(
            (n_differing == 2)
            & (sort_array(reported_digits) == sort_array(receipt_digits)),
            "swapped_digits",
        )
        .otherwise("other")
    )
    return mismatches.withColumn("slip", error_type)


def _split_digits(price_column: str) -> Column:
    thousandths = rint(col(price_column) * 1000).try_cast("bigint").cast("string")
    return split(lpad(thousandths, _N_DIGITS, "0"), "")
