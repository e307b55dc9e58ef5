"""Column expressions for parsing, validating and comparing prices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    isnan,
    length,
    lit,
    lpad,
    regexp_extract,
    replace,
    rpad,
    signum,
    split,
    try_divide,
    when,
    zip_with,
)

# Anchor with "\z" because Java's "$" also matches before a trailing line break.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_COMMA_PATTERN = r"\A[+-]?[0-9]+(?:,[0-9]+)?\z"

# Numbers of up to this many characters fit this decimal type, with room for a two-digit factor.
_MAX_SHORT_NUMBER_LENGTH = 16
_SHORT_DECIMAL_TYPE = "decimal(32,16)"


def is_long(text: Column) -> Column:
    """Check whether the string is an optionally signed integer that fits in 64 bits."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal_comma(text: Column) -> Column:
    """Check for a number like ``5,49``. Decimal points and thousands separators are rejected."""
    return text.rlike(_DECIMAL_COMMA_PATTERN)


def decimal_comma(text: Column, data_type: str = "double") -> Column:
    """Parse a number like ``5,49``; return null if it is malformed or overflows ``data_type``."""
    return when(
        is_decimal_comma(text), replace(text, lit(","), lit(".")).try_cast(data_type)
    )


def compare_multiples(m: int, a: Column, n: int, b: Column) -> Column:
    """Return the exact sign of ``m * a - n * b`` for positive decimal-comma strings of any length.

    Both factors must be below 100. Numbers too long for a decimal are subtracted digit by digit
    from the left. Once the absolute difference exceeds 100, later digits cannot change its sign.
    """

    def multiply(factor: int, text: Column) -> Column:
        return decimal_comma(text, _SHORT_DECIMAL_TYPE) * lit(factor).cast(
            "decimal(2,0)"
        )

    width = greatest(length(a), length(b))

    def to_digits(text: Column) -> Column:
        whole, fraction = (
            regexp_extract(text, "([0-9]+),?([0-9]*)", group) for group in (1, 2)
        )
        aligned = concat(lpad(whole, width, "0"), rpad(fraction, width, "0"))
        return split(aligned, "").cast("array<int>")

    digitwise_diff = aggregate(
        zip_with(to_digits(a), to_digits(b), lambda x, y: m * x - n * y),
        lit(0),
        lambda acc, diff: clip(10 * acc + diff, 1000),
    )
    decimal_sign = signum(multiply(m, a) - multiply(n, b))
    return when(width <= _MAX_SHORT_NUMBER_LENGTH, decimal_sign).otherwise(
        signum(digitwise_diff)
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def is_finite_positive(number: Column) -> Column:
    """Check for a finite, positive number. NaN fails because Spark orders it above infinity."""
    return (number > 0) & (number < float("inf"))


def clip(number: Column, bound: float) -> Column:
    """Clamp the number to ``[-bound, bound]``, preserving nulls."""
    return when(number > bound, bound).when(number < -bound, -bound).otherwise(number)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
