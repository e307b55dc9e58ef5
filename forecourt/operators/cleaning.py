"""Row-level cleaning steps that need no shuffle and compose with ``DataFrame.transform``."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType

from forecourt.errors import JobAbortedError
from forecourt.functions.dates import day_first_date
from forecourt.functions.numbers import decimal_comma
from forecourt.functions.text import ascii_digits, marker_to_null
from forecourt.schema import (
    RAW_TO_CLEAN_NAME,
    MISSING_MARKERS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
)


def tag_period(df: DataFrame, year: Column | int, half: Column | int) -> DataFrame:
    """Add ``ano_ref`` and ``semestre_ref``, the half-year under which the rows were published."""
    return df.withColumns(
        {
            "ano_ref": lit(year).try_cast("int"),
            "semestre_ref": lit(half).try_cast("int"),
        }
    )


def union_periods(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def select_columns(df: DataFrame, names: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Select the given columns in order, or raise ``JobAbortedError`` listing the missing ones."""
    if missing := [name for name in names if name not in df.columns]:
        raise JobAbortedError(f"The table lacks the columns: {', '.join(missing)}")
    return df.select([f"`{name}`" for name in names])


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = RAW_TO_CLEAN_NAME
) -> DataFrame:
    """Rename the columns in ``mapping`` simultaneously."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def nullify_markers(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: marker_to_null(name, markers) for name in string_columns}
    )


def keep_digits(df: DataFrame, column: str) -> DataFrame:
    """Strip non-digit characters from an identifier, without padding or validating it."""
    return df.withColumn(column, ascii_digits(col(column)))


def parse_decimal_comma(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Parse strings like ``5,49`` as doubles. Bad values raise if ``strict``, else become null."""
    if strict:
        require_parsable(df, columns, decimal_comma)
    return df.withColumns({name: decimal_comma(col(name)) for name in columns})


def parse_day_first(df: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Parse ``d/M/yyyy`` strings as dates. Bad values raise if ``strict``, else become null."""
    if strict:
        require_parsable(df, [column], day_first_date)
    return with_column_no_pushdown(df, column, day_first_date(col(column)))


def require_parsable(
    df: DataFrame, columns: Sequence[str], parse: Callable[[Column], Column]
) -> None:
    """Raise ``JobAbortedError`` if ``parse`` rejects any non-null value in the columns.

    This runs as a separate pass, because Spark does not evaluate a failing expression on rows or
    columns that a later step discards.
    """
    malformed_samples = df.agg(
        *(sample_malformed_value(col(name), parse).alias(name) for name in columns)
    )
    for name, value in malformed_samples.first().asDict().items():
        raise_if_malformed(name, value)


def sample_malformed_value(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Build an aggregate that returns one value ``parse`` rejects, or null if there is none."""
    return F.min(when(parse(text).isNull(), text))


def raise_if_malformed(column: str, example: str | None) -> None:
    if example is not None:
        raise JobAbortedError(f"Malformed value in {column}: {example!r}")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for an expensive expression, blocking predicate pushdown on it.

    Spark inlines a projected expression into every filter that it pushes down, and would parse each
    row several times. A one-row generator stays in generated code and is evaluated once. Filters
    on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(value)))


def is_missing(df: DataFrame, column: str) -> Column:
    """Check whether the column is null or, for floating-point types, NaN."""
    value = col(f"`{column}`")
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def is_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Check whether any required column has a missing value."""
    return reduce(operator.or_, (is_missing(df, name) for name in required), lit(False))


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows missing a required value. Unlike ``dropna``, this pushes down to a Parquet scan."""
    return df.filter(~is_incomplete(df, required))


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with a missing value in ``column``."""
    return df.filter(is_missing(df, column))
