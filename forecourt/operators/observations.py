"""Base selections of price rows for jobs and reports, all using the cleaned column names.

Parsing is lenient: a malformed date or price is treated as missing. Jobs that must fail on
malformed values validate them first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, nullif, struct, when

from forecourt.functions.dates import day_first_date
from forecourt.functions.numbers import decimal_comma, is_finite_positive, nan_to_null
from forecourt.functions.text import ascii_digits
from forecourt.operators.cleaning import (
    drop_incomplete,
    is_incomplete,
    keep_digits,
    nullify_markers,
    parse_day_first,
    rename_columns,
    with_column_no_pushdown,
)
from forecourt.schema import KNOWN_RAW_NAMES

CLEAN = "clean"
INCOMPLETE = "incomplete"
BAD_DATE = "bad_date"
BAD_PRICE = "bad_price"


def parse_snapshot_rows(raw_df: DataFrame) -> DataFrame:
    """Parse snapshot dates and replace NaN prices with null, keeping all rows."""
    renamed_df = rename_columns(raw_df).withColumn(
        "valor_venda", nan_to_null(col("valor_venda"))
    )
    return parse_day_first(renamed_df, "data_coleta", strict=False)


def normalise_snapshot_rows(raw_df: DataFrame) -> DataFrame:
    """Parse all snapshot rows and strip non-digit characters from the tax id."""
    return keep_digits(parse_snapshot_rows(raw_df), "cnpj")


def clean_snapshot_rows(raw_df: DataFrame) -> DataFrame:
    """Return normalised snapshot rows that have a state, neighbourhood, product, date and price."""
    parsed_df = parse_day_first(
        drop_incomplete(rename_columns(raw_df)), "data_coleta", strict=False
    )
    return keep_digits(drop_incomplete(parsed_df, ["data_coleta"]), "cnpj")


def get_valid_price_rows(raw_df: DataFrame) -> DataFrame:
    """Return cleaned rows with a finite, positive price, suitable for statistics."""
    return clean_snapshot_rows(raw_df).filter(is_finite_positive(col("valor_venda")))


def with_station(rows: DataFrame) -> DataFrame:
    """Keep normalised rows with a non-empty tax id, which identifies the station."""
    return with_column_no_pushdown(rows, "cnpj", col("cnpj")).filter(col("cnpj") != "")


def station_id_or_null() -> Column:
    """Return the tax id, or null if it is empty, for counting stations."""
    return nullif(col("cnpj"), lit(""))


def filter_positive_prices(serving_df: DataFrame) -> DataFrame:
    """Keep serving rows with a positive price."""
    return serving_df.filter(col("valor_venda") > 0)


def filter_station_prices(serving_df: DataFrame) -> DataFrame:
    """Keep serving rows with a positive price and a non-empty tax id."""
    return filter_positive_prices(serving_df).filter(col("cnpj") != "")


def latest(value: Column | str) -> Column:
    """Aggregate serving rows to the value on the latest date, breaking ties by highest id."""
    return max_by(value, struct("data_coleta", "id"))


def parse_feed_lines(feed_df: DataFrame) -> DataFrame:
    """Parse every feed line, adding its validation ``outcome`` and its raw text as ``original``."""
    lines_df = rename_columns(
        nullify_markers(feed_df.withColumn("original", struct(*KNOWN_RAW_NAMES)))
    )
    date_text = col("data_coleta")
    price_text = col("valor_venda")
    lines_df = with_column_no_pushdown(lines_df, "_date", day_first_date(date_text))
    lines_df = with_column_no_pushdown(lines_df, "_price", decimal_comma(price_text))
    outcome = (
        when(price_text.isNotNull() & col("_price").isNull(), BAD_PRICE)
        .when(date_text.isNotNull() & col("_date").isNull(), BAD_DATE)
        .when(is_incomplete(lines_df), INCOMPLETE)
        .otherwise(CLEAN)
    )
    parsed_columns = {
        "cnpj": ascii_digits(col("cnpj")),
        "data_coleta": col("_date"),
        "valor_venda": col("_price"),
    }
    return (
        lines_df.withColumn("outcome", outcome)
        .withColumns(parsed_columns)
        .drop("_date", "_price")
    )


def clean_feed_lines(feed_df: DataFrame) -> DataFrame:
    """Return parsed feed lines that are complete and well formed."""
    return drop_incomplete(parse_feed_lines(feed_df))


def get_valid_price_lines(feed_df: DataFrame) -> DataFrame:
    """Return cleaned feed lines with a positive price."""
    return clean_feed_lines(feed_df).filter(col("valor_venda") > 0)
