"""Standalone queries that run each cleaning and profiling step on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import logging_stops
from forecourt.operators import cleaning, profiling, serving_form
from forecourt.operators.observations import (
    clean_snapshot_rows,
    normalise_snapshot_rows,
)
from forecourt.sources.tables import read_table


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fourteen snapshot columns that cleaning keeps."""
    return cleaning.select_columns(read_table(spark, data_dir, "raw_prices"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the selected snapshot columns to their cleaned names."""
    return cleaning.rename_columns(select_columns(spark, data_dir))


def keep_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-digit characters from the tax ids in the renamed snapshot."""
    return cleaning.keep_digits(rename_columns(spark, data_dir), "cnpj")


def parse_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in the renamed snapshot; malformed dates become null."""
    return cleaning.parse_day_first(
        rename_columns(spark, data_dir), "data_coleta", strict=False
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows that are missing a required value from the renamed snapshot."""
    return cleaning.drop_incomplete(rename_columns(spark, data_dir))


def rows_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that have no state, with all their source columns."""
    return cleaning.filter_missing(
        read_table(spark, data_dir, "raw_prices"), "estado_sigla"
    )


def nullify_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every missing-value marker in the feed with null."""
    return cleaning.nullify_markers(read_table(spark, data_dir, "price_feed"))


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's prices as numbers; malformed prices become null."""
    feed_df = read_table(spark, data_dir, "price_feed")
    return cleaning.parse_decimal_comma(feed_df, ["valor_de_venda"], strict=False)


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the snapshot with the newer feed lines, allowing their schemas to differ."""
    feed_df = cleaning.nullify_markers(parse_decimal_comma(spark, data_dir))
    return cleaning.union_periods([read_table(spark, data_dir, "raw_prices"), feed_df])


def conform_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the clean table to the serving schema; return no rows if any exceeds a limit."""
    clean_df = clean_snapshot_rows(read_table(spark, data_dir, "raw_prices"))
    with logging_stops():
        return serving_form.conform_for_load(clean_df)
    return serving_form.to_serving_rows(clean_df).limit(0)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's row and column counts."""
    return profiling.table_shape(read_table(spark, data_dir, "raw_prices"))


def count_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot rows that cleaning removes and keeps."""
    return profiling.count_removed(
        normalise_snapshot_rows(read_table(spark, data_dir, "raw_prices"))
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table's distinct products, states and regions with their row counts."""
    serving_df = read_table(spark, data_dir, "served_prices")
    return profiling.distinct_values(serving_df, ["produto", "uf", "regiao"])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows loaded into the serving table."""
    return profiling.preview(
        read_table(spark, data_dir, "served_prices"), order_by=["id"]
    )
