"""Standalone queries that run each ingestion step against a data directory's archive table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import logging_stops
from forecourt.operators import inference
from forecourt.schema import FIRST_YEAR, LAST_YEAR, PERIOD_COLUMNS, HEADER_TO_RAW_NAME
from forecourt.sources import archives
from forecourt.sources.manifest import tag_period_from_name
from forecourt.sources.tables import read_table
from forecourt.storage.snapshot import further_columns, build_header_mapping


def tag_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive with the period parsed from its file name."""
    return tag_period_from_name(
        _read_archives(spark, data_dir).select("archive_id", "file_name")
    )


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known columns from all valid archives as strings."""
    return archives.scan_zipped_csv(_read_archives(spark, data_dir)).records(
        HEADER_TO_RAW_NAME
    )


def scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records for 2020 to 2025 as strings, skipping invalid archives."""
    archives_df = _read_archives(spark, data_dir)
    with logging_stops():
        return archives.scan_tolerant(archives_df, FIRST_YEAR, LAST_YEAR).records(
            HEADER_TO_RAW_NAME
        )
    return _empty_records(archives_df)


def scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records for 2025 as strings. Return no rows if any archive for that year fails."""
    archives_df = _read_archives(spark, data_dir)
    with logging_stops():
        return archives.scan_strict(archives_df, LAST_YEAR, LAST_YEAR).records(
            HEADER_TO_RAW_NAME
        )
    return _empty_records(archives_df)


def type_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid archives and cast every column to its inferred type."""
    scan = archives.scan_zipped_csv(_read_archives(spark, data_dir))
    header_mapping = build_header_mapping(further_columns(scan.header_names))
    records = scan.records(header_mapping).select(
        *header_mapping.values(), *PERIOD_COLUMNS
    )
    with logging_stops():
        return inference.type_columns(records)
    return inference.type_columns(records.limit(0))


def rows_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in valid archives by period."""
    return archives.rows_per_period(
        archives.validate_archives(_read_archives(spark, data_dir))
    )


def count_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, loaded and failed archive counts."""
    return archives.count_loaded(
        archives.validate_archives(_read_archives(spark, data_dir))
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_archives")


def _empty_records(archives_df: DataFrame) -> DataFrame:
    return archives.scan_zipped_csv(archives_df.limit(0)).records(HEADER_TO_RAW_NAME)
