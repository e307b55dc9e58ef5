"""Streaming file sources for feed lines and archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from forecourt.schema import ARCHIVE_TABLE_SCHEMA, FEED_SCHEMA
from forecourt.sources.manifest import (
    FOLDER_OPTIONS,
    FOLDER_SCHEMA,
    folder_manifest,
    is_archive_table,
)


def feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed lines from a Parquet file or a folder of incoming Parquet files."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(_to_glob_pattern(path))
    )


def archive_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the archive manifest from a Parquet table of archives or a folder of ZIP files."""
    reader = _build_stream_reader(spark, files_per_batch)
    if is_archive_table(spark, path):
        return reader.schema(ARCHIVE_TABLE_SCHEMA).parquet(_to_glob_pattern(path))
    return folder_manifest(
        reader.load(path, "binaryFile", FOLDER_SCHEMA, **FOLDER_OPTIONS), path
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a ``.parquet`` path to a glob pattern.

    Spark's file source treats a plain path as a folder, but lets a glob match a single file.
    """
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}" if name.endswith(".parquet") else str(path)
