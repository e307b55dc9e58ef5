"""Query wrappers that run each streaming job over a table to completion and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from forecourt.schema import PERIOD_COLUMNS
from forecourt.sources.tables import table_path
from forecourt.storage.scratch import scratch_path
from forecourt.storage.snapshot import read_snapshot
from forecourt.streaming import boards, loading, matching
from forecourt.streaming.sinks import read_result
from forecourt.streaming.sources import archive_stream, feed_stream


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archives into a snapshot and summarise its rows and prices per period and product."""
    path = scratch_path(spark, "snapshot")
    archives = archive_stream(spark, table_path(data_dir, "price_archives"))
    loading.ingest_archives(archives, path).awaitTermination()
    return (
        read_snapshot(spark, path)
        .groupBy(*PERIOD_COLUMNS, "produto")
        .agg(
            count("*").alias("n_rows"),
            count("valor_de_venda").alias("n_prices"),
            F.sum("valor_de_venda").alias("price_sum"),
        )
    )


def stream_clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's clean lines in the serving schema, each loaded exactly once."""
    return _run_feed_job(spark, data_dir, loading.load_lines)


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's deduplicated observations."""
    return _run_feed_job(spark, data_dir, loading.drop_resent_lines)


def stream_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly price statistics per state and product, including late lines."""
    return _run_feed_job(spark, data_dir, boards.weekly_prices)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per station and product."""
    return _run_feed_job(spark, data_dir, boards.latest_prices)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, error and delay metrics for the feed."""
    return _run_feed_job(spark, data_dir, boards.feed_health)


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose price differs by more than 10% from the station's previous price."""
    return _run_feed_job(spark, data_dir, matching.price_jumps)


def stream_parity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ethanol-gasoline line pairs from the same station visit, with their price ratio."""
    return _run_feed_job(spark, data_dir, matching.parity_pairs)


def _run_feed_job(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], StreamingQuery]
) -> DataFrame:
    path = scratch_path(spark, "stream")
    job(feed_stream(spark, table_path(data_dir, "price_feed")), path).awaitTermination()
    return read_result(spark, path)
