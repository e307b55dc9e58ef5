"""Queries that round-trip a data directory's tables through the snapshot and relational table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.observations import clean_feed_lines
from forecourt.operators.serving_form import to_serving_rows
from forecourt.sources.tables import read_table, table_path
from forecourt.storage import snapshot
from forecourt.storage.scratch import materialize, scratch_path


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot."""
    return snapshot.read_snapshot(spark, table_path(data_dir, "raw_prices"))


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw snapshot to a scratch path, partitioned by period, and read it back."""
    path = scratch_path(spark, "snapshot")
    snapshot.write_snapshot(read_snapshot(spark, data_dir), path)
    return snapshot.read_snapshot(spark, path)


def _loadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_serving_rows(clean_feed_lines(read_table(spark, data_dir, "price_feed")))
