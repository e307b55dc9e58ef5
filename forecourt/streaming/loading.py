"""Streaming ingestion of archives into the snapshot, and of feed lines into the serving schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.observations import (
    CLEAN,
    get_valid_price_lines,
    parse_feed_lines,
    with_station,
)
from forecourt.operators.serving_form import to_serving_rows, within_limits
from forecourt.plans.clean import QUARANTINE_TABLE, to_quarantine_rows
from forecourt.schema import OBSERVATION_KEY
from forecourt.sources.archives import scan_zipped_csv
from forecourt.storage.snapshot import Snapshot
from forecourt.storage.store import ROWS_TABLE, Changes, TableStore
from forecourt.streaming.sinks import commit_batches, use_rocksdb_state

BEYOND_LIMITS = "beyond_limits"


def ingest_archives(
    archives: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Ingest incoming archives into the snapshot at ``path``, skipping those already loaded.

    Bad input does not fail the stream: a malformed archive is recorded in the snapshot's failures,
    and a malformed price becomes null.
    """

    def ingest_batch(batch_df: DataFrame, store: TableStore, changes: Changes) -> None:
        snapshot = Snapshot(store)
        scan = scan_zipped_csv(snapshot.not_loaded(batch_df))
        snapshot.stage(changes, scan, snapshot.next_run(), strict_prices=False)

    return commit_batches(archives, path, ingest_batch, every)


def load_lines(feed: DataFrame, path: str, every: str | None = None) -> StreamingQuery:
    """Append clean lines in the serving schema, and quarantine the rest with a ``reason``."""

    def load_batch(batch_df: DataFrame, store: TableStore, changes: Changes) -> None:
        is_clean = col("outcome") == CLEAN
        outcome = when(is_clean & ~within_limits(), BEYOND_LIMITS).otherwise(
            col("outcome")
        )
        parsed_df = parse_feed_lines(batch_df).withColumn("outcome", outcome)
        changes.append(
            ROWS_TABLE, to_serving_rows(parsed_df.filter(is_clean), "line_id")
        )
        changes.append(
            QUARANTINE_TABLE, to_quarantine_rows(parsed_df.filter(~is_clean))
        )

    return commit_batches(feed, path, load_batch, every)


def drop_resent_lines(
    feed: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed by station, product, day and price, however late duplicates arrive.

    This keeps one small state entry per observation on disk. Unlike ``dropDuplicates``, an
    aggregation collapses large numbers of duplicates map-side, before the shuffle.
    """
    dedup_keys = [*OBSERVATION_KEY, "valor_venda"]
    observations_df = (
        with_station(get_valid_price_lines(feed))
        .withColumn("batch_time", current_timestamp())
        .groupBy(dedup_keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def append_new_rows(
        batch_df: DataFrame, store: TableStore, changes: Changes
    ) -> None:
        changes.append(ROWS_TABLE, batch_df.filter("is_new").select(dedup_keys))

    with use_rocksdb_state(feed.sparkSession):
        return commit_batches(observations_df, path, append_new_rows, every)
