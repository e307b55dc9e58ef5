"""Exactly-once streaming sinks backed by a ``TableStore``.

Spark replays a micro-batch if the query stopped before checkpointing it. The batch ID is committed
atomically with its rows, so replays can be detected. The checkpoint is kept inside the store's
folder so that the two cannot get out of sync.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.session import overriding
from forecourt.storage.scratch import scratch_scope
from forecourt.storage.store import ROWS_TABLE, Changes, TableStore

# Marks a revision that deletes its key from the table.
TOMBSTONE_COLUMN = "withdrawn"

_REVISION_COLUMN = "revised_in"

_BATCH_ID = "batch_id"

_SMALL_STATE_PARTITIONS = 8

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, TableStore, Changes], object]


def commit_batches(
    stream_df: DataFrame,
    path: str,
    write_batch: BatchWriter,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that runs ``write_batch`` in one commit per batch to the store at ``path``.

    Streaming aggregations emit only the groups the batch updated. The query polls for input every
    ``trigger_interval``; if that is unset, it processes all available data and stops.
    """
    spark = stream_df.sparkSession
    store = TableStore(spark, path)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(_BATCH_ID, -1):
            # This batch is already committed, but must be evaluated for the state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark), store.commit(**{_BATCH_ID: batch_id}) as changes:
            write_batch(batch_df, store, changes)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.folder.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregate_df: DataFrame,
    path: str,
    keys: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Each batch writes only its updated groups."""

    def upsert_batch(batch_df: DataFrame, store: TableStore, changes: Changes) -> None:
        upsert_rows(changes, batch_df, keys)

    return commit_batches(aggregate_df, path, upsert_batch, trigger_interval)


def upsert_rows(changes: Changes, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``df`` by ``keys`` using merge-on-read.

    Rows are appended, and readers take the latest revision per key. The table is compacted once
    revisions outnumber the base rows, so the amortised cost per revision is constant.
    """
    metadata = changes.notes
    if TOMBSTONE_COLUMN not in df.columns:
        df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
    n_rows = changes.append(
        ROWS_TABLE, df.withColumn(_REVISION_COLUMN, lit(metadata[_BATCH_ID]))
    )
    n_base_rows = metadata.get("n_settled", 0)
    n_revisions = metadata.get("n_revisions", 0) + n_rows
    if not n_base_rows:
        n_base_rows, n_revisions = n_rows, 0
    elif n_revisions > n_base_rows:
        n_base_rows = changes.replace(
            ROWS_TABLE, _resolve_revisions(changes.read(ROWS_TABLE), keys)
        )
        n_revisions = 0
    metadata.update(keys=list(keys), n_settled=n_base_rows, n_revisions=n_revisions)


def read_result(spark: SparkSession, path: str, table: str = ROWS_TABLE) -> DataFrame:
    """Read the output a streaming job has committed so far."""
    store = TableStore(spark, path)
    df = store.read(table)
    if table == ROWS_TABLE and "keys" in store.notes:
        df = (
            _resolve_revisions(df, store.notes["keys"])
            if store.notes["n_revisions"]
            else df
        )
        return df.filter(~col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, _REVISION_COLUMN
        )
    return df


def _resolve_revisions(revisions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = max_by(struct(*revisions_df.columns), _REVISION_COLUMN).alias("last")
    return (
        revisions_df.groupBy(*keys)
        .agg(latest)
        .select("last.*")
        .filter(~col(TOMBSTONE_COLUMN))
    )


def use_rocksdb_state(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for queries started in the block, unless configured otherwise."""
    return overriding(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        },
    )


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Limit state partitions for queries started in the block, as each costs a write per batch."""
    return overriding(
        spark, {"spark.sql.shuffle.partitions": str(_SMALL_STATE_PARTITIONS)}
    )
