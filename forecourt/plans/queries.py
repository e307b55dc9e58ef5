"""Query wrappers for the batch jobs: each runs a job in scratch storage and returns its output.

If a job aborts, the error is logged and the query returns what a reader would see: an empty result
or the unchanged table. Call the job directly to have the error raised.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from forecourt.errors import logging_stops
from forecourt.operators.observations import CLEAN, parse_feed_lines
from forecourt.plans import clean, ingest, load, mart, sync
from forecourt.schema import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    FIRST_YEAR,
    LAST_YEAR,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
)
from forecourt.session import empty_frame
from forecourt.sources.tables import read_table, table_path
from forecourt.storage.scratch import materialize, scratch_path
from forecourt.storage.serving import ParquetServingTable, LineageServingTable
from forecourt.storage.snapshot import Snapshot, read_snapshot

# The last year completed by the interrupted run in ``ingest_resume``.
_INTERRUPTED_AFTER = 2022

# Start date of the second load in ``build_price_mart``.
_SECOND_LOAD_FROM = date(2025, 1, 1)


def ingest_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest 2020 to 2025, skipping failed archives, and return the known columns."""
    return _run_ingest(spark, data_dir, FIRST_YEAR, strict=False).select(*RAW_COLUMNS)


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest 2025 and return the known columns, or no rows if any archive fails to load."""
    return _run_ingest(spark, data_dir, LAST_YEAR, strict=True).select(*RAW_COLUMNS)


def ingest_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest 2020 to 2025 and return every source column with its inferred type."""
    return _run_ingest(spark, data_dir, FIRST_YEAR, strict=False)


def _run_ingest(
    spark: SparkSession, data_dir: str, first_year: int, strict: bool
) -> DataFrame:
    archives = read_table(spark, data_dir, "price_archives")
    path = scratch_path(spark, "snapshot")
    with logging_stops():
        ingest.ingest(archives, path, first_year, LAST_YEAR, strict)
        return read_snapshot(spark, path)
    return empty_frame(spark, RAW_SCHEMA)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored archives after a run up to 2022, a resumed run and a no-op rerun."""
    archives = read_table(spark, data_dir, "price_archives")
    path = scratch_path(spark, "snapshot")
    empty_df = empty_frame(
        spark,
        "archive_id bigint, ano_ref int, semestre_ref int, loaded_in_run int, "
        "n_rows bigint, price_sum double",
    )
    with logging_stops():
        for run_no, last_year in enumerate(
            (_INTERRUPTED_AFTER, LAST_YEAR, LAST_YEAR), 1
        ):
            ingest.resume_ingest(archives, path, FIRST_YEAR, last_year, run_no=run_no)
        if (snapshot := Snapshot.at(spark, path)).exists():
            return _summarise_stored_archives(snapshot).select(empty_df.columns)
    return empty_df


def refresh_reissued_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the originals, apply their reissues and summarise the stored archives."""
    path = scratch_path(spark, "snapshot")
    empty_df = empty_frame(
        spark,
        "archive_id bigint, reissue_id bigint, ano_ref int, semestre_ref int, "
        "n_rows bigint, price_sum double",
    )
    with logging_stops():
        ingest.resume_ingest(read_table(spark, data_dir, "price_archives"), path)
        ingest.apply_reissues(read_table(spark, data_dir, "archive_reissues"), path)
        if (snapshot := Snapshot.at(spark, path)).exists():
            return _summarise_stored_archives(snapshot).select(empty_df.columns)
    return empty_df


def publish_plain_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish after both the ingest and the reissues, then read the output as plain Parquet."""
    snapshot_path = scratch_path(spark, "snapshot")
    output_path = scratch_path(spark, "publication")
    with logging_stops():
        ingest.ingest(read_table(spark, data_dir, "price_archives"), snapshot_path)
        ingest.publish_snapshot(spark, snapshot_path, output_path)
        ingest.apply_reissues(
            read_table(spark, data_dir, "archive_reissues"), snapshot_path
        )
        ingest.publish_snapshot(spark, snapshot_path, output_path)
        return spark.read.parquet(output_path).select(*RAW_COLUMNS)
    return empty_frame(spark, RAW_SCHEMA)


def _summarise_stored_archives(snapshot: Snapshot) -> DataFrame:
    """Return the ledger with ``n_rows`` and ``price_sum`` computed from the stored records."""
    totals = (
        snapshot.records()
        .groupBy("archive_id")
        .agg(count("*").alias("n_rows"), F.sum("valor_de_venda").alias("price_sum"))
    )
    return (
        snapshot.ledger()
        .drop("n_rows")
        .join(totals, "archive_id", "left")
        .fillna({"n_rows": 0})
    )


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows of the raw snapshot, renamed and normalised."""
    with logging_stops():
        return clean.clean(spark, table_path(data_dir, "raw_prices")).rows
    return empty_frame(spark, CLEAN_SCHEMA)


def clean_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2020 to 2025 archives and return the cleaned snapshot."""
    path = scratch_path(spark, "snapshot")
    with logging_stops():
        ingest.ingest(read_table(spark, data_dir, "price_archives"), path)
        return clean.clean(spark, path).rows
    return empty_frame(spark, CLEAN_SCHEMA)


def clean_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsed feed line and its outcome, read from the clean and quarantine tables."""
    feed = read_table(spark, data_dir, "price_feed")
    tables = clean.clean_with_quarantine(feed, scratch_path(spark, "lines"))
    columns = ["line_id", *CLEAN_COLUMNS, "outcome"]
    accepted = tables.clean.withColumn("outcome", lit(CLEAN))
    rejected = parse_feed_lines(tables.quarantine).withColumn("outcome", col("reason"))
    return accepted.select(columns).unionByName(rejected.select(columns))


def load_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the load and return the rows it inserts into the serving table."""
    target = _copy_serving_table(spark, data_dir)
    previous_max_id = target.highest_id
    load.load_missing(read_table(spark, data_dir, "raw_prices"), target)
    return target.read().filter(col("id") > previous_max_id).drop("id")


def upsert_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the serving table and return every row with its merge outcome."""
    target = _copy_serving_table(spark, data_dir)
    is_new = col("id") > target.highest_id
    report = load.merge_feed(read_table(spark, data_dir, "price_feed"), target)
    is_updated = col("old_price").isNotNull()
    outcome = when(is_new, "inserted").when(is_updated, "updated").otherwise("kept")
    merged = target.read().join(
        report.corrections.select("id", "old_price"), "id", "left"
    )
    return merged.select(
        when(~is_new, col("id")).alias("old_id"),
        *SERVING_COLUMNS,
        outcome.alias("outcome"),
    )


def deduplicate_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the serving table and return the retained rows with their duplicate counts."""
    return load.deduplicate(_copy_serving_table(spark, data_dir)).kept


def apply_reissues_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the originals, apply the reissues and return the kept, deleted and inserted rows."""
    target = LineageServingTable(spark, scratch_path(spark, "serving"))
    sync.sync_archives(read_table(spark, data_dir, "price_archives"), target)
    outcome = when(col("id") > target.highest_id, "inserted").otherwise("kept")
    report = sync.sync_archives(read_table(spark, data_dir, "archive_reissues"), target)
    deleted = report.deleted.withColumn("outcome", lit("deleted"))
    return target.traced().withColumn("outcome", outcome).unionByName(deleted)


def build_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema through 2024, then load the rest, and return facts with dimensions."""
    served = read_table(spark, data_dir, "served_prices")
    path = scratch_path(spark, "mart")
    in_first_load = col("data_coleta") < _SECOND_LOAD_FROM
    for load_no, load_filter in enumerate((in_first_load, ~in_first_load), 1):
        mart.load_mart(served.filter(load_filter), path, load_no)
    key_columns, load_columns = (
        [f"{name}_{suffix}" for name in mart.DIMENSIONS] for suffix in ("key", "load")
    )
    return mart.read_mart(spark, path).select(
        "id", *key_columns, *SERVING_COLUMNS, *load_columns
    )


def _copy_serving_table(spark: SparkSession, data_dir: str) -> ParquetServingTable:
    target = ParquetServingTable(spark, scratch_path(spark, "serving"))
    target.ensure(read_table(spark, data_dir, "served_prices"))
    return target
