"""Jobs that load and maintain the serving table. Each applies its changes in one atomic commit."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    struct,
    year,
)

from forecourt.operators.cleaning import rename_columns
from forecourt.operators.joins import adaptive_join, repeat_rows
from forecourt.operators.observations import (
    clean_feed_lines,
    clean_snapshot_rows,
    with_station,
)
from forecourt.operators.serving_form import conform_for_load, to_serving_rows
from forecourt.operators.totals import plan_block_shuffle
from forecourt.plans.clean import clean
from forecourt.plans.ingest import SnapshotReport, ingest
from forecourt.schema import FIRST_YEAR, LAST_YEAR, OBSERVATION_KEY, SERVING_COLUMNS
from forecourt.session import small_tasks, sorting_tasks
from forecourt.storage.scratch import materialize
from forecourt.storage.serving import ServingTable

log = logging.getLogger(__name__)

# Cleaning does not modify these columns, so rows per key can be counted on the raw data.
_STATION_NAME_KEY = ("uf", "cidade", "revenda")


@dataclass(frozen=True)
class LoadReport:
    n_removed: int
    n_inserted: int


@dataclass(frozen=True)
class ChainReport:
    ingest: SnapshotReport
    load: LoadReport


@dataclass(frozen=True)
class MergeReport:
    """Merge results. ``corrections`` has the ``id``, ``old_price`` and new price per updated row."""

    n_inserted: int
    n_updated: int = 0
    corrections: DataFrame | None = field(default=None, compare=False)


@dataclass(frozen=True)
class DeduplicationReport:
    """Deduplication results. ``kept`` has each retained row and its original count, ``n_copies``."""

    n_removed: int
    kept: DataFrame


def load(clean_df: DataFrame, target: ServingTable) -> int:
    """Append cleaned rows to the target, creating it if needed, and return the number inserted.

    A row that exceeds the serving limits aborts the job before the target is modified. Rows already
    in the target are appended again; use ``load_missing`` for an idempotent load.
    """
    conformed_df = conform_for_load(clean_df)
    target.ensure()
    n_inserted = target.append(conformed_df)
    log.info("Inserted %d rows", n_inserted)
    return n_inserted


def clean_and_load(
    spark: SparkSession, snapshot_path: str, target: ServingTable
) -> LoadReport:
    """Clean the snapshot and ``load`` it."""
    clean_report = clean(spark, snapshot_path)
    return LoadReport(clean_report.n_removed, load(clean_report.rows, target))


def ingest_and_load(
    archives_df: DataFrame,
    snapshot_path: str,
    target: ServingTable,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> ChainReport:
    """Run the full pipeline: ingest archives into the snapshot, clean it and load the target."""
    ingest_report = ingest(archives_df, snapshot_path, first_year, last_year)
    return ChainReport(
        ingest_report, clean_and_load(archives_df.sparkSession, snapshot_path, target)
    )


def compare_row_counts(raw_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Count each distinct serving-schema row in both tables, as ``n_snapshot`` and ``n_served``.

    Aggregating a union instead of joining makes the comparison null-safe. Each station's rows are
    co-located in the shuffle, so their repeated strings compress well. Only station names with too
    many rows for one task are partitioned by all columns, with duplicates combined map-side. Both
    tables are read more than once.
    """
    source_df = to_serving_rows(clean_snapshot_rows(raw_df)).withColumn(
        "in_snapshot", lit(True)
    )
    existing_df = serving_df.select(*SERVING_COLUMNS).withColumn(
        "in_snapshot", lit(False)
    )
    station_keys_df = (
        rename_columns(raw_df)
        .select(*_STATION_NAME_KEY)
        .union(serving_df.select(*_STATION_NAME_KEY))
    )
    is_skewed, n_partitions = plan_block_shuffle(station_keys_df, _STATION_NAME_KEY)

    def sort_non_skewed_rows(df: DataFrame) -> DataFrame:
        return df.filter(~is_skewed).sortWithinPartitions("cnpj")

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERVING_COLUMNS).agg(
            count_if("in_snapshot").alias("n_snapshot"),
            count_if(~col("in_snapshot")).alias("n_served"),
        )

    non_skewed_df = sort_non_skewed_rows(source_df).unionByName(
        sort_non_skewed_rows(existing_df)
    )
    skewed_df = source_df.unionByName(existing_df).filter(is_skewed)
    return count_occurrences(
        non_skewed_df.repartition(n_partitions, *_STATION_NAME_KEY)
    ).unionByName(count_occurrences(skewed_df))


def load_missing(raw_df: DataFrame, target: ServingTable) -> MergeReport:
    """Idempotently insert cleaned rows missing from the target, preserving duplicate counts.

    Rows that have a malformed date or exceed the serving limits are skipped.
    """
    target.ensure()
    n_missing = (col("n_snapshot") - col("n_served")).alias("shortfall")
    serving_df = target.read()
    if not serving_df.inputFiles():
        # The comparison takes several passes, so materialize to read a database target only once.
        serving_df = materialize(serving_df.select(*SERVING_COLUMNS), "served").frame
    missing_df = compare_row_counts(raw_df, serving_df).select(
        *SERVING_COLUMNS, n_missing
    )
    with sorting_tasks(raw_df.sparkSession, raw_df, serving_df):
        # The append may read its input twice, so materialize to run the comparison only once.
        missing_df = materialize(
            missing_df.filter(col("shortfall") > 0), "lacking"
        ).frame
    with small_tasks(raw_df.sparkSession, raw_df, serving_df):
        n_inserted = target.append(repeat_rows(missing_df, "shortfall"))
    log.info("Inserted %d missing rows", n_inserted)
    return MergeReport(n_inserted)


def merge_feed(feed_df: DataFrame, target: ServingTable) -> MergeReport:
    """Upsert the feed: update the price of existing observations and insert new ones.

    Uses the most recently received line per station, product and day. The merge is idempotent.
    """
    target.ensure()
    lines_df = to_serving_rows(
        with_station(clean_feed_lines(feed_df)), "received_at", "line_id"
    )
    non_key_cols = [name for name in SERVING_COLUMNS if name not in OBSERVATION_KEY]
    latest_lines = materialize(
        lines_df.groupBy(*OBSERVATION_KEY)
        .agg(
            max_by(struct(*non_key_cols), struct("received_at", "line_id")).alias(
                "line"
            )
        )
        .select(*OBSERVATION_KEY, "line.*"),
        "winners",
        years=collect_set(year("data_coleta")),
    )
    existing_df = target.read(latest_lines.figures["years"]).select(
        "id", *OBSERVATION_KEY, col("valor_venda").alias("old_price")
    )
    matched_df = materialize(
        adaptive_join(existing_df, latest_lines, OBSERVATION_KEY).select(
            *existing_df.columns, "valor_venda"
        ),
        "matched",
    ).frame
    matched_keys_df = matched_df.select(*OBSERVATION_KEY).distinct()
    corrections_df = matched_df.filter(col("valor_venda") != col("old_price"))
    n_inserted, n_updated = target.merge(
        new_rows=latest_lines.frame.join(
            matched_keys_df, list(OBSERVATION_KEY), "left_anti"
        ),
        corrected=corrections_df,
    )
    log.info("Inserted %d rows and updated %d", n_inserted, n_updated)
    return MergeReport(n_inserted, n_updated, corrections_df)


def deduplicate(target: ServingTable) -> DeduplicationReport:
    """Deduplicate rows that differ only by id, keeping the earliest loaded row."""
    serving_df = target.read()
    deduplicated_df = (
        serving_df.groupBy(*SERVING_COLUMNS)
        .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
        .select("id", *SERVING_COLUMNS, "n_copies")
    )
    with small_tasks(serving_df.sparkSession, serving_df):
        retained_df = materialize(deduplicated_df, "kept").frame
    n_removed = target.retain(retained_df)
    log.info("Removed %d copies", n_removed)
    return DeduplicationReport(n_removed, retained_df)
