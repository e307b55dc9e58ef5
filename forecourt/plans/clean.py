"""Jobs that transform raw rows into the clean table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from forecourt.functions.dates import day_first_date
from forecourt.operators.cleaning import (
    is_incomplete,
    sample_malformed_value,
    rename_columns,
    select_columns,
    raise_if_malformed,
)
from forecourt.operators.observations import (
    BAD_DATE,
    BAD_PRICE,
    CLEAN,
    INCOMPLETE,
    clean_snapshot_rows,
    parse_feed_lines,
)
from forecourt.schema import CLEAN_COLUMNS, PERIOD_COLUMNS
from forecourt.storage.snapshot import read_snapshot
from forecourt.storage.store import TableStore, repartition_for_write

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True)
class CleanReport:
    """The lazily evaluated clean table, with its shape and the number of rows removed."""

    n_removed: int
    n_rows: int
    n_columns: int
    rows: DataFrame


@dataclass(frozen=True)
class QuarantineReport:
    """Line counts per outcome, and the stored clean and quarantine tables."""

    n_lines: dict[str, int]
    clean: DataFrame
    quarantine: DataFrame


def clean(spark: SparkSession, snapshot_path: str) -> CleanReport:
    """Select and rename the snapshot's columns, normalise ids and dates, drop incomplete rows.

    The job aborts on a missing column or a malformed date, even in a row that would be dropped.
    Validation and counting share one scan of five columns and shuffle only partial aggregates.
    """
    raw_df = select_columns(read_snapshot(spark, snapshot_path))
    renamed_df = rename_columns(raw_df)
    # Group by the date string so that each of the few distinct dates is parsed only once.
    date_counts_df = renamed_df.groupBy("data_coleta").agg(
        count("*").alias("n_raw"),
        count_if(is_incomplete(renamed_df)).alias("n_removed"),
    )
    bad_date, n_raw, n_removed = date_counts_df.agg(
        sample_malformed_value(col("data_coleta"), day_first_date),
        zeroifnull(F.sum("n_raw")),
        zeroifnull(F.sum("n_removed")),
    ).first()
    raise_if_malformed("data_da_coleta", bad_date)
    clean_df = clean_snapshot_rows(raw_df)
    log.info("Cleaning removes %d of %d rows", n_removed, n_raw)
    return CleanReport(n_removed, n_raw - n_removed, len(clean_df.columns), clean_df)


def clean_with_quarantine(feed_df: DataFrame, path: str) -> QuarantineReport:
    """Parse feed lines, quarantining invalid ones instead of failing.

    Overwrites two tables at ``path`` in one commit: 'clean' holds the valid parsed lines, and
    'quarantine' holds the raw text of all other lines, with the rejection ``reason``.
    """
    parsed_df = parse_feed_lines(feed_df)
    is_clean = col("outcome") == CLEAN
    rejection_metrics = Observation()
    rejected_df = to_quarantine_rows(parsed_df.filter(~is_clean)).observe(
        rejection_metrics,
        *(
            count_if(col("reason") == r).alias(r)
            for r in (INCOMPLETE, BAD_DATE, BAD_PRICE)
        ),
    )
    store = TableStore(feed_df.sparkSession, path)
    with store.commit() as changes:
        clean_df = parsed_df.filter(is_clean).select(
            "line_id", "received_at", *CLEAN_COLUMNS
        )
        n_clean = changes.replace(
            CLEAN, repartition_for_write(clean_df, PERIOD_COLUMNS), PERIOD_COLUMNS
        )
        changes.replace(QUARANTINE_TABLE, rejected_df)
    n_lines = {CLEAN: n_clean, **rejection_metrics.get}
    log.info("Lines per outcome: %s", n_lines)
    return QuarantineReport(n_lines, store.read(CLEAN), store.read(QUARANTINE_TABLE))


def to_quarantine_rows(parsed_df: DataFrame) -> DataFrame:
    """Restore parsed lines to the feed schema, plus ``reason``, so they can be fixed and replayed."""
    return parsed_df.select(
        "line_id",
        "received_at",
        "original.*",
        *PERIOD_COLUMNS,
        col("outcome").alias("reason"),
    )
