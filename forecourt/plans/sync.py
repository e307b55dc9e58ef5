"""Sync a serving table with the latest archive versions, changing as few rows as possible."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from forecourt.operators.joins import adaptive_join, repeat_rows
from forecourt.operators.observations import clean_feed_lines
from forecourt.operators.ordering import running_count
from forecourt.operators.serving_form import to_serving_rows
from forecourt.schema import FIRST_YEAR, LAST_YEAR, HEADER_TO_RAW_NAME, SERVING_COLUMNS
from forecourt.sources.archives import (
    is_loaded,
    issue_sort_key,
    get_latest_issues,
    scan_zipped_csv,
)
from forecourt.sources.manifest import filter_by_years
from forecourt.storage.scratch import MaterializedFrame, materialize
from forecourt.storage.serving import LineageServingTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Sync results for the archives that changed.

    ``n_left_out`` counts their records that are incomplete, malformed or exceed the serving limits.
    ``deleted`` holds the deleted rows, and ``damaged`` lists the malformed files.
    """

    n_archives: int
    n_left_out: int
    n_kept: int
    n_inserted: int
    n_deleted: int
    deleted: DataFrame
    damaged: DataFrame


def sync_archives(
    archives: DataFrame,
    target: LineageServingTable,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> SyncReport:
    """Replace each archive's rows with its latest well-formed version, in a single commit.

    The manifest may list originals or reissues; any reissue supersedes an original. Rows present in
    both versions keep their ids; if some duplicates are removed, the lowest ids are retained.
    Syncing a version that is already stored is a no-op.
    """
    target.ensure()
    scan = scan_zipped_csv(filter_by_years(archives, first_year, last_year))
    version_key = struct(col("reissue_id").isNotNull(), issue_sort_key())
    updates = scan.only(
        get_latest_issues(scan.status)
        .join(
            target.issues().select("archive_id", version_key.alias("stored_age")),
            "archive_id",
            "left",
        )
        .filter(col("stored_age").isNull() | (version_key > col("stored_age")))
        .drop("stored_age")
    )
    incoming = to_serving_rows(
        clean_feed_lines(updates.records(HEADER_TO_RAW_NAME)), "archive_id"
    )
    stored = materialize(target.traced(updates.status.select("archive_id")), "stored")
    inserted, deleted = (
        _diff_rows(incoming, stored) if stored.n_rows else (incoming, stored)
    )
    n_inserted = (
        target.exchange(inserted, deleted.frame, updates.status)
        if updates.n_loaded
        else 0
    )

    n_records = updates.status.agg(F.sum("n_rows")).first()[0] or 0
    n_kept = stored.n_rows - deleted.n_rows
    log.info(
        "Kept %d rows, deleted %d and inserted %d; left out %d records and %d damaged files",
        *(
            n_kept,
            deleted.n_rows,
            n_inserted,
            n_records - n_kept - n_inserted,
            scan.n_failed,
        ),
    )
    return SyncReport(
        n_archives=updates.n_loaded,
        n_left_out=n_records - n_kept - n_inserted,
        n_kept=n_kept,
        n_inserted=n_inserted,
        n_deleted=deleted.n_rows,
        deleted=deleted.frame,
        damaged=scan.status.filter(~is_loaded()).drop("header", "n_rows"),
    )


def _diff_rows(
    incoming: DataFrame, stored: MaterializedFrame
) -> tuple[DataFrame, MaterializedFrame]:
    """Return the rows to insert and delete, comparing incoming and stored rows as multisets."""
    # Wrap the columns in a struct for null-safe equality.
    row = struct("archive_id", *SERVING_COLUMNS).alias("row")
    n_issued = col("n_issued")
    n_stored = col("n_stored")
    changed = materialize(
        incoming.select(row)
        .unionByName(stored.frame.select(row, "id"), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            count_if(col("id").isNull()).alias("n_issued"),
            count("id").alias("n_stored"),
        )
        .filter(n_issued != n_stored),
        "changed",
    ).frame
    inserted = repeat_rows(
        changed.select("row.*", (n_issued - n_stored).alias("n_new")), "n_new"
    )
    delete_candidates = adaptive_join(
        stored.frame.select(row, "id"), changed.filter(n_stored > n_issued), ["row"]
    )
    deleted = running_count(delete_candidates, ["row"], ["id"]).filter(
        col("n_through") > n_issued
    )
    return inserted, materialize(deleted.select("id", "row.*"), "deleted")
