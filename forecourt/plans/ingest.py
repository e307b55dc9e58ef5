"""Jobs that ingest published archives into the raw snapshot."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.functions.dates import period_number
from forecourt.operators.cleaning import union_periods
from forecourt.schema import FIRST_YEAR, LAST_YEAR
from forecourt.sources.archives import (
    validate_archives,
    is_loaded,
    issue_sort_key,
    get_latest_issues,
    scan_strict,
    scan_tolerant,
    scan_zipped_csv,
)
from forecourt.sources.manifest import archive_size, as_reissues, filter_by_years
from forecourt.storage.plain import Publication, publish_parquet
from forecourt.storage.snapshot import Snapshot, read_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Ingest results. ``archives`` has the row count or failure reason per attempted archive."""

    n_loaded: int
    n_failed: int
    n_rows: int
    archives: DataFrame

    def summary(self) -> str:
        return f"{self.n_loaded} archives ({self.n_failed} more failed) with {self.n_rows} rows"


@dataclass(frozen=True)
class SnapshotReport(IngestReport):
    """An ``IngestReport`` for a full snapshot build, including its first five records."""

    n_columns: int
    sample: DataFrame


def ingest(
    archives_df: DataFrame,
    snapshot_path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    strict: bool = False,
) -> SnapshotReport:
    """Overwrite the snapshot with the archives for a range of years.

    A failed archive is skipped entirely and reported. With ``strict``, a failed archive or a
    half-year without an archive aborts the job. A malformed price always aborts it. An aborted job
    raises ``JobAbortedError`` and leaves the existing snapshot unchanged.
    """
    spark = archives_df.sparkSession
    scan = (scan_strict if strict else scan_tolerant)(
        archives_df, first_year, last_year
    )
    snapshot = Snapshot.at(spark, snapshot_path)
    n_rows = snapshot.replace(scan)
    report = SnapshotReport(
        n_loaded=scan.n_loaded,
        n_failed=scan.n_failed,
        n_rows=n_rows,
        archives=_sort_failures_first(scan.status),
        n_columns=snapshot.n_columns,
        sample=snapshot.first_records(scan),
    )
    log.info("Ingested %s in %d columns", report.summary(), report.n_columns)
    return report


def publish_snapshot(
    spark: SparkSession, snapshot_path: str, output_path: str
) -> Publication:
    """Publish the current snapshot to ``output_path`` as plain Parquet that any reader can open."""
    publication = publish_parquet(read_snapshot(spark, snapshot_path), output_path)
    log.info("Published %d rows at %s", publication.n_rows, output_path)
    return publication


def resume_ingest(
    archives_df: DataFrame,
    snapshot_path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    bytes_per_core: int = 16 << 20,
    run_no: int | None = None,
) -> IngestReport:
    """Incrementally ingest new and previously failed archives into the snapshot.

    Periods are committed in chronological batches, as soon as their archives total
    ``bytes_per_core`` for each core, so an interrupted run loses only its current batch. A run with
    nothing to load is a no-op, so callers that also count such runs must pass ``run_no``.
    """
    snapshot = Snapshot.at(archives_df.sparkSession, snapshot_path)
    run_no = run_no or snapshot.next_run()
    pending_df = snapshot.not_loaded(
        filter_by_years(archives_df, first_year, last_year)
    )
    scans, n_rows = [], 0
    for batch_filter in _period_batch_filters(
        pending_df, archive_size(archives_df), bytes_per_core
    ):
        scan = scan_zipped_csv(pending_df.filter(batch_filter))
        if scan.n_loaded:
            n_rows += snapshot.add(scan, run_no)
        scans.append(scan)
    status_dfs = [scan.status for scan in scans] or [
        validate_archives(pending_df.limit(0))
    ]
    report = IngestReport(
        n_loaded=sum(scan.n_loaded for scan in scans),
        n_failed=sum(scan.n_failed for scan in scans),
        n_rows=n_rows,
        archives=_sort_failures_first(union_periods(status_dfs)),
    )
    log.info("Added %s", report.summary())
    return report


def _period_batch_filters(
    pending_df: DataFrame, size_col: Column, bytes_per_core: int
) -> Iterator[Column]:
    """Yield a filter per commit batch of periods. A period of unknown size ends its batch."""
    target_bytes = (
        bytes_per_core * pending_df.sparkSession.sparkContext.defaultParallelism
    )
    period = period_number(col("ano_ref"), col("semestre_ref"))
    period_sizes = sorted(pending_df.groupBy(period).agg(F.sum(size_col)).collect())
    batch, n_bytes = [], 0
    for period_no, size in period_sizes:
        batch.append(period_no)
        n_bytes += target_bytes if size is None else size
        if n_bytes >= target_bytes or period_no == period_sizes[-1][0]:
            # The year filter is redundant, but simple enough for predicate pushdown.
            year_filter = col("ano_ref").between(batch[0] // 2, period_no // 2)
            yield year_filter & period.between(batch[0], period_no)
            batch, n_bytes = [], 0


def apply_reissues(
    reissues_df: DataFrame,
    snapshot_path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> IngestReport:
    """Replace each archive's stored version with its latest valid reissue.

    Reissues are ranked by latest ``published_at``, then highest ``reissue_id``. Any valid reissue
    supersedes an original; a corrupt one replaces nothing. Only the reissued rows are written, and
    applying the same reissues is idempotent. If the manifest has no ``published_at``, it defaults
    to the current time.
    """
    snapshot = Snapshot.at(reissues_df.sparkSession, snapshot_path)
    scan = scan_zipped_csv(
        filter_by_years(as_reissues(reissues_df), first_year, last_year)
    )

    existing_df = snapshot.ledger().filter(col("reissue_id").isNotNull())
    newer_issues = scan.only(
        get_latest_issues(scan.status)
        .join(
            existing_df.select("archive_id", issue_sort_key().alias("stored_age")),
            "archive_id",
            "left",
        )
        .filter(col("stored_age").isNull() | (issue_sort_key() > col("stored_age")))
        .drop("stored_age")
    )
    n_rows = snapshot.supersede(newer_issues) if newer_issues.n_loaded else 0
    report = IngestReport(
        newer_issues.n_loaded, scan.n_failed, n_rows, _sort_failures_first(scan.status)
    )
    log.info("Refreshed %s", report.summary())
    return report


def _sort_failures_first(status_df: DataFrame) -> DataFrame:
    return status_df.drop("header").orderBy(
        is_loaded(), "ano_ref", "semestre_ref", "file_name"
    )
