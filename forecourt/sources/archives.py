"""Read zipped CSV archives. Each is parsed with its own header and loaded in full or rejected.

A single pass unzips and validates the archives in a manifest and stages their text in small blocks.
The staging table is splittable like any Parquet table, so parsing is distributed across the cluster
even if one archive holds most of the rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from forecourt.errors import JobAbortedError
from forecourt.operators.joins import adaptive_join
from forecourt.operators.profiling import preview
from forecourt.schema import MISSING_MARKERS, PERIOD_COLUMNS
from forecourt.session import limit_arrow_batch_size, task_count
from forecourt.sources.manifest import filter_by_years, periods
from forecourt.sources.tasks.parse import record_batches, value_count_batches
from forecourt.sources.tasks.unzip import LOADED, UNPACKED_SCHEMA, unpack_batches
from forecourt.storage.scratch import materialize

# Manifest columns carried through to describe each archive.
METADATA_COLUMNS = (
    "archive_id",
    "reissue_id",
    *PERIOD_COLUMNS,
    "file_name",
    "published_at",
)

LOAD_ORDER = (*PERIOD_COLUMNS, "archive_id", "record_no")

_OPTIONAL_COLUMNS = {
    "reissue_id": "bigint",
    "published_at": "timestamp",
    "zip_bytes": "binary",
    "location": "string",
}

# Small row groups with frequent size checks keep the text of a large archive splittable.
_STAGING_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary#text": "false",
    "parquet.column.statistics.enabled#text": "false",
}

# Below this many bytes of text per core, there are too few file splits to use every core.
_SMALL_TEXT_BYTES = 32 << 20


def is_loaded() -> Column:
    """Return a predicate matching the status rows of valid archives."""
    return col("status") == LOADED


def validate_archives(archives: DataFrame) -> DataFrame:
    """Validate every archive without retaining its records.

    Returns the ``METADATA_COLUMNS``, a ``status``, and either ``header`` and ``n_rows`` or the error
    ``detail``. The status is 'loaded' or the first applicable of 'missing', 'bad_zip',
    'member_count', 'bad_checksum', 'bad_encoding', 'no_header' and 'bad_record'.
    """
    return _status_rows(_unpack(archives, keep_text=False))


def count_loaded(status: DataFrame) -> DataFrame:
    """Return a single row with the total, loaded and failed archive counts."""
    return status.agg(
        count("*").alias("n_archives"),
        count_if(is_loaded()).alias("n_loaded"),
        count_if(~is_loaded()).alias("n_failed"),
    )


def rows_per_period(status: DataFrame) -> DataFrame:
    """Sum ``n_rows`` by period over loaded archives. Header-only periods have a count of 0."""
    return (
        status.where(is_loaded())
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def issue_sort_key() -> Column:
    """Return the sort key that orders an archive's versions from oldest to newest."""
    return struct("published_at", "reissue_id")


def get_latest_issues(status: DataFrame) -> DataFrame:
    """Return the status row for the latest valid version of each archive."""
    latest_issue = max_by(struct(*status.columns), issue_sort_key()).alias("issue")
    return (
        status.where(is_loaded())
        .groupBy("archive_id")
        .agg(latest_issue)
        .select("issue.*")
    )


@dataclass(frozen=True)
class ArchiveScan:
    """Status of every scanned archive (see ``validate_archives``) and text of the valid ones."""

    status: DataFrame
    blocks: DataFrame
    n_loaded: int
    n_failed: int

    @cached_property
    def header_names(self) -> dict[str, bool]:
        """Map each loaded header name to whether it has records, ordered by earliest position."""
        headers_df = (
            self.status.select("n_rows", posexplode("header").alias("place", "name"))
            .groupBy("name")
            .agg(
                F.min("place").alias("place"),
                F.max(col("n_rows") > 0).alias("has_records"),
            )
            .select("place", "name", "has_records")
        )
        return {
            name: has_records for _, name, has_records in sorted(headers_df.collect())
        }

    def records(self, names: Mapping[str, str]) -> DataFrame:
        """Parse records into string columns, with ``names`` mapping headers to column names.

        Missing fields and missing-value markers become null. ``archive_id``, ``record_no`` (1-based
        within each archive) and the period columns are appended.
        """
        fields_ddl = ", ".join(f"`{name}` string" for name in names.values())
        return self.blocks.drop("_version").mapInArrow(
            partial(record_batches, names=dict(names), markers=MISSING_MARKERS),
            f"{fields_ddl}, archive_id bigint, record_no bigint, ano_ref int, semestre_ref int",
        )

    def value_counts(self) -> DataFrame:
        """Return partial counts ``n`` by ``column_name`` and ``text``, using each block's header.

        The result is much smaller than ``records`` and is sufficient for profiling the columns.
        """
        return self.blocks.select("header", "text").mapInArrow(
            partial(value_count_batches, markers=MISSING_MARKERS),
            "column_name string, text string, n bigint",
        )

    def first_records(self, names: Mapping[str, str], n: int) -> DataFrame:
        """Return the first ``n`` records in ``LOAD_ORDER``.

        Blocks are never empty, so only the first ``n`` blocks need to be parsed.
        """
        first_blocks = preview(
            self.blocks,
            n,
            [*PERIOD_COLUMNS, "archive_id", "_version", "records_before"],
        )
        return preview(replace(self, blocks=first_blocks).records(names), n, LOAD_ORDER)

    def only(self, versions: DataFrame) -> "ArchiveScan":
        """Filter the scan to ``versions``, a subset of the loaded rows in ``status``."""
        selected = materialize(versions.withColumn("_version", _version()), "versions")
        return ArchiveScan(
            status=selected.frame.drop("_version"),
            blocks=adaptive_join(self.blocks, selected, ["_version"], "left_semi"),
            n_loaded=selected.n_rows,
            n_failed=0,
        )


def scan_zipped_csv(archives: DataFrame) -> ArchiveScan:
    """Unzip each archive in a manifest once and stage the result in scratch storage."""
    is_failed = ~is_loaded()
    is_partial_load = is_failed & (col("records_before") > 0)
    staged = materialize(
        _unpack(archives, keep_text=True).withColumn("_version", _version()),
        "unzipped",
        options=_STAGING_OPTIONS,
        n_loaded=count_if(is_loaded()),
        n_failed=count_if(is_failed),
        n_failed_late=count_if(is_partial_load),
    )
    blocks = staged.frame.select(
        "_version", "archive_id", *PERIOD_COLUMNS, "header", "records_before", "text"
    ).where(col("text").isNotNull())
    if staged.figures["n_failed_late"]:
        # Drop blocks that were emitted before their archive failed validation.
        failed_versions = staged.frame.where(is_partial_load).select("_version")
        blocks = adaptive_join(blocks, failed_versions, ["_version"], "left_anti")
    n_cores = archives.sparkSession.sparkContext.defaultParallelism
    if staged.n_bytes < n_cores * _SMALL_TEXT_BYTES:
        blocks = blocks.repartitionByRange(
            n_cores, *PERIOD_COLUMNS, "_version", "records_before"
        )
    return ArchiveScan(
        _status_rows(staged.frame),
        blocks,
        staged.figures["n_loaded"],
        staged.figures["n_failed"],
    )


def scan_tolerant(archives: DataFrame, first_year: int, last_year: int) -> ArchiveScan:
    """Scan a year range, skipping invalid archives. Abort only if none can be loaded."""
    scan = scan_zipped_csv(filter_by_years(archives, first_year, last_year))
    if not scan.n_loaded:
        failure = _find_earliest_failure(scan, first_year, last_year)
        raise JobAbortedError(
            f"No archive of {first_year} to {last_year} loaded. {_format_failure(failure)}"
        )
    return scan


def scan_strict(archives: DataFrame, first_year: int, last_year: int) -> ArchiveScan:
    """Scan a year range. Abort on any invalid or missing archive, reporting the earliest period."""
    scan = scan_zipped_csv(filter_by_years(archives, first_year, last_year))
    if failure := _find_earliest_failure(scan, first_year, last_year):
        raise JobAbortedError(_format_failure(failure))
    return scan


def _find_earliest_failure(
    scan: ArchiveScan, first_year: int, last_year: int
) -> Row | None:
    message = format_string("%s is %s: %s", "file_name", "status", "detail")
    scanned_df = scan.status.select(
        *PERIOD_COLUMNS, "archive_id", when(~is_loaded(), message).alias("cause")
    )
    expected_periods = periods(scanned_df.sparkSession, first_year, last_year)
    cause = when(count("archive_id") == 0, "it has no archive").otherwise(
        F.min("cause")
    )
    return (
        scanned_df.unionByName(expected_periods, allowMissingColumns=True)
        .groupBy(*PERIOD_COLUMNS)
        .agg(cause.alias("cause"))
        .where(col("cause").isNotNull())
        .orderBy(*PERIOD_COLUMNS)
        .first()
    )


def _format_failure(failure: Row) -> str:
    return (
        f"Period {failure.ano_ref}-{failure.semestre_ref:02d} failed: {failure.cause}"
    )


def _unpack(archives: DataFrame, keep_text: bool) -> DataFrame:
    limit_arrow_batch_size(archives.sparkSession)
    if "zip_bytes" not in archives.columns:
        # A manifest of paths is small regardless of file size and would otherwise run as one task.
        archives = archives.repartition(task_count(archives.sparkSession), "archive_id")
    optional_columns = {
        name: (col(name) if name in archives.columns else lit(None)).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMNS.items()
    }
    archives = archives.withColumns(optional_columns).select(
        *METADATA_COLUMNS, "zip_bytes", "location"
    )
    schema = StructType(
        [
            *archives.select(*METADATA_COLUMNS).schema,
            *from_arrow_schema(UNPACKED_SCHEMA),
        ]
    )
    unpack = partial(unpack_batches, labels=list(METADATA_COLUMNS), keep_text=keep_text)
    return archives.mapInArrow(unpack, schema)


def _status_rows(unpacked_df: DataFrame) -> DataFrame:
    last_blocks = unpacked_df.where(col("status").isNotNull())
    return last_blocks.select(*METADATA_COLUMNS, "status", "detail", "header", "n_rows")


def _version() -> Column:
    """Build a unique key per file, since a manifest may list several versions of an archive."""
    return concat_ws("/", "archive_id", "reissue_id", unix_micros("published_at"))
