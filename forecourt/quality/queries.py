"""Data quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import profiling
from forecourt.operators.cleaning import filter_missing, select_columns
from forecourt.operators.observations import (
    clean_snapshot_rows,
    normalise_snapshot_rows,
    parse_snapshot_rows,
)
from forecourt.quality import archives, feed, receipts, repairs, served, snapshot
from forecourt.schema import FIRST_YEAR, LAST_YEAR
from forecourt.sources.archives import scan_zipped_csv
from forecourt.sources.manifest import filter_by_years
from forecourt.sources.tables import read_table


def archive_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, failure reason and size of each published archive."""
    return archives.status_report(read_table(spark, data_dir, "price_archives"))


def period_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded archives, failed archives and rows for each half-year from 2020 to 2025."""
    manifest = read_table(spark, data_dir, "price_archives")
    return archives.period_report(manifest, FIRST_YEAR, LAST_YEAR)


def archive_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: source columns added, removed or reordered between periods."""
    return archives.header_drift(read_table(spark, data_dir, "price_archives"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of a 2020 to 2025 snapshot, with a non-null count for each column."""
    manifest = read_table(spark, data_dir, "price_archives")
    return archives.column_types(
        scan_zipped_csv(filter_by_years(manifest, FIRST_YEAR, LAST_YEAR))
    )


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of 2025 in load order."""
    manifest = read_table(spark, data_dir, "price_archives")
    return archives.first_records(filter_by_years(manifest, LAST_YEAR, LAST_YEAR))


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in each archive's latest reissue before it is applied."""
    originals = read_table(spark, data_dir, "price_archives")
    return archives.reissue_changes(
        originals, read_table(spark, data_dir, "archive_reissues")
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and retained by cleaning, per period and in total."""
    return snapshot.cleaning_loss(read_table(spark, data_dir, "raw_prices"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in each clean table column before incomplete rows are dropped."""
    raw = select_columns(read_table(spark, data_dir, "raw_prices"))
    return profiling.null_profile(parse_snapshot_rows(raw))


def rows_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised rows that cleaning would drop for a missing state."""
    raw = select_columns(read_table(spark, data_dir, "raw_prices"))
    return filter_missing(normalise_snapshot_rows(raw), "uf")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products, states and regions in the clean table, with row counts."""
    rows = clean_snapshot_rows(read_table(spark, data_dir, "raw_prices"))
    return profiling.distinct_values(rows, ["produto", "uf", "regiao"])


def category_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows whose state, region, product or unit does not match the lookup tables."""
    table_names = ("raw_prices", "state_codes", "product_codes")
    return snapshot.category_violations(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def period_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows were published outside the half-year of their collection date."""
    return snapshot.period_mismatch(read_table(spark, data_dir, "raw_prices"))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and conflicting records for the same station, product and day."""
    return snapshot.repeated_observations(read_table(spark, data_dir, "raw_prices"))


def reconcile_snapshot_with_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned snapshot with the serving table, per state and month."""
    raw = read_table(spark, data_dir, "raw_prices")
    return snapshot.reconcile(raw, read_table(spark, data_dir, "served_prices"))


def recover_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows missing a state or neighbourhood, forward-filled from the station's history."""
    return repairs.fill_missing_locations(read_table(spark, data_dir, "raw_prices"))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a city to its most frequent spelling."""
    return repairs.city_spellings(read_table(spark, data_dir, "raw_prices"))


def irregular_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax ids of invalid length, with the full id for those only missing leading zeros."""
    return repairs.irregular_tax_ids(read_table(spark, data_dir, "raw_prices"))


def receipt_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported prices that differ from the pump receipt and classify the data entry error."""
    raw = read_table(spark, data_dir, "raw_prices")
    return receipts.find_discrepancies(
        raw, read_table(spark, data_dir, "pump_receipts")
    )


def unparsed_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's null markers and malformed values, which parsing converts to null."""
    return feed.unparsed_values(read_table(spark, data_dir, "price_feed"))


def load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that would cause an atomic load to fail."""
    return feed.limit_violations(read_table(spark, data_dir, "price_feed"))


def survey_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's weekly coverage, which suggest missing files or a survey pause."""
    return served.coverage_gaps(read_table(spark, data_dir, "served_prices"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serving table prices that are outliers for their state, product and month."""
    return served.price_outliers(read_table(spark, data_dir, "served_prices"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the serving table, stratified by state and product."""
    return served.audit_sample(read_table(spark, data_dir, "served_prices"))
