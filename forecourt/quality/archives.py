"""Profiling and validation of the published archives before ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from forecourt.operators.cleaning import parse_decimal_comma, union_periods
from forecourt.operators.inference import InferredType, infer_column_type
from forecourt.operators.joins import adaptive_join
from forecourt.schema import (
    PERIOD_COLUMNS,
    PRICE_HEADER,
    RAW_COLUMNS,
    HEADER_TO_RAW_NAME,
)
from forecourt.sources.archives import (
    LOAD_ORDER,
    ArchiveScan,
    validate_archives,
    is_loaded,
    get_latest_issues,
    scan_zipped_csv,
)
from forecourt.sources.manifest import filter_by_years, periods
from forecourt.storage.scratch import materialize


def status_report(archives: DataFrame) -> DataFrame:
    """Report each archive's load status or failure reason, with column and row counts if loaded."""
    n_columns = array_size("header").alias("n_columns")
    return validate_archives(archives).select(
        "archive_id", *PERIOD_COLUMNS, "status", n_columns, "n_rows"
    )


def period_report(archives: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Count archives and rows per half-year in the range, with zeros for unpublished periods."""
    status = validate_archives(filter_by_years(archives, first_year, last_year))
    expected_periods = periods(archives.sparkSession, first_year, last_year)
    return (
        status.unionByName(expected_periods, allowMissingColumns=True)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("archive_id").alias("n_archives"),
            count_if(is_loaded()).alias("n_loaded"),
            count_if(~is_loaded()).alias("n_failed"),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
        )
    )


def header_drift(archives: DataFrame) -> DataFrame:
    """Report, per period, how many archives contain each observed column and at which positions."""
    headers = materialize(
        validate_archives(archives)
        .filter(is_loaded())
        .groupBy(*PERIOD_COLUMNS, "header")
        .count(),
        "headers",
        periods=collect_set(array(*PERIOD_COLUMNS)),
    )
    header_columns = headers.frame.withColumn(
        "column_name", explode(array_distinct("header"))
    )
    position = array_position("header", col("column_name")).cast("int").alias("place")
    observed = header_columns.select(*PERIOD_COLUMNS, "column_name", "count", position)

    # Add a placeholder row per period and column so that absent columns are also reported.
    period = explode(lit(headers.figures["periods"]).cast("array<array<int>>"))
    placeholders = (
        header_columns.select("column_name")
        .distinct()
        .withColumn("period", period)
        .select(
            *(col("period")[i].alias(name) for i, name in enumerate(PERIOD_COLUMNS)),
            "column_name"
        )
    )
    totals = headers.frame.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("count").alias("n_archives")
    )
    return (
        observed.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*PERIOD_COLUMNS, "column_name")
        .agg(
            zeroifnull(F.sum("count")).alias("n_having"),
            F.min("place").alias("min_position"),
            F.max("place").alias("max_position"),
        )
        .join(totals, list(PERIOD_COLUMNS))
        .select(
            *PERIOD_COLUMNS,
            "column_name",
            "n_archives",
            "n_having",
            "min_position",
            "max_position"
        )
    )


def column_types(scan: ArchiveScan) -> DataFrame:
    """Return the snapshot data type and non-null count of each header and period column."""
    name, text = col("column_name"), col("text")
    is_period = name.isin(*PERIOD_COLUMNS)
    column_type = (
        when(is_period, "int")
        .when(name == PRICE_HEADER, "double")
        .when(name.isin(*HEADER_TO_RAW_NAME), "string")
        .otherwise(
            lit([inferred.data_type for inferred in InferredType])[
                infer_column_type(text)
            ]
        )
    )
    loaded = scan.status.filter(is_loaded())
    n_rows = lit(loaded.agg(F.sum("n_rows")).first()[0]).cast("bigint")
    # Add a placeholder row per column to retain the columns of header-only archives.
    placeholders = loaded.select(
        explode(concat("header", lit(list(PERIOD_COLUMNS)))).alias("column_name")
    )
    n_non_null = F.sum(when(text.isNotNull(), col("n")).otherwise(0))
    return (
        scan.value_counts()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(name)
        .agg(
            column_type.alias("column_type"),
            when(is_period, n_rows).otherwise(n_non_null).alias("n_filled"),
            n_rows.alias("n_rows"),
        )
    )


def first_records(archives: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` records by period, archive and line, staging only their archives."""
    non_empty = validate_archives(archives).filter(col("n_rows") > 0)
    archive_ids, n_selected_rows = [], 0
    for archive in non_empty.orderBy(*PERIOD_COLUMNS, "archive_id").take(n):
        if n_selected_rows < n:
            archive_ids.append(archive.archive_id)
            n_selected_rows += archive.n_rows
    scan = scan_zipped_csv(archives.filter(col("archive_id").isin(archive_ids)))
    records = scan.first_records(HEADER_TO_RAW_NAME, n)
    row_no = row_number().over(Window.orderBy(*LOAD_ORDER)).alias("row_no")
    parsed = parse_decimal_comma(records, ["valor_de_venda"], strict=False)
    return parsed.select(row_no, "archive_id", *RAW_COLUMNS)


def reissue_changes(originals: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count the records kept, removed and added by each archive's latest well-formed reissue.

    Records are compared on the raw text of their known columns, so a corrected price counts as one
    removal and one addition. Only originals that have a reissue are unzipped.
    """
    scan = scan_zipped_csv(reissues)
    new_scan = scan.only(get_latest_issues(scan.status))
    reissued_ids = new_scan.status.select("archive_id")
    old_scan = scan_zipped_csv(
        adaptive_join(originals, reissued_ids, ["archive_id"], "left_semi")
    )
    records = union_periods(
        version.records(HEADER_TO_RAW_NAME).withColumn(
            "is_new", lit(version is new_scan)
        )
        for version in (old_scan, new_scan)
    )
    n_old = count_if(~col("is_new"))
    n_new = count_if("is_new")
    n_kept = least(n_old, n_new)
    counts = {
        "n_kept": n_kept,
        "n_withdrawn": n_old - n_kept,
        "n_added": n_new - n_kept,
    }
    changes = (
        records.groupBy("archive_id", *HEADER_TO_RAW_NAME.values())
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("archive_id")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    latest_reissues = new_scan.status.select(
        "archive_id", "reissue_id", *PERIOD_COLUMNS
    )
    return latest_reissues.join(changes, "archive_id", "left").fillna(0, list(counts))
