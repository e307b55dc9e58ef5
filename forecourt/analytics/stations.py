"""Station attributes and histories, keyed by tax id.

Rows are aggregated by day, week or period before any window function, so window partition size is
bounded by the date range regardless of how many rows a station has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from forecourt.functions.dates import period_number, week_start, weeks_between
from forecourt.operators.observations import (
    clean_snapshot_rows,
    latest,
    filter_station_prices,
    with_station,
)
from forecourt.schema import PERIOD_COLUMNS, SERIES_KEY

_ATTRIBUTES = ("revenda", "uf", "cidade", "bairro", "cep", "bandeira")


def directory(raw: DataFrame) -> DataFrame:
    """Return one row per station in the clean table, with its latest name, location and brand.

    Each attribute independently takes its latest non-null value; ties go to the smallest value.
    """

    def latest_non_null(column: str) -> Column:
        sort_key = struct(-unix_date("last_seen"), column)
        return F.min(when(col(column).isNotNull(), sort_key))[column].alias(column)

    return (
        with_station(clean_snapshot_rows(raw))
        # Aggregating strings requires a sort, so collapse duplicates with a hash aggregate first.
        .groupBy(*SERIES_KEY, *_ATTRIBUTES)
        .agg(
            F.min("data_coleta").alias("first_seen"),
            F.max("data_coleta").alias("last_seen"),
            count("*").alias("n_rows"),
        )
        .groupBy("cnpj")
        .agg(
            *map(latest_non_null, _ATTRIBUTES),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_rows").alias("n_rows"),
            count_distinct("produto").alias("n_products"),
        )
    )


def brand_history(served: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 brand history; ``valid_to`` is exclusive, null if current."""
    branded_rows = served.filter(col("bandeira").isNotNull() & (col("cnpj") != ""))
    station_window = Window.partitionBy("cnpj").orderBy("first_day")
    return _constant_value_runs(branded_rows, ["cnpj"], "bandeira").select(
        "cnpj",
        row_number().over(station_window).alias("version_no"),
        "bandeira",
        col("first_day").alias("valid_from"),
        lead("first_day").over(station_window).alias("valid_to"),
        "n_days",
    )


def price_spells(served: DataFrame) -> DataFrame:
    """Return each station's constant-price intervals, with the change from the previous price."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("first_day")
    return _constant_value_runs(
        filter_station_prices(served), list(SERIES_KEY), "valor_venda"
    ).select(
        *SERIES_KEY,
        "first_day",
        "last_day",
        "valor_venda",
        "n_days",
        (col("valor_venda") - lag("valor_venda").over(series_window)).alias(
            "price_change"
        ),
        datediff(lead("first_day").over(series_window), "first_day").alias(
            "days_to_next"
        ),
    )


def _constant_value_runs(
    df: DataFrame, keys: list[str], value_column: str
) -> DataFrame:
    """Group consecutive survey days into equal-value runs, using each day's last loaded value."""
    series_window = Window.partitionBy(keys).orderBy("data_coleta")
    return (
        df.groupBy(*keys, "data_coleta")
        .agg(max_by(value_column, "id").alias(value_column))
        .withColumn(
            "changed", col(value_column) != lag(value_column).over(series_window)
        )
        .withColumn("run", count_if("changed").over(series_window))
        .groupBy(*keys, "run", value_column)
        .agg(
            F.min("data_coleta").alias("first_day"),
            F.max("data_coleta").alias("last_day"),
            count("*").alias("n_days"),
        )
    )


def weekly_prices(served: DataFrame) -> DataFrame:
    """Return the latest price per station, product and surveyed week."""
    return (
        filter_station_prices(served)
        .groupBy(*SERIES_KEY, week_start("data_coleta").alias("week_start"))
        .agg(latest("valor_venda").alias("valor_venda"))
    )


def weekly_panel(served: DataFrame, max_fill_weeks: int = 4) -> DataFrame:
    """Return ``weekly_prices`` with each gap forward-filled for up to ``max_fill_weeks`` weeks."""
    next_week = lead("week_start").over(
        Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    )
    gap_weeks = zeroifnull(weeks_between("week_start", next_week) - 1)
    return (
        weekly_prices(served)
        .withColumn("carried", least(gap_weeks, lit(max_fill_weeks)))
        .withColumn("weeks_old", explode(sequence(lit(0), "carried")))
        .withColumn("week_start", date_add("week_start", col("weeks_old") * 7))
        .drop("carried")
    )


def turnover(raw: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned stations per state and published half-year."""
    period = col("period")
    periods_since_last = period - lag(period).over(
        Window.partitionBy("uf", "cnpj").orderBy(period)
    )
    previous_period_window = (
        Window.partitionBy("uf").orderBy(period).rangeBetween(-1, -1)
    )
    n_previous = zeroifnull(F.max("n_stations").over(previous_period_window))
    return (
        with_station(clean_snapshot_rows(raw))
        .select("uf", "cnpj", *PERIOD_COLUMNS)
        .distinct()
        .withColumn("period", period_number(col("ano_ref"), col("semestre_ref")))
        .withColumn("since_last", periods_since_last)
        .groupBy("uf", *PERIOD_COLUMNS, period)
        .agg(
            count("*").alias("n_stations"),
            count_if(col("since_last").isNull()).alias("n_new"),
            count_if(col("since_last") == 1).alias("n_stayed"),
            count_if(col("since_last") != 1).alias("n_returned"),
        )
        .withColumn("n_gone", n_previous - col("n_stayed"))
        .drop("period")
    )
