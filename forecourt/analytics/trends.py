"""Price trends computed from the serving table.

All windows run over daily or monthly aggregates, so partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, unix_date, zeroifnull

from forecourt.functions.dates import month_number, month_start
from forecourt.functions.numbers import ratio
from forecourt.operators.observations import (
    filter_positive_prices,
    filter_station_prices,
)


def monthly_inflation(served: DataFrame) -> DataFrame:
    """Compute month-on-month and year-on-year mean price ratios per state and product."""
    series_keys = ["uf", "produto"]
    return _monthly_means(filter_positive_prices(served), series_keys).withColumns(
        {
            "month_ratio": _ratio_to_lagged_price(series_keys, 1),
            "year_ratio": _ratio_to_lagged_price(series_keys, 12),
        }
    )


def moving_averages(served: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the daily mean and trailing-window statistics per city, product and survey date."""
    series_keys = ["uf", "cidade", "produto"]
    trailing_window = (
        Window.partitionBy(series_keys)
        .orderBy(unix_date("data_coleta"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        filter_positive_prices(served)
        .filter(col("cidade").isNotNull())
        .groupBy(*series_keys, "data_coleta")
        .agg(
            count("*").alias("n"),
            F.sum("valor_venda").alias("total"),
            F.min("valor_venda").alias("lowest"),
            F.max("valor_venda").alias("highest"),
        )
        .select(
            *series_keys,
            "data_coleta",
            ratio(col("total"), col("n")).alias("day_mean"),
            F.sum("n").over(trailing_window).alias("n_trailing"),
            ratio(
                F.sum("total").over(trailing_window), F.sum("n").over(trailing_window)
            ).alias("trailing_mean"),
            F.min("lowest").over(trailing_window).alias("trailing_min"),
            F.max("highest").over(trailing_window).alias("trailing_max"),
        )
    )


def chained_index(served: DataFrame) -> DataFrame:
    """Compute a chained monthly Jevons index per product, starting at 100.

    Each link uses only stations observed in both months, so sample changes do not shift the index.
    """
    series_keys = ["produto", "cnpj"]
    cumulative_window = Window.partitionBy("produto").orderBy("month_start")
    return (
        _monthly_means(filter_station_prices(served), series_keys)
        .withColumn("change", log(_ratio_to_lagged_price(series_keys, 1)))
        .groupBy("produto", "month_start")
        .agg(
            count("change").alias("n_matched"), zeroifnull(avg("change")).alias("link")
        )
        .select(
            "produto",
            "month_start",
            "n_matched",
            exp("link").alias("link_ratio"),
            (exp(F.sum("link").over(cumulative_window)) * 100).alias("price_index"),
        )
    )


def _monthly_means(prices: DataFrame, series_keys: list[str]) -> DataFrame:
    return prices.groupBy(
        *series_keys, month_start("data_coleta").alias("month_start")
    ).agg(
        count("*").alias("n_prices"),
        ratio(F.sum("valor_venda"), count("*")).alias("mean_price"),
    )


def _ratio_to_lagged_price(series_keys: list[str], lag_months: int) -> Column:
    """Divide ``mean_price`` by its value exactly ``lag_months`` earlier; null if it is missing."""
    series_window = Window.partitionBy(series_keys).orderBy(month_number("month_start"))
    return col("mean_price") / F.max("mean_price").over(
        series_window.rangeBetween(-lag_months, -lag_months)
    )
