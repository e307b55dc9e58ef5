"""Price summaries of the raw snapshot by area and survey date (not publication period)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    stddev_samp,
    when,
    year,
)

from forecourt.functions.dates import month_start, week_start
from forecourt.functions.numbers import is_finite_positive, ratio
from forecourt.operators.observations import get_valid_price_rows, station_id_or_null
from forecourt.operators.quantiles import exact_quantiles
from forecourt.session import small_tasks
from forecourt.storage.scratch import materialize


def weekly_city_prices(raw: DataFrame) -> DataFrame:
    """Compute price count, mean, range and standard deviation per city, product and week."""
    group_keys = ["uf", "cidade", "produto", "week_start"]
    metric_columns = [
        "n_prices",
        "n_stations",
        "mean_price",
        "min_price",
        "max_price",
        "stddev_price",
    ]
    min_price = F.min("valor_venda")
    max_price = F.max("valor_venda")
    n_prices = count("*")
    all_equal = (n_prices > 1) & (min_price == max_price)
    return (
        get_valid_price_rows(raw)
        .withColumn("week_start", week_start("data_coleta"))
        .groupBy(*group_keys)
        # The distinct count shuffles all partial aggregates once per station. For a single price,
        # min, max and sum are equal and compress well if adjacent; avg() would add a second count.
        .agg(
            min_price.alias("min_price"),
            max_price.alias("max_price"),
            (F.sum("valor_venda") / n_prices).alias("mean_price"),
            n_prices.alias("n_prices"),
            when(all_equal, 0.0)
            .otherwise(stddev_samp("valor_venda"))
            .alias("stddev_price"),
            count_distinct(station_id_or_null()).alias("n_stations"),
        )
        .select(*group_keys, *metric_columns)
    )


def monthly_rollup(raw: DataFrame) -> DataFrame:
    """Roll up monthly prices per product to each ``area_level``: state, region and country."""
    state_keys = ["produto", "month_start", "regiao", "uf"]
    area_level = (
        when(grouping("regiao") == 1, "country")
        .when(grouping("uf") == 1, "region")
        .otherwise("state")
    )
    metrics = {
        "n_prices": F.sum("n"),
        "n_stations": count_distinct("station"),
        "mean_price": F.sum("total") / F.sum("n"),
        "min_price": F.min("lowest"),
        "max_price": F.max("highest"),
    }
    rollup = (
        get_valid_price_rows(raw)
        .withColumn("month_start", month_start("data_coleta"))
        # The grouping sets triple their input, so pre-aggregate by station first.
        .groupBy(*state_keys, station_id_or_null().alias("station"))
        .agg(
            count("*").alias("n"),
            F.sum("valor_venda").alias("total"),
            F.min("valor_venda").alias("lowest"),
            F.max("valor_venda").alias("highest"),
        )
        .groupingSets([state_keys, state_keys[:3], state_keys[:2]], *state_keys)
        .agg(
            area_level.alias("area_level"),
            *(expr.alias(name) for name, expr in metrics.items())
        )
        .select("area_level", "regiao", "uf", "produto", "month_start", *metrics)
    )
    with small_tasks(raw.sparkSession, raw):
        return materialize(rollup, "rollup").frame


def state_percentiles(raw: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th price percentiles per state, product and month."""
    prices = get_valid_price_rows(raw).withColumn(
        "month_start", month_start("data_coleta")
    )
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    summary = exact_quantiles(
        prices, ["uf", "produto", "month_start"], "valor_venda", percentiles
    )
    return summary.withColumnRenamed("n_values", "n_prices")


def resale_margins(raw: DataFrame) -> DataFrame:
    """Compare sale and purchase prices per state, product and year, using rows that have both."""
    has_cost = is_finite_positive(col("valor_de_compra"))
    sale = when(has_cost, col("valor_venda"))
    cost = when(has_cost, col("valor_de_compra"))
    return (
        get_valid_price_rows(raw)
        .groupBy("uf", "produto", year("data_coleta").alias("survey_year"))
        .agg(
            count("*").alias("n_prices"),
            count_if(has_cost).alias("n_with_cost"),
            avg(sale).alias("mean_sale"),
            avg(cost).alias("mean_cost"),
            ratio(avg(sale), avg(cost)).alias("markup_ratio"),
            count_if(sale < cost).alias("n_below_cost"),
        )
    )
