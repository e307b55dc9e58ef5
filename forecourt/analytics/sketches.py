"""Approximate aggregations using mergeable sketches, with one scan and fixed memory per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from forecourt.functions.dates import month_number, month_start
from forecourt.operators.observations import (
    clean_snapshot_rows,
    filter_positive_prices,
    get_valid_price_rows,
    with_station,
)

# 2**14 HyperLogLog buckets have a standard error of 0.8%.
_HLL_BITS = 14

# Gives a relative rank error of 1/10,000.
_QUANTILE_ACCURACY = 10_000

# With this many counters, the frequent-items sketch error is below 0.1% of the row count.
_TRACKED_PRICES = 3_000


def station_counts(raw: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct station counts per state."""
    trailing_year_window = (
        Window.partitionBy("uf")
        .orderBy(month_number("month_start"))
        .rangeBetween(-11, 0)
    )
    return (
        with_station(clean_snapshot_rows(raw))
        .groupBy("uf", month_start("data_coleta").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("cnpj", _HLL_BITS).alias("stations"),
        )
        .withColumn(
            "year_of_stations", hll_union_agg("stations").over(trailing_year_window)
        )
        .select(
            "uf",
            "month_start",
            "n_rows",
            hll_sketch_estimate("stations").alias("stations_month"),
            hll_sketch_estimate("year_of_stations").alias("stations_12_months"),
        )
    )


def price_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate the 1st, 25th, 50th, 75th and 99th price percentiles per product and year."""
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    estimates = percentile_approx(
        "valor_venda", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        get_valid_price_rows(raw)
        .groupBy("produto", year("data_coleta").alias("survey_year"))
        .agg(
            count("*").alias("n_prices"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def frequent_prices(served: DataFrame) -> DataFrame:
    """Find frequent prices per product and year: all with at least 1% of rows, none below 0.5%."""
    # At most 200 prices can have 0.5% each; a 0.75% threshold allows for error in both directions.
    top_prices = call_function(
        "approx_top_k", "valor_venda", lit(200), lit(_TRACKED_PRICES)
    )
    return (
        filter_positive_prices(served)
        .groupBy("produto", year("data_coleta").alias("survey_year"))
        .agg(count("*").alias("n_prices"), top_prices.alias("top"))
        .select("*", inline("top").alias("valor_venda", "estimated_rows"))
        .filter(col("estimated_rows") >= col("n_prices") * 0.0075)
        .select("produto", "survey_year", "valor_venda", "n_prices", "estimated_rows")
    )
