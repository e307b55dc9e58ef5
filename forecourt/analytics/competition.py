"""Competition metrics for fuels, brands and stations, computed from the serving table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    year,
)

from forecourt.functions.dates import month_start, week_start
from forecourt.functions.numbers import ratio
from forecourt.operators.joins import adaptive_join
from forecourt.operators.observations import (
    latest,
    filter_positive_prices,
    filter_station_prices,
)
from forecourt.schema import ETHANOL, GASOLINE
from forecourt.storage.scratch import materialize

# Ethanol gives about 70% of the mileage of gasoline per litre.
ETHANOL_PARITY = Decimal("0.7")


def ethanol_gasoline_price_ratio(served: DataFrame) -> DataFrame:
    """Aggregate same-station, same-day ethanol-to-gasoline price ratios by state and month."""

    def last_loaded_price(product: str) -> Column:
        return max_by("valor_venda", when(col("produto") == product, col("id")))

    ethanol = col("ethanol")
    gasoline = col("gasoline")
    return (
        filter_station_prices(served)
        .filter(col("produto").isin(ETHANOL, GASOLINE))
        .groupBy("uf", "cnpj", "data_coleta")
        .agg(
            last_loaded_price(ETHANOL).alias("ethanol"),
            last_loaded_price(GASOLINE).alias("gasoline"),
        )
        .filter(ethanol.isNotNull() & gasoline.isNotNull())
        .groupBy("uf", month_start("data_coleta").alias("month_start"))
        .agg(
            count("*").alias("n_pairs"),
            avg(ratio(ethanol, gasoline)).alias("mean_ratio"),
            count_if(ethanol <= gasoline * lit(ETHANOL_PARITY)).alias(
                "n_ethanol_better"
            ),
        )
    )


def brand_premium(served: DataFrame) -> DataFrame:
    """Compute each brand's mean price relative to others in the same city, product and week."""
    market_keys = ["uf", "cidade", "produto", "week"]
    brand_totals = materialize(
        filter_positive_prices(served)
        .filter(col("cidade").isNotNull() & col("bandeira").isNotNull())
        .withColumn("week", week_start("data_coleta"))
        .groupBy(*market_keys, "bandeira", year("data_coleta").alias("survey_year"))
        .agg(count("*").alias("n"), F.sum("valor_venda").alias("total")),
        "brands",
    ).frame
    market_totals = brand_totals.groupBy(market_keys).agg(
        F.sum("n").alias("market_n"), F.sum("total").alias("market_total")
    )
    # A week spanning two years has two rows per brand; exclude both from the competitor mean.
    brand_window = Window.partitionBy(*market_keys, "bandeira")
    competitor_mean = ratio(
        col("market_total") - F.sum("total").over(brand_window),
        col("market_n") - F.sum("n").over(brand_window),
    )
    return (
        adaptive_join(brand_totals, market_totals, market_keys)
        .withColumn("relative_total", ratio(col("total"), competitor_mean))
        .filter(col("relative_total").isNotNull())
        .groupBy("bandeira", "produto", "survey_year")
        .agg(
            F.sum("n").alias("n_prices"),
            (F.sum("relative_total") / F.sum("n")).alias("mean_relative_price"),
        )
    )


def cheapest_stations(served: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the cheapest stations per city, product and month, by their last price that month."""
    group_keys = ["uf", "cidade", "produto", "month_start"]
    offer_columns = ["revenda", "data_coleta", "valor_venda"]
    rank_window = Window.partitionBy(group_keys).orderBy("valor_venda", "cnpj")
    return (
        filter_station_prices(served)
        .filter(col("cidade").isNotNull())
        .withColumn("month_start", month_start("data_coleta"))
        .groupBy(*group_keys, "cnpj")
        .agg(latest(struct(*offer_columns)).alias("offer"))
        .select(*group_keys, "cnpj", "offer.*")
        # Spark applies the rank limit before the shuffle, so even large cities shuffle few rows.
        .select(
            *group_keys,
            row_number().over(rank_window).alias("place"),
            "cnpj",
            *offer_columns
        )
        .filter(col("place") <= top_n)
    )


def brand_concentration(served: DataFrame) -> DataFrame:
    """Compute the top brand and Herfindahl index of brands' station shares per city and year."""
    group_keys = ["uf", "cidade", "survey_year"]
    n_stations = F.sum("count")
    return (
        served.filter(col("cidade").isNotNull() & col("bandeira").isNotNull())
        .filter(col("cnpj") != "")
        .withColumn("survey_year", year("data_coleta"))
        .groupBy(*group_keys, "cnpj")
        .agg(latest("bandeira").alias("bandeira"))
        .groupBy(*group_keys, "bandeira")
        .count()
        .groupBy(group_keys)
        .agg(
            n_stations.alias("n_stations"),
            count("*").alias("n_brands"),
            min_by("bandeira", struct(-col("count"), "bandeira")).alias("top_brand"),
            (F.max("count") / n_stations).alias("top_share"),
            (F.sum(F.pow("count", 2)) / F.pow(n_stations, 2)).alias("concentration"),
        )
    )
