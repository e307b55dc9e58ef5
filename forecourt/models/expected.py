"""Estimate expected prices from each station's history and other stations in the same city.

An observation's own price is excluded from its features, so the same model can both impute
missing prices and score reported prices for anomalies.

Prices and day counts compress far better than the logs and weights derived from them. Materialized
and shuffled tables therefore hold the raw values, and features are derived where they are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.dates import month_start, period_number_of_day, week_start
from forecourt.functions.numbers import clip, is_finite_positive
from forecourt.models.linear import LinearModel, fit_least_squares
from forecourt.operators.cleaning import drop_incomplete
from forecourt.operators.joins import adaptive_join
from forecourt.operators.observations import normalise_snapshot_rows, with_station
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.totals import with_totals
from forecourt.schema import OBSERVATION_KEY, SERIES_KEY
from forecourt.storage.scratch import (
    COMPRESSION_OPTIONS,
    MaterializedFrame,
    materialize,
)

KEY = ("uf", *OBSERVATION_KEY)

# Maximum log distance of a plausible price from the market median: about half to twice the median.
PLAUSIBILITY_THRESHOLD = 0.7

_FEATURES = ("usual", "adjacent", "median_of_three", "neighbours")

# A station's usual offset is averaged over this many preceding and following observations.
_USUAL_OFFSET_WINDOW = 6

# An adjacent observation's weight decays by a factor of e every two weeks; it is stale after six.
_FADE_DAYS, _STALE_DAYS = 14, 42


class ExpectedPriceResult(NamedTuple):
    """``other_prices`` holds each distinct ``valor_venda`` above its observation's minimum."""

    model: LinearModel
    observations: DataFrame
    other_prices: DataFrame


def filter_complete_keys(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a state, station, product and date, and set invalid prices to null."""
    complete_df = drop_incomplete(
        normalise_snapshot_rows(raw_df), ["uf", "produto", "data_coleta"]
    )
    price = col("valor_venda")
    return with_station(complete_df).select(
        *KEY,
        when(is_finite_positive(price), price).alias("valor_venda"),
        xxhash64("uf", "cidade").alias("town"),
    )


def expected_prices(df: DataFrame, is_held_out: Column) -> ExpectedPriceResult:
    """Fit the model and estimate a price for each observation from ``filter_complete_keys``.

    Each output row has the observation's minimum price (``actual_price``), a ``has_other_prices``
    flag, the monthly median (``baseline``), its log or a fallback (``level``), and the
    ``estimated_price``. The last three exclude held-out prices, and are null if no other price is
    available.
    """
    prices = _distinct_prices(df, is_held_out)
    context = _with_city_offsets(
        _with_station_history(_with_market_level(prices)),
        prices.frame.filter("is_lowest"),
    )
    features = _with_features(context)
    default_model = LinearModel({"usual": 1.0})
    model = fit_least_squares(features, _FEATURES, col("offset"), default=default_model)
    estimate = exp(col("level") + clip(model.score(), PLAUSIBILITY_THRESHOLD))
    other_prices = prices.frame.filter(~col("is_lowest"))
    return ExpectedPriceResult(
        model,
        features.withColumn("estimated_price", estimate).drop(*_FEATURES),
        other_prices.select(*KEY, col("actual_price").alias("valor_venda")),
    )


def _distinct_prices(df: DataFrame, is_held_out: Column) -> MaterializedFrame:
    """Deduplicate prices per observation. ``is_lowest`` marks the row that represents it."""
    price = col("valor_venda")
    min_price = col("lowest")
    aggregates = {
        "lowest": F.min(price),
        "highest": F.max(price),
        "first_town": F.min("town"),
    }
    # Partition by station so that its tax id and city compress well across its products.
    partition_keys = ["uf", "cnpj"]
    group_keys = ["produto", "data_coleta"]
    prices = (
        with_totals(
            df,
            partition_keys,
            group_keys,
            aggregates,
            [*KEY, "valor_venda", *aggregates],
        )
        .filter(price.isNotNull() | min_price.isNull())
        .select(
            *KEY,
            price.alias("actual_price"),
            price.eqNullSafe(min_price).alias("is_lowest"),
            (min_price < col("highest")).alias("has_other_prices"),
            col("first_town").alias("town"),
        )
        .withColumn("is_known", col("is_lowest") & ~is_held_out)
    )
    return materialize(
        prices, "prices", COMPRESSION_OPTIONS, overall=avg(log(_known_price()))
    )


def _known_price() -> Column:
    return when(col("is_known"), col("actual_price"))


def _log_offset() -> Column:
    """Return the log ratio of a plausible known price to its monthly ``baseline``."""
    return when(col("is_plausible"), log("actual_price") - log("baseline"))


def _with_market_level(prices: MaterializedFrame) -> DataFrame:
    """Add each observation's monthly ``baseline``, and an ``is_plausible`` flag for known prices.

    A month without known prices has no baseline. ``stand_in`` then holds a fallback for its log:
    the product's mean log baseline, or else the overall mean log price.
    """
    market_keys = ["produto", "month"]
    min_prices = prices.frame.filter("is_lowest")
    derived_columns = {"month": month_start("data_coleta"), "known": _known_price()}
    observations = min_prices.withColumns(derived_columns)
    medians = exact_quantiles(observations, market_keys, "known", {"baseline": 0.5})
    fallback_level = coalesce(
        avg(log("baseline")).over(Window.partitionBy("produto")),
        lit(prices.figures["overall"]),
    )
    months = (
        observations.select(market_keys).distinct().join(medians, market_keys, "left")
    )
    levels = months.select(
        *market_keys,
        "baseline",
        when(col("baseline").isNull(), fallback_level).alias("stand_in"),
    )
    # Repartition by series for the history windows before the join widens the rows.
    partitioned_df = min_prices.repartition("uf", *SERIES_KEY).withColumns(
        derived_columns
    )
    is_plausible = F.abs(log("known") - log("baseline")) <= PLAUSIBILITY_THRESHOLD
    return adaptive_join(partitioned_df, levels, market_keys).withColumn(
        "is_plausible", is_plausible
    )


def _with_station_history(observations: DataFrame) -> DataFrame:
    """Add the station's rolling mean offset (``usual``) and previous and next plausible prices."""
    series_window = Window.partitionBy("uf", *SERIES_KEY).orderBy("data_coleta")
    rolling_window = series_window.rowsBetween(
        -_USUAL_OFFSET_WINDOW, _USUAL_OFFSET_WINDOW
    )
    offset = col("offset")
    sides = ("before", "after")
    price_and_date = when(col("is_plausible"), struct("actual_price", "data_coleta"))
    history_columns = {
        "usual": _leave_one_out_mean(
            F.sum(offset).over(rolling_window),
            F.count(offset).over(rolling_window),
            offset,
        ),
        "before": expr("lag(sighting) IGNORE NULLS").over(series_window),
        "after": expr("lead(sighting) IGNORE NULLS").over(series_window),
    }
    offsets_df = observations.withColumns(
        {"offset": _log_offset(), "sighting": price_and_date}
    )
    # Keep columns that rarely change within a series adjacent so they compress together.
    return offsets_df.withColumns(history_columns).select(
        *(
            "uf",
            *SERIES_KEY,
            "town",
            "stand_in",
            "has_other_prices",
            "is_plausible",
            "baseline",
        ),
        *(
            F.abs(datediff(f"{s}.data_coleta", "data_coleta")).alias(f"days_{s}")
            for s in sides
        ),
        *(col(f"{side}.actual_price").alias(f"price_{side}") for side in sides),
        *("actual_price", "data_coleta", "usual"),
    )


def _with_city_offsets(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``neighbours``, the city's weekly leave-one-out mean deviation from usual offsets.

    A new station has no usual offset, so it also gets the city's mean offset as ``town_offset``.
    Skewed cities are detected from the stored ``observations`` to avoid materializing ``history``.
    """
    offset = _log_offset()
    usual_offset = col("usual")
    deviation = offset - usual_offset
    aggregates = {
        "offsets": F.sum(offset),
        "n_offsets": F.count(offset),
        "surprises": F.sum(deviation),
        "n_surprises": F.count(deviation),
    }
    week = week_start("data_coleta")
    partition_keys = ["town", "produto", "half_year"]
    half_year = period_number_of_day(week)
    period_history, period_observations = (
        df.withColumn("half_year", half_year) for df in (history, observations)
    )
    city_offset = _leave_one_out_mean(col("offsets"), col("n_offsets"), offset)
    # A pseudocount shrinks the mean towards zero, so a single neighbour does not get full weight.
    city_deviation = _leave_one_out_mean(
        col("surprises"), col("n_surprises") + 1, deviation
    )
    context = with_totals(
        period_history, partition_keys, [week], aggregates, census=period_observations
    ).select(
        *history.drop("town").columns,
        when(usual_offset.isNull(), city_offset).alias("town_offset"),
        zeroifnull(city_deviation).alias("neighbours"),
    )
    return materialize(
        context.sortWithinPartitions(*KEY), "context", COMPRESSION_OPTIONS
    ).frame


def _with_features(context: DataFrame) -> DataFrame:
    """Build the features that predict each observation's ``offset`` from other observations.

    For a new station, ``usual`` falls back to the city's offset. The other features are deviations
    from the usual offset: the weighted mean of the previous and next deviations, the median of
    those two and zero, and the weekly mean deviation of the city's other stations.
    """
    (deviation_before, weight_before), (deviation_after, weight_after) = map(
        _deviation_and_weight, ("before", "after")
    )
    total_weight = greatest(weight_before + weight_after, lit(1))
    features = {
        "offset": _log_offset(),
        "usual": coalesce("usual", "town_offset", lit(0.0)),
        "adjacent": (deviation_before * weight_before + deviation_after * weight_after)
        / total_weight,
        "median_of_three": sort_array(
            array(deviation_before, deviation_after, lit(0.0))
        )[1],
    }
    return context.withColumn("level", coalesce(log("baseline"), "stand_in")).select(
        *KEY,
        *("actual_price", "has_other_prices", "baseline", "level", "neighbours"),
        *(feature.alias(name) for name, feature in features.items()),
    )


def _deviation_and_weight(side: str) -> tuple[Column, Column]:
    days = col(f"days_{side}")
    deviation = log(f"price_{side}") - col("level") - col("usual")
    weight = exp(-days / _FADE_DAYS)
    return zeroifnull(when(days <= _STALE_DAYS, deviation)), zeroifnull(weight)


def _leave_one_out_mean(total: Column, count: Column, value: Column) -> Column:
    """Return the group mean excluding the current row's value, or null if there are no others."""
    return try_divide(total - zeroifnull(value), count - value.isNotNull().cast("int"))
