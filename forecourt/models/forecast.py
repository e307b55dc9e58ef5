"""Forecast each state's weekly median price.

Last week's price is a strong baseline, so the model only learns a correction to it, based on the
series' recent history and the product's market-wide price changes.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lag, log, zeroifnull

from forecourt.functions.dates import week_start
from forecourt.functions.numbers import clip
from forecourt.models.linear import LinearModel, fit_least_squares
from forecourt.operators.joins import adaptive_join
from forecourt.operators.observations import filter_positive_prices
from forecourt.operators.quantiles import exact_quantiles
from forecourt.storage.scratch import materialize

# Models are fitted on the weeks before this Monday and tested on the rest.
TEST_FROM = date(2024, 7, 1)

_FEATURES = ("momentum", "pull_to_recent", "market_since_seen", "market_momentum")

# Larger weekly log changes reflect sampling noise or entry errors rather than the market.
_MAX_PRICE_CHANGE = 0.1


@dataclass(frozen=True)
class ForecastReport:
    """Test set forecasts, with the mean absolute error of the model and the last-price baseline."""

    model: LinearModel
    model_error: float | None
    previous_price_error: float | None
    forecasts: DataFrame


def forecast_weekly_prices(
    served_df: DataFrame, test_from: date = TEST_FROM
) -> ForecastReport:
    """Fit on the weeks before ``test_from`` and make one-step-ahead forecasts for the rest."""
    is_training = col("week_start") < test_from
    features = materialize(_weekly_features(served_df), "weeks")
    train_df = features.frame.filter(is_training)
    model = fit_least_squares(train_df, _FEATURES, col("change"), default=LinearModel())

    forecast = (col("previous_price") * exp(clip(model.score(), 1))).alias(
        "forecast_price"
    )
    test_results = materialize(
        features.frame.filter(~is_training).select(
            "uf", "produto", "week_start", "actual_price", "previous_price", forecast
        ),
        "forecasts",
        model_error=avg(F.abs(col("forecast_price") - col("actual_price"))),
        previous_price_error=avg(F.abs(col("previous_price") - col("actual_price"))),
    )
    return ForecastReport(model, **test_results.figures, forecasts=test_results.frame)


def _weekly_features(served_df: DataFrame) -> DataFrame:
    """Build the weekly ``change`` label and lagged features, dropping each series' first week."""
    prices = filter_positive_prices(served_df).withColumn(
        "week_start", week_start("data_coleta")
    )
    medians = exact_quantiles(
        prices, ["uf", "produto", "week_start"], "valor_venda", {"median": 0.5}
    )
    series_window = Window.partitionBy("uf", "produto").orderBy("week_start")
    weekly_df = (
        medians.withColumn("actual_price", col("median").cast("double"))
        .withColumn("previous_price", lag("actual_price").over(series_window))
        .withColumn(
            "change",
            clip(log("actual_price") - log("previous_price"), _MAX_PRICE_CHANGE),
        )
    )
    weekly_df = materialize(weekly_df, "medians").frame

    market_window = Window.partitionBy("produto").orderBy("week_start")
    market_df = (
        weekly_df.groupBy("produto", "week_start")
        .agg(zeroifnull(avg("change")).alias("move"))
        .withColumn("index", F.sum("move").over(market_window))
        .withColumn("index_before", lag("index").over(market_window))
        .withColumn("market_momentum", lag("move").over(market_window))
    )
    rolling_log_mean = avg(log("actual_price")).over(series_window.rowsBetween(-4, -1))
    features = {
        "momentum": zeroifnull(lag("change").over(series_window)),
        "pull_to_recent": clip(
            rolling_log_mean - log("previous_price"), _MAX_PRICE_CHANGE
        ),
        "market_since_seen": col("index_before") - lag("index").over(series_window),
    }
    return (
        adaptive_join(weekly_df, market_df, ["produto", "week_start"])
        .withColumns(features)
        .filter(col("previous_price").isNotNull())
    )
