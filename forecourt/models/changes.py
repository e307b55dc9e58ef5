"""Predict the probability that a station changes a price next week, making the stored one stale."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    last,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from forecourt.analytics.stations import weekly_prices
from forecourt.functions.dates import weeks_between
from forecourt.functions.numbers import clip, ratio
from forecourt.models.forecast import TEST_FROM
from forecourt.models.linear import LinearModel, fit_logistic
from forecourt.operators.joins import adaptive_join
from forecourt.operators.ordering import running_count
from forecourt.schema import SERIES_KEY
from forecourt.storage.scratch import materialize

_FEATURES = (
    "series_habit",
    "station_habit",
    "market_activity",
    "market_drift",
    "weeks_held",
    "just_changed",
    "odd_price",
)

# A weekly log price change beyond this is treated as a data entry error rather than a market move.
_MAX_PRICE_CHANGE = 0.15


@dataclass(frozen=True)
class ChangeReport:
    """The fitted model, its test set predictions and their ROC AUC."""

    model: LinearModel
    area_under_roc: float | None
    predictions: DataFrame


def predict_changes(prices: DataFrame, test_from: date = TEST_FROM) -> ChangeReport:
    """Train on weeks before ``test_from`` and predict each later week from its preceding weeks.

    Each example is a station, product and week with a price in both that week and the previous one.
    """
    is_training = col("week_start") < test_from
    changed = col("changed")
    examples = materialize(_build_examples(prices), "cases")
    fallback_model = LinearModel({"station_habit": 1.0})
    model = fit_logistic(
        examples.frame.filter(is_training), _FEATURES, changed, default=fallback_model
    )
    predictions = examples.frame.filter(~is_training).select(
        *SERIES_KEY,
        "week_start",
        changed,
        model.probability().alias("change_probability")
    )
    return ChangeReport(
        model, area_under_roc(predictions, "change_probability", "changed"), predictions
    )


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute exact ROC AUC: the probability a positive outranks a negative, ties counting half."""
    label_counts = predictions.groupBy(lit(0).alias("curve"), score_col).agg(
        count_if(label_col).alias("n_true"), count_if(~col(label_col)).alias("n_false")
    )
    ranked = running_count(label_counts, ["curve"], [score_col], weight="n_false")
    frac_negatives_below = ratio(col("n_through") - col("n_false") / 2, col("n_total"))
    return ranked.agg(
        ratio(F.sum(col("n_true") * frac_negatives_below), F.sum("n_true"))
    ).first()[0]


def _build_examples(prices: DataFrame) -> DataFrame:
    """Build examples with the ``changed`` label and features computed only from earlier weeks."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    is_consecutive = (
        weeks_between(lag("week_start").over(series_window), "week_start") == 1
    )
    price = col("valor_venda")
    previous_price = lag("valor_venda").over(series_window)
    weekly_changes = materialize(
        weekly_prices(prices)
        .withColumn("step", log(ratio(price, previous_price)))
        .withColumn("changed", when(is_consecutive, price != previous_price)),
        "weeks",
    ).frame

    def count_weekly_changes(
        key: str, *extra_aggs: Column
    ) -> tuple[DataFrame, WindowSpec]:
        counts = weekly_changes.groupBy(key, "week_start").agg(
            count_if("changed").alias("n_changed"),
            count("changed").alias("n_cases"),
            *extra_aggs
        )
        return counts, Window.partitionBy(key).orderBy("week_start")

    def log_odds_over(window: WindowSpec) -> Column:
        return _smoothed_log_odds(
            F.sum("n_changed").over(window), F.sum("n_cases").over(window)
        )

    counts, station_window = count_weekly_changes("cnpj")
    station_features = counts.select(
        "cnpj",
        "week_start",
        log_odds_over(_preceding_rows_window(station_window)).alias("station_habit"),
    )
    mean_log_change = avg(
        when(col("changed").isNotNull(), clip(col("step"), _MAX_PRICE_CHANGE))
    )
    counts, market_window = count_weekly_changes(
        "produto", zeroifnull(mean_log_change).alias("move")
    )
    market_features = counts.select(
        "produto",
        "week_start",
        log_odds_over(market_window.rowsBetween(-2, -1)).alias("market_activity"),
        F.sum("move").over(market_window).alias("index"),
        F.sum("move").over(_preceding_rows_window(market_window)).alias("index_before"),
    )

    history_window = _preceding_rows_window(series_window)

    def value_at_last_change(col_name: str) -> Column:
        is_new_price = ~col("step").eqNullSafe(0)
        return last(when(is_new_price, col(col_name)), ignorenulls=True).over(
            history_window
        )

    previous_abs_change = F.abs(zeroifnull(lag("step").over(series_window)))
    n_changed = count_if("changed").over(history_window)
    n_examples = count("changed").over(history_window)
    features = {
        "series_habit": _smoothed_log_odds(n_changed, n_examples),
        "market_drift": sqrt(
            F.abs(col("index_before") - value_at_last_change("index"))
        ),
        "weeks_held": log(
            weeks_between(value_at_last_change("week_start"), "week_start")
        ),
        "just_changed": (previous_abs_change > 0).cast("double"),
        "odd_price": (previous_abs_change > _MAX_PRICE_CHANGE).cast("double"),
    }
    return (
        adaptive_join(
            adaptive_join(weekly_changes, station_features, ["cnpj", "week_start"]),
            market_features,
            ["produto", "week_start"],
        )
        .withColumns(features)
        .filter(col("changed").isNotNull())
        .select(*SERIES_KEY, "week_start", "changed", *_FEATURES)
    )


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def _smoothed_log_odds(n_changed: Column, n_examples: Column) -> Column:
    """Return the log-odds of a change, with add-one smoothing to stabilise short histories."""
    return zeroifnull(log((n_changed + 1) / (n_examples - n_changed + 1)))
