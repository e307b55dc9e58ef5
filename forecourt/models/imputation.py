"""Impute prices for observations that have no valid price."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth

from forecourt.models.expected import KEY, filter_complete_keys, expected_prices
from forecourt.models.linear import LinearModel
from forecourt.operators.quantiles import exact_quantiles
from forecourt.session import small_tasks


@dataclass(frozen=True)
class ImputationReport:
    """Imputed prices, with the median absolute error on the holdout set.

    The baseline is the median training price of the same product and month.
    """

    model: LinearModel
    model_error: float | None
    baseline_error: float | None
    estimates: DataFrame


def impute_prices(raw: DataFrame, held_out_day: int = 15) -> ImputationReport:
    """Impute missing prices, plus those of one day per month held out for evaluation."""
    is_held_out = dayofmonth("data_coleta") == held_out_day
    actual = col("actual_price")
    with small_tasks(raw.sparkSession, raw):
        model, expected_df, _ = expected_prices(filter_complete_keys(raw), is_held_out)
    estimates = expected_df.filter(is_held_out | actual.isNull())

    predictions = estimates.filter(col("baseline").isNotNull()).unpivot(
        "actual_price", ["estimated_price", "baseline"], "method", "guess"
    )
    absolute_errors = predictions.withColumn("miss", F.abs(col("guess") - actual))
    median_errors = exact_quantiles(absolute_errors, ["method"], "miss", {"error": 0.5})
    error_by_method = dict(median_errors.select("method", "error").collect())
    return ImputationReport(
        model,
        error_by_method.get("estimated_price"),
        error_by_method.get("baseline"),
        estimates.select(*KEY, actual, "estimated_price"),
    )
