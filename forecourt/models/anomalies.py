"""Detect likely data entry errors: prices that deviate from a station's history and neighbours."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log, log1p, when

from forecourt.models.changes import area_under_roc
from forecourt.models.expected import (
    KEY,
    PLAUSIBILITY_THRESHOLD,
    filter_complete_keys,
    expected_prices,
)
from forecourt.models.forecast import TEST_FROM
from forecourt.models.linear import LinearModel, fit_logistic
from forecourt.operators.cleaning import with_column_no_pushdown
from forecourt.operators.joins import adaptive_join
from forecourt.operators.ordering import running_count
from forecourt.quality.receipts import with_receipts
from forecourt.session import small_tasks
from forecourt.storage.scratch import COMPRESSION_OPTIONS, materialize

# Lower bound on a product's mean absolute error, in log space.
_MIN_ERROR = 0.002

# Predicts a probability of 0.5 at an anomaly score of about 11.
_FALLBACK_MODEL = LinearModel({"surprise": 2.0}, intercept=-5.0)


def anomaly_scores(raw: DataFrame, review_from: float = 4.0) -> DataFrame:
    """Compute an anomaly score for each distinct positive price of an observation.

    ``anomaly_score`` is the absolute log error against ``expected_price``, divided by the product's
    mean error. Scores of at least ``review_from`` get a ``review_rank``, with 1 the highest score.
    ``looks_plausible`` flags prices that would pass a fixed range check.
    """
    with small_tasks(raw.sparkSession, raw):
        prices = _join_expected_prices(filter_complete_keys(raw))
    abs_log_error = F.abs(log("valor_venda") - log("estimated_price"))
    is_plausible = F.abs(log("valor_venda") - col("level")) <= PLAUSIBILITY_THRESHOLD
    mean_error = greatest(avg(when(is_plausible, abs_log_error)), lit(_MIN_ERROR))
    error_scales = prices.groupBy("produto").agg(mean_error.alias("usual_error"))
    with_scales = adaptive_join(prices, error_scales, ["produto"])
    scored = with_column_no_pushdown(
        with_scales, "anomaly_score", abs_log_error / col("usual_error")
    ).select(
        *KEY,
        "valor_venda",
        col("estimated_price").alias("expected_price"),
        is_plausible.alias("looks_plausible"),
        "anomaly_score",
    )

    score = col("anomaly_score")
    flagged = scored.filter(score >= review_from).withColumns(
        {"queue": lit(0), "calm": -score}
    )
    ranked = running_count(flagged, ["queue"], ["calm", *KEY, "valor_venda"])
    return ranked.select(
        *scored.columns, col("n_through").alias("review_rank")
    ).unionByName(scored.filter(score < review_from), allowMissingColumns=True)


@dataclass(frozen=True)
class ErrorReport:
    """The error model and its predictions. ``area_under_roc`` is measured on held-out receipts."""

    model: LinearModel
    area_under_roc: float | None
    prices: DataFrame


def error_probabilities(
    raw: DataFrame, receipts: DataFrame, test_from: date = TEST_FROM
) -> ErrorReport:
    """Calibrate each ``anomaly_score`` into an ``error_probability``, using receipts as labels.

    The model is trained on receipts before ``test_from`` and also scores the many prices without a
    receipt. ``is_wrong`` is the label from a price's own receipt and is never used as a feature.
    """
    with small_tasks(raw.sparkSession, raw, receipts):
        scored = anomaly_scores(raw, review_from=float("inf"))
        labelled = with_receipts(
            scored.drop("looks_plausible", "review_rank"), receipts
        )
        materialized = materialize(
            labelled.drop("receipt_price"), "checked", COMPRESSION_OPTIONS
        ).frame
    prices = materialized.withColumn("surprise", log1p("anomaly_score"))
    is_training = col("data_coleta") < test_from
    is_wrong = col("is_wrong")
    train_df = prices.filter(is_training & is_wrong.isNotNull())
    model = fit_logistic(train_df, ["surprise"], is_wrong, default=_FALLBACK_MODEL)
    predictions = prices.select(
        *(*KEY, "valor_venda", "expected_price", "anomaly_score", "is_wrong"),
        model.probability().alias("error_probability"),
    )
    test_df = predictions.filter(~is_training & is_wrong.isNotNull())
    auc = area_under_roc(test_df, "error_probability", "is_wrong")
    return ErrorReport(model, auc, predictions)


def _join_expected_prices(df: DataFrame) -> DataFrame:
    """Attach the expected price to each distinct price of an observation.

    Few observations have prices other than their lowest, so only those extra prices are joined.
    """
    non_null_prices = df.filter(col("valor_venda").isNotNull())
    _, expected, other_prices = expected_prices(non_null_prices, lit(False))
    columns = [*KEY, "estimated_price", "level"]
    joined_prices = adaptive_join(
        other_prices, expected.filter("has_other_prices").select(columns), KEY
    )
    lowest_prices = expected.select(*columns, col("actual_price").alias("valor_venda"))
    return lowest_prices.unionByName(materialize(joined_prices, "other-prices").frame)
