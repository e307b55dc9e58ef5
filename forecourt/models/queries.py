"""Run the models on the tables in a data directory and log their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import anomalies, changes, forecast, imputation, levels, segments
from forecourt.sources.tables import read_table

log = logging.getLogger(__name__)


def forecast_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual weekly prices per state and product, from July 2024 on."""
    report = forecast.forecast_weekly_prices(
        read_table(spark, data_dir, "served_prices")
    )
    log.info(
        "Mean absolute error: %s for the forecast, %s for repeating the previous price",
        report.model_error,
        report.previous_price_error,
    )
    return report.forecasts


def predict_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price change probability per station, product and week, from July 2024 on."""
    report = changes.predict_changes(read_table(spark, data_dir, "served_prices"))
    log.info("Area under the ROC curve: %s", report.area_under_roc)
    return report.predictions


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices and those held out for evaluation."""
    report = imputation.impute_prices(read_table(spark, data_dir, "raw_prices"))
    log.info(
        "Median absolute error: %s for the estimates, %s for the product's monthly median",
        report.model_error,
        report.baseline_error,
    )
    return report.estimates


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each reported price and rank likely entry errors for review."""
    return anomalies.anomaly_scores(read_table(spark, data_dir, "raw_prices"))


def entry_error_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reported price's entry error probability, calibrated on pump receipts."""
    raw_df = read_table(spark, data_dir, "raw_prices")
    report = anomalies.error_probabilities(
        raw_df, read_table(spark, data_dir, "pump_receipts")
    )
    log.info("Area under the ROC curve: %s", report.area_under_roc)
    return report.prices


def station_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four pricing segments, from cheapest to most expensive."""
    return segments.segment_stations(read_table(spark, data_dir, "served_prices"))


def station_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's gasoline price level, controlling for when it was surveyed."""
    return levels.price_levels(read_table(spark, data_dir, "served_prices"))
