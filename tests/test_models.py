"""Test the models for holdout accuracy, data leakage, and agreement with exact solutions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, when

from forecourt.models.anomalies import anomaly_scores, error_probabilities
from forecourt.models.changes import predict_changes
from forecourt.models.expected import filter_complete_keys
from forecourt.models.forecast import forecast_weekly_prices
from forecourt.models.imputation import impute_prices
from forecourt.models.levels import price_levels
from forecourt.models.linear import LinearModel, fit_least_squares, fit_logistic
from forecourt.models.segments import segment_stations
from forecourt.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    column,
    raw_frame,
    collect_sorted_rows,
    run_sql,
    served_frame,
)

TEST_MONDAY = date(2025, 1, 6)


@pytest.fixture(scope="module")
def served(spark, medium_data):
    return read_table(spark, medium_data, "served_prices")


@pytest.fixture(scope="module")
def other_future(served):
    """Return the served rows with altered prices and fewer stations from TEST_MONDAY onward."""
    is_past = col("data_coleta") < TEST_MONDAY
    price = when(is_past, col("valor_venda")).otherwise(col("id") % 7 + 1)
    filtered_df = served.where(is_past | (col("uf") < "M"))
    return filtered_df.withColumn("valor_venda", price.cast("decimal(10,3)"))


def assert_no_future_leakage(predictions_df, perturbed_df, keys, value_col):
    up_to_cutoff_df = perturbed_df.where(col("week_start") <= TEST_MONDAY)
    assert TEST_MONDAY in column(up_to_cutoff_df, "week_start")
    matched_df = predictions_df.join(up_to_cutoff_df, keys, "left_semi")
    assert_same_rows(
        matched_df.select(*keys, value_col),
        up_to_cutoff_df.select(*keys, value_col),
        1e-6,
    )


def test_forecast(served, other_future, medium_data):
    report = forecast_weekly_prices(served)
    expected_sql = """
        SELECT *, lag(actual) OVER (PARTITION BY uf, produto ORDER BY monday) AS previous
        FROM (SELECT uf, produto, date_trunc('week', data_coleta)::DATE AS monday,
                     median(valor_venda::DOUBLE) AS actual
              FROM served_prices WHERE valor_venda > 0 GROUP BY ALL)
        QUALIFY previous IS NOT NULL AND monday >= '2024-07-01'"""
    assert_same_rows(
        report.forecasts.drop("forecast_price"), run_sql(medium_data, expected_sql)
    )
    pdf = report.forecasts.toPandas()
    assert report.model_error == pytest.approx(
        abs(pdf.forecast_price - pdf.actual_price).mean()
    )
    assert (
        report.model.weights and report.model_error < 1.05 * report.previous_price_error
    )

    perturbed_df = forecast_weekly_prices(other_future).forecasts
    keys = ["uf", "produto", "week_start"]
    assert_no_future_leakage(report.forecasts, perturbed_df, keys, "forecast_price")


def test_change_prediction(served, other_future, medium_data):
    report = predict_changes(served)
    expected_sql = """
        WITH weeks AS (
            SELECT cnpj, produto, date_trunc('week', data_coleta)::DATE AS monday,
                   arg_max(valor_venda, (data_coleta, id)) AS price
            FROM served_prices WHERE valor_venda > 0 AND cnpj <> '' GROUP BY ALL)
        SELECT cnpj, produto, a.monday, a.price <> b.price
        FROM weeks a JOIN weeks b USING (cnpj, produto)
        WHERE a.monday = b.monday + 7 AND a.monday >= '2024-07-01'"""
    assert_same_rows(
        report.predictions.drop("change_probability"),
        run_sql(medium_data, expected_sql),
    )
    pdf = report.predictions.toPandas()
    scores = pdf.change_probability.to_numpy()
    concordance = np.sign(np.subtract.outer(scores[pdf.changed], scores[~pdf.changed]))
    assert report.area_under_roc == pytest.approx((concordance.mean() + 1) / 2)
    assert report.area_under_roc > 0.72

    perturbed_df = predict_changes(other_future).predictions
    keys = ["cnpj", "produto", "week_start"]
    assert_no_future_leakage(
        report.predictions, perturbed_df, keys, "change_probability"
    )


def test_predictions_without_training_data(spark):
    served = served_frame(
        spark, [{}, {"data_coleta": date(2025, 3, 10), "valor_venda": 6}]
    )
    assert column(forecast_weekly_prices(served).forecasts, "forecast_price") == [5.49]
    assert column(predict_changes(served).predictions, "change_probability") == [0.5]


def test_imputation_beats_baseline_without_holdout_leakage(spark, medium_data):
    raw_df = read_table(spark, medium_data, "raw_prices")
    report = impute_prices(raw_df)
    pdf = report.estimates.toPandas()
    assert (
        pdf.actual_price.isna() | pdf.data_coleta.map(lambda day: day.day == 15)
    ).all()
    assert pdf.actual_price.count() > 500 and (pdf.estimated_price > 0).all()
    error = abs(pdf.estimated_price - pdf.actual_price).median()
    assert (
        report.model_error == pytest.approx(error) and error < report.baseline_error / 2
    )

    factor = when(col("data_da_coleta").startswith("15/"), 1.3).otherwise(1)
    perturbed = impute_prices(
        raw_df.withColumn("valor_de_venda", col("valor_de_venda") * factor)
    )
    assert_same_rows(
        perturbed.estimates.drop("actual_price"), report.estimates.drop("actual_price")
    )


def test_imputation_falls_back_to_available_prices(spark):
    unpriced = {
        "produto": "GNV",
        "cnpj_da_revenda": "1",
        "valor_de_venda": float("inf"),
    }
    held_out = {"data_da_coleta": "15/8/2021"}
    one_price_df = impute_prices(raw_frame(spark, [unpriced, held_out, {}])).estimates
    assert column(one_price_df, "estimated_price") == pytest.approx([5.49, 5.49])
    no_price_df = impute_prices(raw_frame(spark, [unpriced, held_out])).estimates
    assert column(no_price_df, "estimated_price") == [None, None]


def test_injected_typos_rank_high_in_review_queue(spark, medium_data):
    # Inject synthetic typos by raising one price in 500 by just over 20%.
    raw_df = read_table(spark, medium_data, "raw_prices")
    is_injected = (
        pmod(F.hash("cnpj_da_revenda", "produto", "data_da_coleta"), lit(500)) == 0
    )
    price = col("valor_de_venda")
    typo = F.round(price * 1.2, 2) + 0.00001
    raw_df = raw_df.withColumn(
        "valor_de_venda", when(is_injected, typo).otherwise(price)
    )
    pdf = anomaly_scores(raw_df).toPandas().sort_values("review_rank")
    assert (
        len(pdf)
        == filter_complete_keys(raw_df).dropna().drop("town").distinct().count()
    )
    queue = pdf[pdf.anomaly_score >= 4]
    assert list(pdf.review_rank.dropna()) == list(range(1, len(queue) + 1))
    assert queue.anomaly_score.is_monotonic_decreasing
    typos = pdf[(pdf.valor_venda * 100_000).round() % 10 == 1]
    assert len(typos) > 50 and typos.looks_plausible.mean() > 0.9
    assert (typos.review_rank <= len(pdf) / 100).mean() > 0.9


def test_error_probabilities_agree_with_held_out_receipts(spark, medium_data):
    tables = (
        read_table(spark, medium_data, name) for name in ("raw_prices", "pump_receipts")
    )
    report = error_probabilities(*tables)
    held_out_df = report.prices.where(
        "is_wrong IS NOT NULL AND data_coleta >= '2024-07-01'"
    )
    n_wrong, n_expected = held_out_df.agg(
        count_if("is_wrong"), F.sum("error_probability")
    ).first()
    assert n_wrong > 10 and n_expected == pytest.approx(n_wrong, rel=0.5)
    assert report.area_under_roc > 0.8


def test_station_segmentation(served, medium_data):
    result_df = segment_stations(served)
    expected_sql = """
        SELECT cnpj, median(r), quantile_cont(r, 0.75) / quantile_cont(r, 0.25)
        FROM (SELECT cnpj, valor_venda::DOUBLE / median(valor_venda::DOUBLE)
                     OVER (PARTITION BY uf, produto, date_trunc('month', data_coleta)) AS r
              FROM served_prices WHERE valor_venda > 0 AND cnpj <> '')
        GROUP BY cnpj HAVING count(*) >= 20"""
    assert_same_rows(result_df.drop("segment"), run_sql(medium_data, expected_sql))

    pdf = result_df.toPandas()
    points = pdf[["price_level", "price_spread"]]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(pdf.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.price_level.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.95
    assert distances[pdf.index, pdf.segment].sum() <= (points**2).sum().sum() / 2


def test_identical_stations_share_one_segment(spark):
    served = served_frame(spark, [{"cnpj": str(n % 3)} for n in range(59)])
    assert collect_sorted_rows(segment_stations(served)) == [
        ("0", 1.0, 1.0, 0),
        ("1", 1.0, 1.0, 0),
    ]


def test_price_levels_match_dense_least_squares(served, medium_data):
    panel = """
        SELECT cnpj, date_trunc('month', data_coleta) AS month, ln(median(valor_venda::DOUBLE)) AS y
        FROM served_prices WHERE valor_venda > 0 AND cnpj <> '' AND produto = 'GASOLINA'
        GROUP BY ALL"""
    panel = run_sql(medium_data, panel).to_pandas()
    stations = pd.get_dummies(panel.cnpj)
    design_matrix = np.hstack([stations, pd.get_dummies(panel.month)]).astype(float)
    effects = np.linalg.lstsq(design_matrix, panel.y)[0][: stations.shape[1]]
    levels = np.exp(effects - effects.mean())
    expected = zip(stations.columns, stations.sum().tolist(), levels.tolist())
    assert_same_rows(price_levels(served), expected)


def test_price_levels_are_centred_per_connected_component(spark, at_any_scale):
    panel = [
        ("a", 1, 4),
        ("b", 1, 8),
        ("b", 2, 80),
        ("c", 2, 160),
        ("x", 7, 1),
        ("y", 7, 9),
    ]
    rows = [
        {"cnpj": station, "data_coleta": date(2024, month, 1), "valor_venda": price}
        for station, month, price in [*panel, ("z", 9, 5), ("z", 10, 6)]
    ]
    connected = [("a", 1, 0.5), ("b", 2, 1.0), ("c", 1, 2.0)]
    disconnected = [("x", 1, 1 / 3), ("y", 1, 3.0), ("z", 2, 1.0)]
    assert_same_rows(price_levels(served_frame(spark, rows)), connected + disconnected)


def test_price_levels_on_long_chain_of_overlapping_months(spark):
    # Adjacent stations overlap in one month, so their level ratio equals that month's price ratio.
    prices = np.random.default_rng(0).uniform(5, 6, (3_000, 2)).round(3)
    month_starts = [
        date(1800 + month // 12, month % 12 + 1, 1) for month in range(3_001)
    ]
    rows = [
        {"cnpj": str(n), "data_coleta": month_starts[month], "valor_venda": price}
        for n, station_prices in enumerate(prices.tolist())
        for month, price in enumerate(station_prices, n)
    ]
    effects = np.cumsum([0, *np.log(prices[1:, 0] / prices[:-1, 1])])
    expected = [
        (str(n), 2, level) for n, level in enumerate(np.exp(effects - effects.mean()))
    ]
    assert_same_rows(price_levels(served_frame(spark, rows)), expected, tolerance=1e-6)


def test_linear_models_fit_on_fifty_rows(spark, caplog):
    train_df = spark.range(50).selectExpr("id / 10 - 2.45 AS x", "0.0 AS constant")
    default_model = LinearModel({"constant": 1.0})
    features = ["x", "constant"]
    model = fit_least_squares(train_df, features, 3 * col("x"), default_model)
    assert 2 < model.weights["x"] < 3 and model.weights["constant"] == 1
    assert (
        fit_logistic(train_df, features, col("x") > 0, default_model).weights["x"] > 0.5
    )
    assert not caplog.records
    assert fit_logistic(train_df, features, lit(True), default_model) == default_model
    assert "default weights stand" in caplog.text
