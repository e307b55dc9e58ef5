"""Tests for the shuffle and storage footprint of the price models, using synthetic rows."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_add, date_format, lit, pmod, udf

from forecourt.models import anomalies, imputation
from forecourt.models.expected import filter_complete_keys, expected_prices
from forecourt.operators.totals import with_totals
from forecourt.quality.receipts import with_receipts
from forecourt.storage.scratch import scratch_path, scratch_scope
from tests.helpers import assert_same_rows, column, frame, raw_frame


def test_totals_handle_skew_null_keys_and_duplicates(spark, at_any_scale):
    group_sizes = {1: 40, None: 30, 2: 3}
    rows = [
        (a, n % 2 or None, n % 5)
        for a, size in group_sizes.items()
        for n in range(size)
    ]
    df = frame(spark, [dict(zip("abv", row)) for row in rows], "a int, b int, v int")
    expected = [
        (*row, sum(other[2] for other in rows if other[:2] == row[:2])) for row in rows
    ]
    aggregations = {"total": F.sum("v")}
    assert_same_rows(with_totals(df, ["a"], [col("b") + 1], aggregations), expected)
    assert_same_rows(
        with_totals(df, ["a"], ["b"], aggregations, [*"abv", "total"]), set(expected)
    )


def test_receipts_are_matched_to_prices_in_one_shuffle(spark, capsys):
    key_schema = "cnpj string, produto string, data_coleta date"
    day = date(2025, 3, 3)

    def make_price_df(price_col: str, rows: list[tuple]):
        defaults = {"produto": "GNV", "data_coleta": day}
        records = [defaults | {"cnpj": cnpj, price_col: value} for cnpj, value in rows]
        return frame(spark, records, f"{key_schema}, {price_col} double")

    prices_df = make_price_df(
        "valor_venda", [(cnpj, 5.0) for cnpj in ("1", "1", "2", "3", "4", None)]
    )
    receipts = [
        ("1", 5.0),
        ("1", 5.0),
        ("2", 6.0),
        ("3", 5.0),
        ("3", 6.0),
        ("4", 0.0),
        (None, 5.0),
    ]
    result_df = with_receipts(prices_df, make_price_df("valor_recibo", receipts))
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        result_df.select("cnpj", "is_wrong"),
        [
            ("1", False),
            ("1", False),
            ("2", True),
            ("3", None),
            ("4", None),
            (None, None),
        ],
    )


def test_expected_prices_returns_minimum_and_other_distinct_prices(spark, at_any_scale):
    raw_df = raw_frame(
        spark, [{"valor_de_venda": price} for price in (6.0, 5.0, 7.0, None) * 4]
    )
    result = expected_prices(filter_complete_keys(raw_df), lit(False))
    observations_df = result.observations.select("actual_price", "has_other_prices")
    assert_same_rows(observations_df, [(5.0, True)])
    assert sorted(column(result.other_prices, "valor_venda")) == [6.0, 7.0]


@pytest.mark.parametrize("model", [anomalies.anomaly_scores, imputation.impute_prices])
def test_model_scratch_bytes_per_observation_are_bounded(spark, model):
    n_rows, row_id = 30_000, col("id")
    day = date_add(lit(date(2022, 1, 3)), (row_id / 200).cast("int") * 7)
    generated_cols = {
        "cnpj_da_revenda": (row_id % 200).cast("string"),
        "municipio": (row_id % 40).cast("string"),
        "data_da_coleta": date_format(day, "dd/MM/yyyy"),
        "valor_de_venda": 5 + pmod(F.hash(row_id), lit(50)) / 100,
    }
    defaults_df = broadcast(raw_frame(spark, [{}]))
    with scratch_scope(spark):
        model(spark.range(n_rows).crossJoin(defaults_df).withColumns(generated_cols))
        scratch_dir = Path(urlparse(scratch_path(spark, "unused")).path).parent
        n_bytes = sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet"))
    assert 0 < n_bytes / n_rows < 42


def test_anomaly_scores_materialize_observation_history_once(spark):
    raw_df = raw_frame(
        spark, [{"data_da_coleta": f"{day}/03/2025"} for day in (3, 10, 17)]
    )
    with scratch_scope(spark):
        assert anomalies.anomaly_scores(raw_df).count() == 3
        scratch_dir = Path(urlparse(scratch_path(spark, "unused")).path).parent
        file_metadata = [
            pq.read_metadata(file) for file in scratch_dir.rglob("*.parquet")
        ]
    assert (
        sum(meta.num_rows for meta in file_metadata if "usual" in meta.schema.names)
        == 3
    )


def test_totals_evaluate_input_once_given_separate_skew_detection_input(
    spark, at_any_scale
):
    n_udf_calls = spark.sparkContext.accumulator(0)

    @udf("int", useArrow=False)
    def count_calls(key):
        n_udf_calls.add(1)
        return 1

    keys_df = frame(spark, [{"a": 1}] * 40 + [{"a": None}] * 2, "a int")
    input_df = keys_df.withColumn("v", count_calls("a"))
    totals_df = with_totals(input_df, ["a"], [], {"total": F.sum("v")}, census=keys_df)
    assert_same_rows(totals_df, [(1, 1, 40)] * 40 + [(None, 1, 2)] * 2)
    assert n_udf_calls.value == 42
