"""Compare sketch estimates and the audit sample with exact values computed in pandas."""

import math

import pytest

from forecourt.analytics import queries as analytics
from forecourt.operators.observations import (
    clean_snapshot_rows,
    get_valid_price_rows,
    with_station,
)
from forecourt.quality.served import audit_sample
from forecourt.sources.tables import read_table
from tests.helpers import collect_sorted_rows, served_frame


def test_station_counts_are_within_five_percent(spark, medium_data):
    pdf = with_station(
        clean_snapshot_rows(read_table(spark, medium_data, "raw_prices"))
    ).toPandas()
    pdf["month"] = [day.year * 12 + day.month for day in pdf.data_coleta]
    estimates = analytics.approx_station_counts(spark, medium_data).collect()
    assert len(estimates) == pdf.groupby(["uf", "month"]).ngroups
    state_groups = dict(list(pdf.groupby("uf")))
    for row in estimates:
        state_pdf = state_groups[row.uf]
        months_ago = row.month_start.year * 12 + row.month_start.month - state_pdf.month
        assert row.n_rows == (months_ago == 0).sum()
        for estimate, window_months in (
            (row.stations_month, 1),
            (row.stations_12_months, 12),
        ):
            exact = state_pdf.cnpj[months_ago.between(0, window_months - 1)].nunique()
            assert abs(estimate - exact) <= max(2, exact * 0.05)


def test_quantile_rank_error_is_within_tolerance(spark, odd_data):
    pdf = (
        get_valid_price_rows(read_table(spark, odd_data, "raw_prices"))
        .toArrow()
        .to_pandas()
    )
    groups = pdf.groupby(
        ["produto", pdf.data_coleta.map(lambda day: day.year)]
    ).valor_venda
    estimates = analytics.approx_price_quantiles(spark, odd_data).collect()
    assert len(estimates) == groups.ngroups
    for product, year, n, *quantiles in estimates:
        prices = groups.get_group((product, year))
        assert (
            n == len(prices)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(prices)
        )
        for q, value in zip((0.01, 0.25, 0.5, 0.75, 0.99), quantiles, strict=True):
            assert (prices < value).sum() <= (q + 0.001) * n + 1
            assert (prices <= value).sum() >= (q - 0.001) * n - 1


def test_finds_frequent_prices_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    frequencies = {5.99: 3000, 5.49: 300, 5.19: 149, 0: 5000}
    prices = [price for price, n in frequencies.items() for _ in range(n)]
    prices += [10 + n / 1000 for n in range(26_551)]
    serving_df = served_frame(spark, ({"valor_venda": price} for price in prices))
    serving_df.repartition(4).write.parquet(str(tmp_path / "served_prices.parquet"))
    estimates = analytics.approx_common_prices(spark, str(tmp_path)).collect()
    assert sorted(float(row.valor_venda) for row in estimates) == [5.49, 5.99]
    for row in estimates:
        assert row.n_prices == 30_000
        assert abs(row.estimated_rows - frequencies[float(row.valor_venda)]) <= 150


@pytest.fixture
def strata(spark):
    sizes = {"SP": 12_001, "RJ": 100, "AC": 1}
    return sizes, served_frame(
        spark, ({"uf": uf} for uf, n in sizes.items() for _ in range(n))
    )


def test_sample_has_exact_size_per_stratum_and_is_spread_across_ids(
    strata, at_any_scale
):
    sizes, serving_df = strata
    sample_pdf = audit_sample(serving_df).toPandas().sort_values("id")
    for uf, n in sizes.items():
        stratum_pdf = sample_pdf[sample_pdf.uf == uf]
        assert list(stratum_pdf.draw_no) == list(range(1, math.ceil(n / 100) + 1))
        assert set(stratum_pdf.n_stratum) == {n} and stratum_pdf.id.is_unique
    assert 0.35 < (sample_pdf[sample_pdf.uf == "SP"].id <= 6000).mean() < 0.65


def test_sample_depends_on_seed_but_not_partitioning(strata):
    _, serving_df = strata
    sample = collect_sorted_rows(audit_sample(serving_df))
    assert collect_sorted_rows(audit_sample(serving_df.repartition(3))) == sample
    assert collect_sorted_rows(audit_sample(serving_df, seed=1)) != sample
