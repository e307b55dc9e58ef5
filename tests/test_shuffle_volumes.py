"""Test report shuffle volumes and that large blocks do not affect results. All rows are synthetic."""

import random
import re
from collections.abc import Callable
from datetime import date, timedelta
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, md5, substring

from forecourt.analytics.coordination import matching_price_pairs
from forecourt.analytics.summaries import weekly_city_prices
from forecourt.catalog import all_queries, equivalent_sql
from forecourt.operators.observations import clean_snapshot_rows
from forecourt.operators.serving_form import to_serving_rows
from forecourt.operators.totals import plan_block_shuffle
from forecourt.quality.snapshot import reconcile
from forecourt.session import (
    BYTES_PER_TASK_CONF,
    ROWS_PER_TASK_CONF,
    overriding,
    sorting_tasks,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    column,
    frame,
    raw_frame,
    served_frame,
)

QUERIES = all_queries()
N_STATIONS, N_DAYS = 60, 200
N_ROWS = N_STATIONS * N_DAYS


def collect_stage_metrics(spark, build_df: Callable[[], DataFrame]) -> list:
    """Return the metrics of every stage needed to build and collect a DataFrame."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert build_df().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return [
        store.lastStageAttempt(n) for n in {n for job in jobs for n in job.stageIds}
    ]


def check_against_sql(spark, folder, name: str, **tables: DataFrame) -> DataFrame:
    for table, df in tables.items():
        df.write.parquet(str(folder / f"{table}.parquet"))
    result_df = QUERIES[name](spark, str(folder))
    assert_matches_sql(result_df, folder, equivalent_sql(QUERIES[name]))
    return result_df


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> DataFrame:
    """Return daily prices in random order. Only the first two stations always match in price."""
    rng = random.Random(5)
    rows = [
        {
            "revenda": f"POSTO {station} LTDA",
            "cnpj_da_revenda": f"{station * 104_729:014d}",
            "municipio": f"CIDADE {station // 10}",
            "data_da_coleta": f"{date(2024, 1, 1) + timedelta(day):%d/%m/%Y}",
            "valor_de_venda": 5.0 if station < 2 else rng.randrange(5000, 7000) / 1000,
        }
        for station in range(N_STATIONS)
        for day in range(N_DAYS)
    ]
    rng.shuffle(rows)
    path = str(tmp_path_factory.mktemp("history") / "raw_prices.parquet")
    raw_frame(spark, rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(
    params=["250000", "160"], ids=["no block is large", "some blocks are large"]
)
def any_block_size(spark, request):
    with overriding(spark, {ROWS_PER_TASK_CONF: request.param}):
        yield


@pytest.mark.parametrize("n_small, n_partitions", [(100, 6), (1000, 24)])
def test_block_shuffle_scales_partitions_and_flags_large_blocks(
    spark, n_small, n_partitions
):
    blocks = [*[None, -1] * 100, *range(n_small)]
    df = frame(spark, [{"block": block} for block in blocks], "block int")
    with overriding(spark, {ROWS_PER_TASK_CONF: "100"}):
        is_large, planned_partitions = plan_block_shuffle(df, ["block"])
    large, small = (
        column(df.filter(condition), "block") for condition in (is_large, ~is_large)
    )
    assert planned_partitions == n_partitions
    assert large.count(None) == large.count(-1) == 100
    assert len(blocks) - len(large) == len(small) > 0.99 * n_small


def test_sorting_tasks_read_smaller_splits(spark):
    split_size_conf = "spark.sql.files.maxPartitionBytes"
    with overriding(spark, {BYTES_PER_TASK_CONF: "2000", split_size_conf: "1m"}):
        with sorting_tasks(spark):
            assert spark.conf.get(split_size_conf) == "500"
        assert spark.conf.get(split_size_conf) == "1m"


def test_unmatched_prices_are_shuffled_once(spark, history):
    stages = collect_stage_metrics(spark, lambda: matching_price_pairs(history))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.25 * N_ROWS
    assert sum(stage.shuffleReadRecords() for stage in stages) < 1.25 * N_ROWS


def test_price_pairs_span_market_sizes_and_ignore_invalid_rows(
    spark, tmp_path, any_block_size
):
    def make_rows(stations, days: range, **overrides) -> list[dict]:
        return [
            {"cnpj_da_revenda": station, "data_da_coleta": f"{day}/3/2025"} | overrides
            for station in stations
            for day in days
        ]

    rows = [
        *make_rows("12", range(1, 11)) * 5,
        *make_rows("12", range(11, 17), bairro=""),
        # Only a station's lowest price counts, so these four days overlap but the prices differ.
        *make_rows("12", range(17, 19)),
        *make_rows("12", range(19, 21), bairro=""),
        *make_rows("2", range(17, 19), valor_de_venda=4.0),
        *make_rows("2", range(19, 21), bairro="", valor_de_venda=4.0),
        *make_rows([None, "", "sem numero"], range(1, 26)),
    ]
    for name in ("estado_sigla", "municipio", "bairro", "produto", "valor_de_venda"):
        rows += make_rows("12", range(1, 26), **{name: None})
    pairs_df = check_against_sql(
        spark, tmp_path, "matching_price_pairs", raw_prices=raw_frame(spark, rows)
    )
    assert pairs_df.collect() == [
        ("1", "2", 20, 16, date(2025, 3, 1), date(2025, 3, 16))
    ]


def test_price_pairs_are_empty_for_empty_input(spark):
    assert matching_price_pairs(raw_frame(spark, [])).isEmpty()


def test_reconciliation_shuffle_bytes_per_row_are_bounded(spark, history):
    # Change names monthly so cardinality is too high to compress unless equal names are adjacent.
    name = md5(concat("cnpj_da_revenda", substring("data_da_coleta", 4, 7)))
    raw_df = history.withColumn("revenda", name)
    stages = collect_stage_metrics(
        spark, lambda: reconcile(raw_df, to_serving_rows(clean_snapshot_rows(raw_df)))
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 25 * 2 * N_ROWS


def test_duplicate_rows_are_aggregated_before_shuffle(spark):
    raw_df = raw_frame(spark, [{}] * 2000)
    served_df = served_frame(spark, [{}] * 1000)
    with overriding(spark, {ROWS_PER_TASK_CONF: "1000"}):
        stages = collect_stage_metrics(spark, lambda: reconcile(raw_df, served_df))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 50


def test_reconciliation_matches_nulls_and_duplicates(spark, tmp_path, any_block_size):
    raw, served = [{}] * 70, [{}] * 50
    for raw_col, served_col in [
        ("revenda", "revenda"),
        ("cnpj_da_revenda", "cnpj"),
        ("regiao_sigla", "regiao"),
        ("municipio", "cidade"),
        ("bandeira", "bandeira"),
    ]:
        raw += [{raw_col: None}] * 3 + [{raw_col: ""}]
        served += [{served_col: None}] * 2 + [{served_col: ""}] * 2
    raw += [{"bairro": None}, {"data_da_coleta": "31/2/2025"}, {"estado_sigla": "SPX"}]
    tables = {
        "raw_prices": raw_frame(spark, raw),
        "served_prices": served_frame(spark, served),
    }
    report_df = check_against_sql(
        spark, tmp_path, "reconcile_snapshot_with_serving", **tables
    )
    assert report_df.collect() == [("SP", date(2025, 3, 1), 90, 70, 65, 25, 5)]


@pytest.mark.parametrize("n_raw, n_served", [(0, 0), (2, 0), (0, 2)])
def test_reconciliation_with_an_empty_side(spark, n_raw, n_served):
    report_df = reconcile(
        raw_frame(spark, [{}] * n_raw), served_frame(spark, [{}] * n_served)
    )
    unmatched = ("SP", date(2025, 3, 1), n_raw, n_served, 0, n_raw, n_served)
    assert report_df.collect() == ([unmatched] if n_raw or n_served else [])


def test_weekly_shuffle_by_station_has_one_count_aggregate(history, capsys):
    weekly_city_prices(history).explain("formatted")
    station_exchange, _ = re.findall(
        r"\) Exchange\nInput (.*)", capsys.readouterr().out
    )
    assert station_exchange.count("count#") == 1


def test_weekly_prices_keep_null_cities_duplicates_and_unknown_stations(
    spark, tmp_path
):
    rows = [
        *[{}] * 3,
        *(
            {"cnpj_da_revenda": cnpj}
            for cnpj in (None, "", "sem numero", "00123456000190", "7")
        ),
        *(
            {"municipio": None, "cnpj_da_revenda": None, "valor_de_venda": p}
            for p in (4, 5, 6)
        ),
        {"municipio": ""},
        *(
            {"valor_de_venda": price}
            for price in (None, 0.0, float("nan"), float("inf"))
        ),
        *(
            {name: None}
            for name in ("estado_sigla", "bairro", "produto", "data_da_coleta")
        ),
    ]
    summary_df = check_against_sql(
        spark, tmp_path, "weekly_city_prices", raw_prices=raw_frame(spark, rows)
    )
    assert_same_rows(
        summary_df.select(
            "cidade", "n_prices", "n_stations", "mean_price", "stddev_price"
        ),
        [("SANTOS", 8, 2, 5.49, 0.0), (None, 3, 0, 5.0, 1.0), ("", 1, 1, 5.49, None)],
    )


def test_weekly_prices_are_empty_for_empty_input(spark):
    assert weekly_city_prices(raw_frame(spark, [])).isEmpty()
