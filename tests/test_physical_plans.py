"""Test physical plan properties that affect performance at scale but do not show in results."""

import re

import pytest

from forecourt.catalog import all_queries
from forecourt.sources.tables import read_table
from forecourt.storage.snapshot import read_snapshot, write_snapshot

QUERIES = all_queries()


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_is_one_pruned_scan_without_shuffle_or_python_udfs(
    spark, small_data, explain
):
    plan = explain(QUERIES["clean_snapshot"](spark, small_data))
    assert set(operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }
    assert "IsNotNull(estado_sigla)" in plan and "IsNotNull(bairro)" in plan
    assert "nome_da_rua" not in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("null_profile", 1),
        ("distinct_categories", 1),
        ("resale_margins", 1),
        ("approx_common_prices", 1),
        ("monthly_price_inflation", 2),
        ("ethanol_gasoline_parity", 2),
        ("station_price_spells", 2),
        ("weekly_price_panel", 2),
    ],
)
def test_report_has_one_scan_and_expected_shuffle_count(
    spark, small_data, explain, name, n_shuffles
):
    plan_nodes = operators(explain(QUERIES[name](spark, small_data)))
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, n_shuffles)


def test_cheapest_stations_applies_group_limit_before_shuffle(
    spark, small_data, explain
):
    plan_nodes = operators(explain(QUERIES["cheapest_stations"](spark, small_data)))
    assert plan_nodes.count("WindowGroupLimit") == 2


def test_period_filter_prunes_snapshot_partitions(spark, small_data, tmp_path, explain):
    write_snapshot(read_table(spark, small_data, "raw_prices"), str(tmp_path))
    plan = explain(read_snapshot(spark, str(tmp_path)).filter("ano_ref = 2024"))
    assert re.search(r"PartitionFilters: .*ano_ref#\d+ = 2024", plan)
