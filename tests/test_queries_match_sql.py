"""Check every query that has an SQL equivalent against DuckDB, on sample and edge-case rows."""

import pytest

from forecourt.catalog import all_queries, equivalent_sql
from forecourt.session import overriding
from tests.helpers import assert_matches_sql

QUERIES = all_queries()

# Queries that switch to a different plan when their input is large or skewed.
SIZE_DEPENDENT = [
    "brand_price_premium",
    "city_spelling_variants",
    "load_missing_rows",
    "matching_price_pairs",
    "price_outliers",
    "recover_missing_locations",
    "similar_station_names",
    "state_price_percentiles",
    "station_lineage",
    "stream_parity_pairs",
    "stream_price_jumps",
    "upsert_price_corrections",
]


def check(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, equivalent_sql(QUERIES[name])
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if equivalent_sql(QUERIES[name])]
)
def test_query_matches_sql(spark, odd_data, name):
    check(spark, odd_data, name)


@pytest.mark.parametrize("name", ["clean_snapshot", "conform_for_load"])
def test_strict_query_matches_sql_on_valid_input(spark, small_data, name):
    check(spark, small_data, name)
    assert not QUERIES[name](spark, small_data).isEmpty()


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_plan_matches_sql(spark, odd_data, as_if_huge, name):
    check(spark, odd_data, name)


@pytest.mark.parametrize("name", ["clean_with_quarantine", "stream_weekly_prices"])
def test_result_does_not_depend_on_session_settings(spark, odd_data, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
    }
    with overriding(spark, conf_overrides):
        check(spark, odd_data, name)
