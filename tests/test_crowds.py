"""Data skew tests, using groups so large that a full pairwise self-join would not finish."""

import random
from datetime import date

from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from forecourt.analytics import queries
from forecourt.analytics.coordination import matching_price_pairs
from forecourt.analytics.linkage import lineages
from forecourt.catalog import equivalent_sql
from tests.helpers import raw_frame, collect_sorted_rows, run_sql

N_SKEWED_STATIONS = 100_000


def replicate_across_stations(df, n_stations=N_SKEWED_STATIONS):
    """Replicate each row for `n_stations` stations with distinct CNPJs."""
    station_id = explode(sequence(lit(10**13), lit(10**13 + n_stations - 1)))
    replicated_df = df.repartition(8).withColumn("cnpj_da_revenda", station_id)
    return replicated_df.withColumn(
        "cnpj_da_revenda", col("cnpj_da_revenda").cast("string")
    )


def test_finds_coordinated_pair_in_skewed_group_of_partial_matches(spark):
    days = [
        {"data_da_coleta": f"{day}/3/2025", "cep": str(day)} for day in range(1, 26)
    ]
    pair_df = raw_frame(
        spark, [day | {"cnpj_da_revenda": cnpj} for day in days for cnpj in "12"]
    )
    unique_price = when(
        col("cep").cast("int") > 16, col("cnpj_da_revenda").cast("double")
    )
    skewed_df = replicate_across_stations(raw_frame(spark, days), 50_000).withColumn(
        "valor_de_venda", coalesce(unique_price, "valor_de_venda")
    )
    result_df = matching_price_pairs(pair_df.unionByName(skewed_df))
    assert collect_sorted_rows(result_df) == [
        ("1", "2", 25, 25, date(2025, 3, 1), date(2025, 3, 25))
    ]


def test_pairs_within_and_across_equivalence_classes_match_naive_join(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(3)
    price_histories = [
        rng.choices([5.0, 6.0, 7.0, None], [24, 2, 1, 1], k=25) for _ in range(14)
    ]
    rows = [
        {
            "cnpj_da_revenda": str(n),
            "data_da_coleta": f"{day}/3/2025",
            "valor_de_venda": price,
        }
        for n, history in enumerate(rng.choices(price_histories, k=24))
        for day, price in enumerate(history, 1)
    ]
    raw_frame(spark, rows).write.parquet(str(tmp_path / "raw_prices.parquet"))
    expected = run_sql(tmp_path, equivalent_sql(queries.matching_price_pairs))
    assert 30 < len(expected) < 24 * 23 / 2
    assert collect_sorted_rows(
        queries.matching_price_pairs(spark, str(tmp_path))
    ) == collect_sorted_rows(expected)


def test_skewed_address_group_forms_single_lineage(spark):
    skewed_df = replicate_across_stations(
        raw_frame(spark, [{"nome_da_rua": "RUA A", "numero_rua": "1"}])
    )
    sizes_df = lineages(skewed_df).groupBy("lineage", "n_members").count()
    assert collect_sorted_rows(sizes_df) == [
        (str(10**13), N_SKEWED_STATIONS, N_SKEWED_STATIONS)
    ]
