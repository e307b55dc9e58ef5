"""Tests for incremental loads that preserve existing ids and keys. All test data is synthetic."""

from unittest.mock import patch

import pytest

from forecourt.plans.mart import DIMENSIONS, FACTS, MartReport, load_mart, read_mart
from forecourt.plans.queries import build_price_mart
from forecourt.plans.sync import sync_archives
from forecourt.schema import SERVING_COLUMNS
from forecourt.storage.serving import LineageServingTable
from forecourt.storage.store import Changes, TableStore
from tests.helpers import (
    archive_frame,
    column,
    collect_sorted_rows,
    run_sql,
    served_frame,
    make_zip,
)


def issue(*prices: str, **labels) -> dict:
    header = "Estado - Sigla;Bairro;Produto;Data da Coleta;Valor de Venda"
    lines = [header, *(f"SP;CENTRO;GNV;1/3/2024;{price}" for price in prices)]
    return {"zip_bytes": make_zip("\n".join(lines)), **labels}


def patch_append_failure(table_name: str):
    original_append = Changes.append

    def append_or_fail(changes, name, *args):
        n_rows = original_append(changes, name, *args)
        if name == table_name:
            raise KeyboardInterrupt
        return n_rows

    return patch.object(Changes, "append", append_or_fail)


def test_reissue_syncs_only_changed_rows(spark, tmp_path):
    target = LineageServingTable(spark, str(tmp_path))
    originals_df = archive_frame(spark, [issue("1", "1", "2"), issue("2")])
    sync_archives(originals_df, target)
    before = set(collect_sorted_rows(target.traced()))

    changed = issue("1", "3", "3", "5.49", "", archive_id=1)
    reissues_df = archive_frame(
        spark, [changed, {"zip_bytes": b"?", "archive_id": 2}], reissues=True
    )
    with patch_append_failure("origins"), pytest.raises(KeyboardInterrupt):
        sync_archives(reissues_df, target)
    assert (
        set(collect_sorted_rows(LineageServingTable(spark, str(tmp_path)).traced()))
        == before
    )

    report = sync_archives(reissues_df, target)
    assert (report.n_left_out, report.n_kept, report.n_inserted, report.n_deleted) == (
        2,
        1,
        2,
        2,
    )
    assert column(report.damaged, "archive_id") == [2]
    after = set(collect_sorted_rows(target.traced()))
    assert before - after == set(collect_sorted_rows(report.deleted))
    assert min(after - before)[0] > max(before)[0]
    assert sorted(column(target.read(), "valor_venda")) == [1, 2, 3, 3]

    assert [
        sync_archives(df, target).n_archives for df in (reissues_df, originals_df)
    ] == [0, 0]
    assert set(collect_sorted_rows(target.traced())) == after


def test_mart_load_is_incremental_and_atomic(spark, tmp_path):
    path = str(tmp_path)
    rows = [{"cnpj": None}, {"cnpj": ""}, {"cnpj": None, "produto": "GNV"}]
    first_report = load_mart(served_frame(spark, rows[:2]), path)
    assert first_report == MartReport(2, {"station": 2, "place": 1, "product": 1})
    before = collect_sorted_rows(read_mart(spark, path))
    with patch_append_failure(FACTS), pytest.raises(KeyboardInterrupt):
        load_mart(served_frame(spark, rows), path)

    second_report = load_mart(served_frame(spark, rows), path)
    assert second_report == MartReport(1, {"station": 0, "place": 0, "product": 1})
    assert set(before) < set(collect_sorted_rows(read_mart(spark, path)))
    assert load_mart(served_frame(spark, rows), path).n_facts == 0
    assert TableStore(spark, path).commit_no == 2


def test_mart_matches_serving_table(spark, odd_data):
    facts = build_price_mart(spark, odd_data).toArrow()
    first_load_exprs = (
        f"min(if(data_coleta < '2025-01-01', 1, 2)) OVER (PARTITION BY {', '.join(columns)})"
        for columns in DIMENSIONS.values()
    )
    expected_sql = f"SELECT id, {', '.join([*SERVING_COLUMNS, *first_load_exprs])} FROM served_prices"
    keys = [f"{name}_key" for name in DIMENSIONS]
    assert collect_sorted_rows(facts.drop_columns(keys)) == collect_sorted_rows(
        run_sql(odd_data, expected_sql)
    )
    for key, columns in zip(keys, DIMENSIONS.values()):
        members = set(collect_sorted_rows(facts.select([key, *columns])))
        assert (
            len(members)
            == len({m[0] for m in members})
            == len({m[1:] for m in members})
        )
