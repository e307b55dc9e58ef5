"""Compare archive query results with a reference that reads each archive with the csv module."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from forecourt.plans import queries as plans
from forecourt.quality import queries as quality
from forecourt.schema import PERIOD_COLUMNS, HEADER_TO_RAW_NAME
from forecourt.sources import queries as sources
from forecourt.streaming import queries as streaming
from tests.brute_force import loaded, parse_price, read_archives
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def archives(medium_data):
    return read_archives(medium_data)


def snapshot_rows(archives):
    return [row for archive in archives for row in archive.snapshot_rows()]


def text_rows(archives):
    return [
        (
            *map(record.get, HEADER_TO_RAW_NAME),
            archive.row["archive_id"],
            n,
            *archive.period,
        )
        for archive in archives
        for n, record in enumerate(archive.records, 1)
    ]


def cleaned(archives):
    for (
        name,
        tax_id,
        region,
        uf,
        city,
        district,
        cep,
        fuel,
        day,
        price,
        *rest,
    ) in snapshot_rows(archives):
        if None not in (uf, district, fuel, day, price):
            digits = tax_id and re.sub("[^0-9]", "", tax_id)
            parsed_date = datetime.strptime(day, "%d/%m/%Y").date()
            yield name, digits, region, uf, city, district, cep, fuel, parsed_date, price, *rest


def test_status_report(spark, medium_data, archives):
    expected = [
        (a.row["archive_id"], *a.period, a.status)
        + ((len(a.header), len(a.records)) if a.header else (None, None))
        for a in archives
    ]
    assert len({a.status for a in archives}) > 3
    assert_same_rows(quality.archive_status_report(spark, medium_data), expected)


def test_period_reports(spark, medium_data, archives):
    valid = loaded(archives, 0)
    n_total = Counter(a.period for a in archives)
    n_valid = Counter(a.period for a in valid)
    n_rows = Counter(a.period for a in valid for _ in a.records)
    periods = [(year, half) for year in range(2020, 2026) for half in (1, 2)]
    assert_same_rows(
        quality.period_load_report(spark, medium_data),
        [
            (*p, n_total[p], n_valid[p], n_total[p] - n_valid[p], n_rows[p])
            for p in periods
        ],
    )
    assert_same_rows(
        sources.rows_per_period(spark, medium_data), [(*p, n_rows[p]) for p in n_valid]
    )
    counts = (len(archives), len(valid), len(archives) - len(valid))
    assert_same_rows(sources.count_loaded(spark, medium_data), [counts])


def test_header_drift(spark, medium_data, archives):
    valid, expected = loaded(archives, 0), []
    for period in {a.period for a in valid}:
        headers = [a.header for a in valid if a.period == period]
        for name in {name for a in valid for name in a.header}:
            positions = [header.index(name) + 1 for header in headers if name in header]
            position_range = min(positions, default=None), max(positions, default=None)
            expected.append(
                (*period, name, len(headers), len(positions), *position_range)
            )
    assert_same_rows(quality.archive_header_drift(spark, medium_data), expected)


def test_column_types(spark, medium_data, archives):
    records = [record for archive in loaded(archives) for record in archive.records]
    n_non_null = Counter(
        name for record in records for name, text in record.items() if text
    )
    types = {
        "Valor de Venda": "double",
        "Valor de Compra": "double",
        "Codigo da Rota": "long",
    }
    expected = [
        (name, "int", len(records), len(records))
        for name in ("ano_ref", "semestre_ref")
    ]
    for name in {name for archive in loaded(archives) for name in archive.header}:
        data_type = types.get(name, "string" if n_non_null[name] else "double")
        expected.append((name, data_type, n_non_null[name], len(records)))
    assert_same_rows(quality.infer_column_types(spark, medium_data), expected)


@pytest.mark.parametrize(
    "query, first_year", [(sources.type_columns, 0), (plans.ingest_all_columns, 2020)]
)
def test_all_typed_columns_match_reference(
    spark, medium_data, archives, query, first_year
):
    def to_float(text: str) -> float:
        return float(text.replace(",", "."))

    valid = loaded(archives, first_year)
    headers = sorted({*HEADER_TO_RAW_NAME, *(name for a in valid for name in a.header)})
    names = [
        HEADER_TO_RAW_NAME.get(name, name.lower().replace(" ", "_")) for name in headers
    ]
    parsers = {
        "Valor de Venda": to_float,
        "Valor de Compra": to_float,
        "Codigo da Rota": int,
    }
    expected = [
        (
            *(record.get(h) and parsers.get(h, str)(record[h]) for h in headers),
            *archive.period,
        )
        for archive in valid
        for record in archive.records
    ]
    typed_df = query(spark, medium_data)
    assert sorted(typed_df.columns) == sorted([*names, *PERIOD_COLUMNS])
    assert dict(typed_df.dtypes)["codigo_da_rota"] == "bigint"
    assert_same_rows(typed_df.select(*names, *PERIOD_COLUMNS), expected)


def test_preview(spark, medium_data, archives):
    sorted_archives = sorted(
        loaded(archives, 2025), key=lambda a: (a.period, a.row["archive_id"])
    )
    rows = [
        (a.row["archive_id"], *row)
        for a in sorted_archives
        for row in a.snapshot_rows()
    ]
    expected = [(n, *row) for n, row in enumerate(rows[:5], 1)]
    assert_same_rows(quality.preview_first_rows(spark, medium_data), expected)


@pytest.mark.parametrize(
    "query, first_year, expected_rows",
    [
        (sources.scan_zipped_csv, 0, text_rows),
        (sources.scan_tolerant, 2020, text_rows),
        (sources.scan_strict, 2025, text_rows),
        (plans.ingest_tolerant, 2020, snapshot_rows),
        (plans.ingest_strict, 2025, snapshot_rows),
        (plans.clean_ingested, 2020, cleaned),
    ],
)
def test_records_match_reference(
    spark, medium_data, archives, query, first_year, expected_rows
):
    assert_same_rows(
        query(spark, medium_data), expected_rows(loaded(archives, first_year))
    )


def test_resumed_ingest(spark, medium_data, archives):
    expected = [
        (
            a.row["archive_id"],
            *a.period,
            1 + (a.period[0] > 2022),
            len(a.records),
            a.price_sum(),
        )
        for a in loaded(archives)
    ]
    assert_same_rows(plans.ingest_resume(spark, medium_data), expected)


def test_refresh_reissued_archives(spark, medium_data, archives):
    expected = [
        (archive_id, a.row.get("reissue_id"), *a.period, len(a.records), a.price_sum())
        for archive_id, a in get_current_archives(archives, medium_data).items()
    ]
    assert_same_rows(plans.refresh_reissued_archives(spark, medium_data), expected)


def test_reissue_changes(spark, medium_data, archives):
    def count_records(archive) -> Counter:
        return Counter(
            tuple(map(record.get, HEADER_TO_RAW_NAME)) for record in archive.records
        )

    originals = {a.row["archive_id"]: count_records(a) for a in archives}
    reissues = loaded(read_archives(medium_data, "archive_reissues"), 0)
    reissues.sort(key=lambda a: (a.row["published_at"], a.row["reissue_id"]))
    expected = []
    for archive_id, latest in {a.row["archive_id"]: a for a in reissues}.items():
        old = originals.get(archive_id, Counter())
        new = count_records(latest)
        counts = (old & new).total(), (old - new).total(), (new - old).total()
        expected.append((archive_id, latest.row["reissue_id"], *latest.period, *counts))
    assert_same_rows(quality.reissue_changes(spark, medium_data), expected)


def get_current_archives(archives, data_dir) -> dict:
    reissues = loaded(read_archives(data_dir, "archive_reissues"))
    reissues.sort(key=lambda a: (a.row["published_at"], a.row["reissue_id"]))
    return {a.row["archive_id"]: a for a in loaded(archives) + reissues}


def serving_rows(archives) -> list[tuple]:
    def round_price(value: float) -> Decimal:
        return Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)

    return [(*r[:5], *r[7:9], round_price(r[9]), r[11]) for r in cleaned(archives)]


def test_publish_plain_snapshot(spark, medium_data, archives):
    expected = snapshot_rows(get_current_archives(archives, medium_data).values())
    assert_same_rows(plans.publish_plain_snapshot(spark, medium_data), expected)


def test_reissues_are_applied_to_serving_table(spark, medium_data, archives):
    old, new = (
        Counter(
            (a.row["archive_id"], *row) for a in versions for row in serving_rows([a])
        )
        for versions in (
            loaded(archives),
            get_current_archives(archives, medium_data).values(),
        )
    )
    outcomes = {"kept": old & new, "deleted": old - new, "inserted": new - old}
    expected = [
        (*row, outcome) for outcome, rows in outcomes.items() for row in rows.elements()
    ]
    actual = collect_sorted_rows(plans.apply_reissues_to_serving(spark, medium_data))
    assert_same_rows([row[1:] for row in actual], expected)
    assert all(outcomes.values()) and len({row[0] for row in actual} - {None}) == len(
        expected
    )


def test_streaming_ingest(spark, medium_data, archives):
    groups = defaultdict(list)
    for archive in loaded(archives, 0):
        for record in archive.records:
            groups[*archive.period, record.get("Produto")].append(parse_price(record))
    expected = []
    for group_key, values in groups.items():
        prices = [value for value in values if value is not None]
        expected.append(
            (*group_key, len(values), len(prices), sum(prices) if prices else None)
        )
    assert_same_rows(streaming.stream_archive_ingest(spark, medium_data), expected)
