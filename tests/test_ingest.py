"""Tests for ingest, resume and refresh on small archives. All data and corruption is synthetic."""

import csv
import io
import random
import zipfile
from datetime import date, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from forecourt.errors import JobAbortedError
from forecourt.operators.inference import type_columns
from forecourt.plans.clean import clean
from forecourt.plans.ingest import (
    apply_reissues,
    ingest,
    publish_snapshot,
    resume_ingest,
)
from forecourt.plans.queries import ingest_resume
from forecourt.quality.archives import column_types, first_records
from forecourt.session import overriding
from forecourt.sources.archives import scan_zipped_csv
from forecourt.sources.download import open_archives
from forecourt.storage.snapshot import (
    Snapshot,
    further_columns,
    read_snapshot,
    write_snapshot,
)
from tests.helpers import (
    HEADER,
    NOON,
    archive_frame,
    column,
    raw_frame,
    collect_sorted_rows,
    make_zip,
)

FIRST_HALF = f"""\ufeff{HEADER}
POSTO A; 00.123.456/0001-90;SE;SP;SÃO PAULO;CENTRO;01000-000;GASOLINA;05/01/2024;5,49;R$ / litro;M1
POSTO A; 00.123.456/0001-90;SE;SP;SÃO PAULO;CENTRO;01000-000;GASOLINA;05/01/2024;5,49;R$ / litro;M1
"POSTO ""B""; FILIAL";00987654000110;S;PR;CURITIBA;BATEL;80000-000;ETANOL;9/2/2024;3,4985;;
POSTO C;sem numero;NE;BA;SALVADOR; ;40000-000;GNV;29/02/2024;0;R$ / m³;M2
POSTO D;;N;AM;MANAUS;FLORES;69000-000;DIESEL;31/12/2023;6,1

POSTO E;11;SE;;SANTOS;CENTRO;11000-000;GASOLINA;01/03/2024;5,5;R$ / litro;M1
POSTO F;12;SE;SP;SANTOS;"NA";11000-000;GASOLINA;01/03/2024;5,5;R$ / litro;M1
POSTO G;13;SE;SP;SANTOS;CENTRO;11000-000;;01/03/2024;5,5;R$ / litro;M1
POSTO H;14;SE;SP;SANTOS;CENTRO;11000-000;GASOLINA;;5,5;R$ / litro;M1
POSTO I;15;SE;SP;SANTOS;CENTRO;11000-000;GASOLINA;01/03/2024;;R$ / litro;M1
;;;;;;;;;;;
""".replace("\n", "\r\n")

SECOND_HALF = (
    "Produto;Valor de Venda;Data da Coleta;Revenda;CNPJ da Revenda;Estado - Sigla;Bairro;Extra\n"
    "DIESEL;6,019;01/07/2024;POSTO J;22.333.444/0001-55;GO;SUL;1,5\n"
    "ETANOL;-1;31/12/2024;POSTO K;123;RJ;ICARAÍ;2"
)


def make_archive_row(*names: str, **labels) -> dict:
    return {"zip_bytes": make_zip("\n".join(["Revenda", *names])), **labels}


def read_station_names(spark, path) -> list[str]:
    return sorted(column(read_snapshot(spark, path), "revenda"))


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "the snapshot")


@pytest.mark.parametrize("pattern, n_failed", [("", 0), ("/ca-{year}-0{half}.zip", 1)])
def test_ingest_publish_and_clean_end_to_end(spark, tmp_path, path, pattern, n_failed):
    archive_dir = tmp_path / "preços 100%"
    archive_dir.mkdir()
    for period, text in {
        "2024-01": FIRST_HALF,
        "2024-02": SECOND_HALF,
        "2025-01": HEADER,
    }.items():
        (archive_dir / f"ca-{period}.zip").write_bytes(make_zip(text))

    report = ingest(
        open_archives(spark, f"{archive_dir}{pattern}", 2024, 2025), path, 2024, 2025
    )
    assert (report.n_loaded, report.n_failed) == (3, n_failed)
    assert (report.n_rows, report.n_columns, report.sample.count()) == (13, 15, 5)
    assert column(report.archives, "n_rows") == [None] * n_failed + [11, 2, 0]
    assert dict(read_snapshot(spark, path).dtypes)["extra"] == "double"
    assert [name[:7] for name in column(report.sample, "revenda")] == [
        f"POSTO {letter}" for letter in 'AA"CD'
    ]
    assert report.sample.dtypes == read_snapshot(spark, path).dtypes
    publish_snapshot(spark, path, str(tmp_path / "plain"))
    published_df = spark.read.parquet(str(tmp_path / "plain"))
    assert published_df.count() == 13 and dict(published_df.dtypes)["extra"] == "double"

    clean_report = clean(spark, path)
    assert (clean_report.n_removed, clean_report.n_rows, clean_report.n_columns) == (
        6,
        7,
        14,
    )
    assert collect_sorted_rows(
        clean_report.rows.select("revenda", "cnpj", "data_coleta", "valor_venda")
    ) == [
        ('POSTO "B"; FILIAL', "00987654000110", date(2024, 2, 9), 3.4985),
        ("POSTO A", "00123456000190", date(2024, 1, 5), 5.49),
        ("POSTO A", "00123456000190", date(2024, 1, 5), 5.49),
        ("POSTO C", "", date(2024, 2, 29), 0.0),
        ("POSTO D", None, date(2023, 12, 31), 6.1),
        ("POSTO J", "22333444000155", date(2024, 7, 1), 6.019),
        ("POSTO K", "123", date(2024, 12, 31), -1.0),
    ]


def test_arbitrary_text_round_trips_through_large_csv(spark, tmp_path):
    rng = random.Random(1)
    tokens = ["a", ";", '"', "\n", "\r\n", " ", "\\", "\0", "é", "𝔸", "#", "\u2028"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(30_000)
    ]
    rows.append(['"' * 100_000, "x" * 600_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([["a", "b", "c"], *rows])
    (tmp_path / "ca-2024-01.zip").write_bytes(
        make_zip(buffer.getvalue(), method=zipfile.ZIP_STORED)
    )
    scan = scan_zipped_csv(open_archives(spark, str(tmp_path), 2024, 2024))
    records_df = scan.records({"a": "a", "b": "b", "c": "c"}).select(
        "record_no", "a", "b", "c"
    )
    expected = [(n, *(field or None for field in row)) for n, row in enumerate(rows, 1)]
    assert collect_sorted_rows(records_df) == collect_sorted_rows(expected)


def test_large_archive_with_malformed_last_record_loads_no_rows(spark, path):
    malformed_archive = make_archive_row(*["lost row"] * 100_000, "one;too many")
    report = ingest(
        archive_frame(spark, [malformed_archive, make_archive_row("kept")]), path
    )
    assert read_station_names(spark, path) == ["kept"]
    assert column(report.archives, "status") == ["bad_record", "loaded"]
    assert column(Snapshot.at(spark, path).failures(), "archive_id") == [1]


def test_unknown_headers_get_unique_names():
    headers = ["Nome da Rua", "nome-da-rua", "CEP", "Cep", "ano_ref", "", "Observação"]
    names = [extra_col.name for extra_col in further_columns(headers)]
    assert names == [
        "nome_da_rua",
        "nome_da_rua_2",
        "cep_2",
        "ano_ref_2",
        "unnamed",
        "observacao",
    ]


def test_aborted_jobs_leave_snapshot_intact(spark, path):
    ingest(archive_frame(spark, [make_archive_row("old")]), path)
    bad_price = {"zip_bytes": make_zip("Valor de Venda\n5.49")}
    bad_zip = {"zip_bytes": b"", "semestre_ref": 2}
    abort_cases = [
        ([make_archive_row("new")], (2025, 2024), False, "reversed"),
        ([{"zip_bytes": None}], (2024, 2024), False, "No archive"),
        ([make_archive_row("new"), bad_price], (2024, 2024), False, "'5.49'"),
        (
            [make_archive_row("new")],
            (2024, 2024),
            True,
            "2024-02 failed: it has no archive",
        ),
        (
            [make_archive_row("new"), bad_zip],
            (2024, 2025),
            True,
            "2024-02 failed: 2.zip is bad_zip",
        ),
    ]
    for archives, years, strict, message in abort_cases:
        with pytest.raises(JobAbortedError, match=message):
            ingest(archive_frame(spark, archives), path, *years, strict=strict)
    with pytest.raises(Exception, match="lost executor"):
        raw_df = raw_frame(spark, [{}]).repartition(2)
        write_snapshot(raw_df.filter(raise_error(lit("lost executor")).isNull()), path)
    assert read_station_names(spark, path) == ["old"]

    ingest(archive_frame(spark, [make_archive_row("new")]), path)
    assert read_station_names(spark, path) == ["new"]


def test_header_only_archive_creates_empty_snapshot_with_schema(spark, path):
    report = ingest(
        archive_frame(spark, [{"zip_bytes": make_zip(f"{HEADER};Extra")}]), path
    )
    assert (report.n_loaded, report.n_rows, report.n_columns) == (1, 0, 15)
    assert clean(spark, path).rows.isEmpty()


def test_interrupted_ingest_resumes_without_data_loss_or_duplicates(spark, path):
    archives = [
        make_archive_row("a", ano_ref=2022),
        make_archive_row("b", ano_ref=2023),
        {"zip_bytes": None},
    ]
    original_stage = Snapshot.stage

    def interrupt_second_batch(snapshot, changes, *args):
        n_rows = original_stage(snapshot, changes, *args)
        if snapshot.exists():
            raise KeyboardInterrupt
        return n_rows

    with patch.object(Snapshot, "stage", interrupt_second_batch), pytest.raises(
        KeyboardInterrupt
    ):
        resume_ingest(archive_frame(spark, archives), path, bytes_per_core=0)
    assert read_station_names(spark, path) == ["a"]

    # The committed archive is now unreadable, and the previously missing one is available.
    archives = archive_frame(
        spark, [{"zip_bytes": b"", "ano_ref": 2022}, archives[1], make_archive_row("c")]
    )
    resume_report = resume_ingest(archives, path)
    assert (resume_report.n_loaded, resume_report.n_failed) == (2, 0)
    snapshot = Snapshot.at(spark, path)
    assert column(snapshot.ledger().orderBy("archive_id"), "loaded_in_run") == [1, 2, 2]

    assert resume_ingest(archives, path).archives.isEmpty()
    assert Snapshot.at(spark, path).store.commit_no == snapshot.store.commit_no
    assert read_station_names(spark, path) == ["a", "b", "c"]


def test_resume_rejects_snapshot_with_unknown_source_archives(spark, path):
    write_snapshot(raw_frame(spark, [{}]), path)
    with pytest.raises(JobAbortedError, match="which archives"):
        resume_ingest(archive_frame(spark, [make_archive_row("a")]), path)
    assert read_station_names(spark, path) == ["POSTO A"]


def test_later_archive_widens_column_type_without_data_loss(spark, path):
    archives = [
        {"zip_bytes": make_zip("Rota;Peso;Nota;Rota\n007;1;;ignored")},
        {"zip_bytes": make_zip("Rota;Peso;Nota;Nova\nS/N;1,5;3;99999999999999999999")},
    ]
    for n in (1, 2):
        resume_ingest(archive_frame(spark, archives[:n]), path)
    extra_cols_df = read_snapshot(spark, path).select("rota", "peso", "nota", "nova")
    assert [dtype for _, dtype in extra_cols_df.dtypes] == [
        "string",
        "double",
        "bigint",
        "double",
    ]
    assert collect_sorted_rows(extra_cols_df) == [
        ("007", 1.0, None, None),
        ("S/N", 1.5, 3, 1e20),
    ]


def test_reissues_replace_only_matching_archive(spark, path):
    ingest(
        archive_frame(
            spark,
            [
                make_archive_row("a1", "a2"),
                make_archive_row("b"),
                make_archive_row("c"),
            ],
        ),
        path,
    )
    next_day = NOON + timedelta(days=1)
    reissues = [
        make_archive_row("tied", archive_id=1, published_at=next_day),
        make_archive_row("newest", archive_id=1, published_at=next_day, ano_ref=2025),
        make_archive_row("older", archive_id=1),
        {"zip_bytes": b"damaged", "archive_id": 2},
        make_archive_row(archive_id=3),
        make_archive_row("late", archive_id=9),
    ]
    report = apply_reissues(archive_frame(spark, reissues, reissues=True), path)
    assert (report.n_loaded, report.n_failed, report.n_rows) == (3, 1, 2)
    assert read_station_names(spark, path) == ["b", "late", "newest"]

    snapshot = Snapshot.at(spark, path)
    assert (
        apply_reissues(archive_frame(spark, reissues, reissues=True), path).n_loaded
        == 0
    )
    bad_price = {"zip_bytes": make_zip("Valor de Venda\nabc"), "archive_id": 2}
    with pytest.raises(JobAbortedError):
        apply_reissues(archive_frame(spark, [bad_price], reissues=True), path)
    assert Snapshot.at(spark, path).store.commit_no == snapshot.store.commit_no

    snapshot.compact()
    assert read_station_names(spark, path) == ["b", "late", "newest"]
    assert sorted(column(snapshot.ledger(), "archive_id")) == [1, 2, 3, 9]


def test_published_data_matches_snapshot_after_reruns_and_reissues(
    spark, tmp_path, path
):
    publish_path = str(tmp_path / "public")
    archives = archive_frame(
        spark, [{"zip_bytes": make_zip(SECOND_HALF)}, make_archive_row("withdrawn")]
    )
    for _ in range(2):
        ingest(archives, path)
        publish_snapshot(spark, path, publish_path)
    apply_reissues(
        archive_frame(spark, [make_archive_row("new", archive_id=2)], reissues=True),
        path,
    )
    assert publish_snapshot(spark, path, publish_path).n_rows == 3
    snapshot_df = read_snapshot(spark, path)
    assert spark.read.parquet(publish_path).dtypes == snapshot_df.dtypes
    assert collect_sorted_rows(pq.read_table(publish_path)) == collect_sorted_rows(
        snapshot_df
    )


def test_wide_and_narrow_archives_load_together(spark, path):
    header = ";".join(f"c{n}" for n in range(2_001))
    wide = {"zip_bytes": make_zip(header)}
    narrow = {"zip_bytes": make_zip("Revenda;c7\nPOSTO A;12")}
    archives = archive_frame(spark, [wide, narrow])
    assert ingest(archives, path).n_columns == 2_015
    assert collect_sorted_rows(
        read_snapshot(spark, path).select("revenda", "c7", "c2000")
    ) == [("POSTO A", 12, None)]
    types = collect_sorted_rows(column_types(scan_zipped_csv(archives)))
    assert len(types) == 2_004 and {("c7", "long", 1, 1), ("c8", "double", 0, 1)} < set(
        types
    )


def test_storage_error_fails_job_and_preserves_snapshot(spark, tmp_path, path):
    for half in (1, 2):
        (tmp_path / f"ca-2024-0{half}.zip").write_bytes(
            make_archive_row(str(half))["zip_bytes"]
        )
    manifest = open_archives(spark, f"{tmp_path}/ca-{{year}}-0{{half}}.zip", 2024, 2024)
    ingest(manifest, path)
    # A symlink loop triggers a file system error other than "not found".
    broken_path = tmp_path / "ca-2024-02.zip"
    broken_path.unlink()
    broken_path.symlink_to(broken_path)
    with pytest.raises(Exception, match="StorageError"):
        ingest(manifest, path)
    assert read_station_names(spark, path) == ["1", "2"]


def test_empty_run_increments_run_number(spark, tmp_path):
    archives = archive_frame(spark, [make_archive_row("a", ano_ref=2023)])
    archives.write.parquet(str(tmp_path / "price_archives.parquet"))
    assert column(ingest_resume(spark, str(tmp_path)), "loaded_in_run") == [2]


def test_malformed_price_aborts_type_conversion(spark):
    with pytest.raises(JobAbortedError, match="valor_de_venda: '5.49'"):
        type_columns(
            spark.sql("SELECT explode(array('5,49', '5.49')) AS valor_de_venda")
        )


def test_small_archives_in_one_period_are_balanced_across_partitions(spark):
    blocks_df = scan_zipped_csv(
        archive_frame(spark, [make_archive_row("a")] * 90)
    ).blocks
    partition_sizes = column(blocks_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < 2 * 90 / spark.sparkContext.defaultParallelism


def test_finds_pending_archives_without_shuffle(spark, path, capsys):
    ingest(archive_frame(spark, [make_archive_row("a")]), path)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pending_df = Snapshot.at(spark, path).not_loaded(
            archive_frame(spark, [make_archive_row("a")] * 2)
        )
        pending_df.explain()
        assert column(pending_df, "archive_id") == [2]
    assert "hashpartitioning" not in capsys.readouterr().out


def test_preview_stages_only_required_archives(spark):
    archives = [
        {"zip_bytes": b"?"},
        make_archive_row(),
        make_archive_row("a", "b"),
        make_archive_row(*"cdef"),
        make_archive_row("g"),
    ]
    with patch(
        "forecourt.quality.archives.scan_zipped_csv", wraps=scan_zipped_csv
    ) as scan_spy:
        assert column(first_records(archive_frame(spark, archives)), "revenda") == list(
            "abcde"
        )
    assert sorted(column(scan_spy.call_args.args[0], "archive_id")) == [3, 4]
