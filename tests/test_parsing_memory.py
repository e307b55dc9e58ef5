"""Test that the Python parser processes text in bounded batches. All archives are synthetic."""

import pyarrow as pa
import pytest

from forecourt.catalog import all_queries
from forecourt.session import ARROW_BATCH_BYTES_CONF, overriding
from forecourt.sources import archives
from forecourt.sources.tasks.parse import record_batches, value_count_batches
from tests.helpers import archive_frame, make_zip

CSV = (
    "Estado - Sigla;Bairro;Produto;Data da Coleta;Valor de Venda\n"
    "SP;CENTRO;GASOLINA;03/03/2025;5,49\n"
)
N_ARCHIVES = 600


@pytest.mark.parametrize(
    "n_blocks, width, most_blocks", [(300, 1, 100), (20, 1 << 18, 8)]
)
def test_large_batch_is_parsed_in_chunks(n_blocks, width, most_blocks):
    block = {"archive_id": 7, "ano_ref": 2025, "semestre_ref": 1, "header": ["a", "b"]}
    text = b"1;%b\n2;%b\n" % (b"x" * width, b"y" * width)
    batch = pa.RecordBatch.from_pylist(
        [block | {"text": text, "records_before": 2 * n} for n in range(n_blocks)]
    )
    chunks = list(record_batches([batch, batch.slice(0, 0)], {"a": "a"}, [""]))
    records = pa.Table.from_batches(chunks)
    assert max(map(len, chunks)) <= 2 * most_blocks
    assert records["a"].to_pylist() == ["1", "2"] * n_blocks
    assert records["record_no"].to_pylist() == list(range(1, 2 * n_blocks + 1))

    counts = pa.Table.from_batches(value_count_batches([batch], [""]))["n"].to_pylist()
    assert max(counts) <= most_blocks and sum(counts) == 4 * n_blocks


def test_scan_limits_arrow_batch_size_unless_already_configured(spark):
    manifest_df = archive_frame(spark, [{"zip_bytes": make_zip(CSV)}])
    with overriding(spark, {ARROW_BATCH_BYTES_CONF: "12345678"}):
        archives.validate_archives(manifest_df)
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "12345678"
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)
        archives.validate_archives(manifest_df)
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == str(4 << 20)


@pytest.fixture(scope="module")
def many_archives(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("archives")
    defaults = {"ano_ref": 2025, "zip_bytes": make_zip(CSV)}
    rows = [defaults | {"semestre_ref": 1 + n % 2} for n in range(N_ARCHIVES)]
    archive_frame(spark, rows).write.parquet(f"{folder}/price_archives.parquet")
    reissues_df = archive_frame(spark, rows[:2], reissues=True)
    reissues_df.write.parquet(f"{folder}/archive_reissues.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("ingest_all_columns", N_ARCHIVES),
        ("ingest_resume", N_ARCHIVES),
        ("type_columns", N_ARCHIVES),
        ("scan_zipped_csv", N_ARCHIVES),
        ("clean_ingested", N_ARCHIVES),
        ("publish_plain_snapshot", N_ARCHIVES),
        ("stream_archive_ingest", 2),
        ("apply_reissues_to_serving", N_ARCHIVES),
        ("ingest_strict", N_ARCHIVES),
        ("scan_strict", N_ARCHIVES),
    ],
)
def test_job_parses_archives_in_bounded_batches(
    spark, many_archives, monkeypatch, name, n_rows
):
    def size_checked_batches(batches, **options):
        for records in record_batches(batches, **options):
            if len(records) > 100:
                raise MemoryError(f"{len(records)} archives were parsed at once")
            yield records

    monkeypatch.setattr(archives, "record_batches", size_checked_batches)
    assert len(all_queries()[name](spark, many_archives).collect()) == n_rows
