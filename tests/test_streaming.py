"""Test streaming jobs with out-of-order batches, restarts, and replay of a completed batch."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.catalog import equivalent_sql
from forecourt.plans.clean import QUARANTINE_TABLE
from forecourt.storage.snapshot import Snapshot, read_snapshot
from forecourt.storage.store import TableStore
from forecourt.streaming import boards, loading, matching, queries
from forecourt.streaming.sinks import read_result
from forecourt.streaming.sources import archive_stream, feed_stream
from tests.helpers import (
    archive_frame,
    assert_matches_sql,
    column,
    feed_frame,
    collect_sorted_rows,
    make_zip,
)

JOBS = {
    loading.load_lines: queries.stream_clean_and_load,
    loading.drop_resent_lines: queries.stream_drop_resent_lines,
    boards.weekly_prices: queries.stream_weekly_prices,
    boards.latest_prices: queries.stream_latest_prices,
    boards.feed_health: queries.stream_feed_health,
    matching.price_jumps: queries.stream_price_jumps,
    matching.parity_pairs: queries.stream_parity_pairs,
}


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, odd_data, tmp_path, job
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "result"
    input_dir.mkdir()
    feed = pq.read_table(f"{odd_data}/price_feed.parquet").sort_by("received_at")
    rng = random.Random(5)
    # Batches 0 and 1 span the full time range, batch 2 only the later half, and batch 3 is empty.
    row_batch_ids = [
        rng.randrange(3 if n > len(feed) / 2 else 2) for n in range(len(feed))
    ]

    def write_batches_and_run(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            lines = feed.filter(
                [row_batch_id == batch_id for row_batch_id in row_batch_ids]
            )
            pq.write_table(lines, input_dir / f"{batch_id}.parquet")
        job(
            feed_stream(spark, str(input_dir), files_per_batch=1), str(output_dir)
        ).awaitTermination()

    write_batches_and_run(0, 1)
    remove_last_checkpoint_commit(output_dir)
    write_batches_and_run(2, 3)
    assert_matches_sql(
        read_result(spark, str(output_dir)), odd_data, equivalent_sql(JOBS[job])
    )


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    lines = [{}, {"valor_de_venda": "5.49"}, {"bairro": "NA"}, {"estado_sigla": "SPX"}]
    input_dir = str(tmp_path / "feed.parquet")
    output_dir = str(tmp_path / "result")
    feed_frame(spark, lines).write.parquet(input_dir)
    loading.load_lines(feed_stream(spark, input_dir), output_dir).awaitTermination()
    assert column(read_result(spark, output_dir), "line_id") == [1]
    assert collect_sorted_rows(
        read_result(spark, output_dir, QUARANTINE_TABLE).select("line_id", "reason")
    ) == [
        (2, "bad_price"),
        (3, "incomplete"),
        (4, "beyond_limits"),
    ]


def test_new_zip_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "snapshot"
    (input_dir / "v1").mkdir(parents=True)

    def write_files_and_run(files: dict[str, bytes]) -> None:
        for name, content in files.items():
            (input_dir / name).write_bytes(content)
        loading.ingest_archives(
            archive_stream(spark, str(input_dir)), str(output_dir)
        ).awaitTermination()

    # The corrupt file and the malformed price are synthetic.
    write_files_and_run(
        {"ca-2024-01.zip": make_zip("Valor de Venda\n5,5\n5.5"), "ca-2023-01.zip": b"?"}
    )
    remove_last_checkpoint_commit(output_dir)
    write_files_and_run({"v1/ca-2024-02.zip": make_zip("Extra;Valor de Venda\nx;6")})

    snapshot_df = read_snapshot(spark, str(output_dir)).select(
        "semestre_ref", "valor_de_venda", "extra"
    )
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
        [(1, 5.5, None), (1, None, None), (2, 6.0, "x")]
    )
    failures_df = Snapshot.at(spark, str(output_dir)).failures()
    assert collect_sorted_rows(failures_df.select("file_name", "status")) == [
        ("ca-2023-01.zip", "bad_zip")
    ]


def test_running_stream_picks_up_new_files_and_resumes_after_compaction(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "result")
    input_dir.mkdir()

    def write_line(line_id: int, price: str) -> None:
        line_df = feed_frame(spark, [{"line_id": line_id, "valor_de_venda": price}])
        pq.write_table(line_df.toArrow(), tmp_path / "draft")
        (tmp_path / "draft").rename(input_dir / f"{line_id}.parquet")

    def read_alerts() -> list[tuple]:
        return collect_sorted_rows(
            read_result(spark, output_dir).select("previous_line_id", "line_id")
        )

    query = matching.price_jumps(
        feed_stream(spark, str(input_dir)), output_dir, every="100 milliseconds"
    )
    try:
        for line in [(1, "5"), (3, "6")]:
            write_line(*line)
            # The first call may return after a file listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_alerts() == [(1, 3)]

    TableStore(spark, output_dir).compact()
    write_line(2, "5,5")
    matching.price_jumps(
        feed_stream(spark, str(input_dir)), output_dir
    ).awaitTermination()
    assert read_alerts() == []


def test_price_jump_detection_is_exact_at_arbitrary_precision(spark, tmp_path):
    pairs = [
        ("1", "1,100000000000000000001"),
        ("100000000000000000", "110000000000000001"),
        ("+1" + "0" * 60, "8" + "9" * 59 + ",9"),
        ("1", "1,1" + "0" * 50),
        ("1" + "0" * 60, "09" + "0" * 59),
        ("0," + "0" * 50 + "10", "0," + "0" * 50 + "11"),
        ("9999999999999999", "9000000000000000"),
    ]
    lines = [
        {"cnpj_da_revenda": str(n), "valor_de_venda": price}
        for n, pair in enumerate(pairs)
        for price in pair
    ]
    feed_frame(spark, lines).write.parquet(str(tmp_path / "price_feed.parquet"))
    assert sorted(
        column(queries.stream_price_jumps(spark, str(tmp_path)), "cnpj")
    ) == list("012")


@pytest.mark.parametrize("job", [boards.latest_prices, matching.price_jumps])
def test_small_batch_writes_only_affected_keys(spark, tmp_path, job):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "result")

    def run_and_list_folders(first_id: int, n_stations: int, prices: str) -> set[str]:
        stations = [{"cnpj_da_revenda": str(n)} for n in range(n_stations)]
        lines = [
            station | {"valor_de_venda": price}
            for price in prices
            for station in stations
        ]
        numbered_lines = (
            line | {"line_id": n} for n, line in enumerate(lines, first_id)
        )
        feed_frame(spark, numbered_lines).write.parquet(input_dir, mode="append")
        job(feed_stream(spark, input_dir), output_dir).awaitTermination()
        return set(TableStore(spark, output_dir).folders())

    before = run_and_list_folders(0, 200, "57")
    after = run_and_list_folders(1000, 2, "9")
    assert before < after and spark.read.parquet(*(after - before)).count() == 2
    assert column(read_result(spark, output_dir), "valor_venda").count(9) == 2


def test_archive_with_thousands_of_columns_does_not_stop_the_stream(spark, tmp_path):
    files = [
        make_zip(";".join(f"c{n}" for n in range(2_001))),
        make_zip("Valor de Venda\n5,5"),
    ]
    archives_df = archive_frame(spark, [{"zip_bytes": content} for content in files])
    archives_df.write.parquet(str(tmp_path / "price_archives.parquet"))
    assert column(queries.stream_archive_ingest(spark, str(tmp_path)), "price_sum") == [
        5.5
    ]
