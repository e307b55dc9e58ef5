"""Tests that task count scales with input while task size stays bounded. All test data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.catalog import all_queries
from forecourt.plans.clean import clean_with_quarantine
from forecourt.schema import PERIOD_COLUMNS
from forecourt.session import (
    BYTES_PER_TASK_CONF,
    estimated_bytes,
    overriding,
    small_tasks,
)
from forecourt.sources.tables import read_table
from forecourt.storage.serving import ParquetServingTable
from forecourt.storage.store import publish
from tests.helpers import assert_same_rows, column, feed_frame, raw_frame, served_frame

N_FILES = 12
N_MIXED = 60
N_OPEN_FILES = 32


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    for name, build_df in (("raw_prices", raw_frame), ("served_prices", served_frame)):
        table = build_df(
            spark, [{"revenda": f"{name} {n}"} for n in range(N_FILES)]
        ).toArrow()
        (data_dir / f"{name}.parquet").mkdir()
        for n in range(N_FILES):
            pq.write_table(
                table.slice(n, 1), data_dir / f"{name}.parquet" / f"{n}.parquet"
            )
    return str(data_dir)


def test_small_tasks_scales_shuffle_partitions_and_preserves_lower_limits(
    spark, many_files
):
    raw_df = read_table(spark, many_files, "raw_prices")
    split_conf = "spark.sql.files.maxPartitionBytes"
    advisory_conf = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    partitions_conf = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with overriding(
        spark, {BYTES_PER_TASK_CONF: "2000", split_conf: "1k", advisory_conf: "1MB"}
    ):
        with small_tasks(spark, raw_df, raw_frame(spark, [{}])):
            assert (spark.conf.get(split_conf), spark.conf.get(advisory_conf)) == (
                "1k",
                "2000",
            )
            assert (
                0
                <= int(spark.conf.get(partitions_conf)) - estimated_bytes(raw_df) / 2000
                < 1
            )
        assert (
            spark.conf.get(advisory_conf),
            spark.conf.get(partitions_conf, None),
        ) == ("1MB", None)


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory) -> str:
    """Write unsplittable, single-row-group tables with 12 interleaved half-year periods."""
    data_dir = tmp_path_factory.mktemp("undivided")
    periods = [(2020 + n % 6, 1 + n // 6 % 2) for n in range(N_MIXED)]
    raw_rows = [
        {
            "data_da_coleta": f"3/{6 * half}/{year}",
            "ano_ref": year,
            "semestre_ref": half,
        }
        for year, half in periods
    ]
    served_rows = [{"data_coleta": date(year, 6 * half, 3)} for year, half in periods]
    pq.write_table(
        raw_frame(spark, raw_rows).toArrow(), data_dir / "raw_prices.parquet"
    )
    pq.write_table(
        served_frame(spark, served_rows).toArrow(), data_dir / "served_prices.parquet"
    )
    return str(data_dir)


@pytest.fixture
def long_history(spark, tmp_path):
    """Write single-row-group tables with 44 interleaved half-years, far above the target task size."""
    periods = [(year, half) for year in range(2004, 2026) for half in (1, 2)] * 3
    raw_rows = [
        {
            "data_da_coleta": f"3/{6 * half}/{year}",
            "ano_ref": year,
            "semestre_ref": half,
        }
        for year, half in periods
    ]
    served_rows = [{"data_coleta": date(year, 6 * half, 3)} for year, half in periods]
    pq.write_table(
        raw_frame(spark, raw_rows).toArrow(), tmp_path / "raw_prices.parquet"
    )
    pq.write_table(
        feed_frame(spark, raw_rows).toArrow(), tmp_path / "price_feed.parquet"
    )
    pq.write_table(
        served_frame(spark, served_rows).toArrow(), tmp_path / "served_prices.parquet"
    )
    min_size_conf = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with overriding(spark, {BYTES_PER_TASK_CONF: "1000", min_size_conf: "1"}):
        yield str(tmp_path)


def max_files_per_task(df) -> int:
    """Return the maximum number of files written by one task, using the task id in each filename prefix."""
    return max(
        Counter(Path(file).name.split("-")[1] for file in df.inputFiles()).values()
    )


def test_long_history_snapshot_is_written_without_sorting(spark, long_history):
    snapshot_df = all_queries()["write_snapshot"](spark, long_history)
    assert_same_rows(snapshot_df, read_table(spark, long_history, "raw_prices"))
    assert max_files_per_task(snapshot_df) < N_OPEN_FILES


def test_long_history_clean_lines_are_written_without_sorting(spark, long_history):
    feed_df = read_table(spark, long_history, "price_feed")
    clean_df = clean_with_quarantine(feed_df, f"{long_history}/lines").clean
    assert_same_rows(
        clean_df.select("line_id", *PERIOD_COLUMNS),
        feed_df.select("line_id", *PERIOD_COLUMNS),
    )
    assert max_files_per_task(clean_df) < N_OPEN_FILES


def test_long_history_serving_table_is_written_without_sorting(spark, long_history):
    served_df = read_table(spark, long_history, "served_prices")
    created, appended = (
        ParquetServingTable(spark, f"{long_history}/{n}") for n in range(2)
    )
    created.ensure(served_df)
    appended.ensure()
    assert appended.append(served_df.drop("id")) == served_df.count()
    assert_same_rows(created.read(), served_df)
    for table in (created, appended):
        ids = column(table.read(), "id")
        assert (len(set(ids)), max(ids)) == (len(ids), table.highest_id)
        assert_same_rows(table.read().drop("id"), served_df.drop("id"))
        assert max_files_per_task(table.read()) < N_OPEN_FILES


@pytest.mark.parametrize("n_periods", [N_OPEN_FILES - 1, N_OPEN_FILES])
def test_publish_shuffles_only_if_writer_could_fall_back_to_sorting(
    spark, long_history, n_periods
):
    raw_df = read_table(spark, long_history, "raw_prices")
    input_df = raw_df.filter(f"2 * (ano_ref - 2004) + semestre_ref <= {n_periods}")
    published_df = publish(input_df, f"{long_history}/published", PERIOD_COLUMNS)
    assert_same_rows(published_df, input_df)
    assert (max_files_per_task(published_df) == n_periods) == (n_periods < N_OPEN_FILES)
