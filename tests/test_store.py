from pathlib import Path
from unittest.mock import MagicMock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, repeat

from forecourt.errors import ConcurrentWriteError, JobAbortedError
from forecourt.storage.files import Folder
from forecourt.storage.plain import publish_parquet
from forecourt.storage.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    shared_root,
)
from forecourt.storage.snapshot import read_snapshot
from forecourt.storage.store import TableStore, publish
from tests.helpers import column, collect_sorted_rows


def ids(df) -> list[int]:
    return sorted(column(df, "id"))


def test_publish_replaces_table_without_deleting_old_files(spark, tmp_path):
    first_df = publish(spark.range(2), str(tmp_path))
    second_df = publish(spark.range(5, 7), str(tmp_path))
    assert (ids(first_df), ids(second_df)) == ([0, 1], [5, 6])
    (unused_folder,) = TableStore(spark, str(tmp_path)).unused_folders()
    assert ids(spark.read.parquet(unused_folder)) == [0, 1]


def test_failed_commit_exposes_no_tables(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), TableStore(
        spark, str(tmp_path)
    ).commit() as txn:
        txn.append("records", spark.range(2))
        raise ZeroDivisionError
    assert not TableStore(spark, str(tmp_path)).has("records")
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path))


def test_concurrent_write_is_rejected(spark, tmp_path):
    stale_store = TableStore(spark, str(tmp_path))
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(ConcurrentWriteError), stale_store.commit() as txn:
        txn.append("rows", spark.range(5))
    assert ids(TableStore(spark, str(tmp_path)).read()) == [0]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    def make_range_df(start, end):
        return spark.range(start, end, numPartitions=1).withColumn(
            "part", col("id") % 12
        )

    publish(make_range_df(0, 12), str(tmp_path), ["part"])
    store = TableStore(spark, str(tmp_path))
    with store.commit() as txn:
        txn.replace_partitions("rows", make_range_df(13, 14), "part", [1, 2])
    expected = [0, *range(3, 12), 13]
    assert ids(store.read()) == expected
    store.compact()
    assert ids(TableStore(spark, str(tmp_path)).read()) == expected


def test_commit_file_stays_small_after_many_appends(spark, tmp_path):
    publish(spark.range(100, 200), str(tmp_path))
    (large_folder,) = TableStore(spark, str(tmp_path)).folders()
    with patch("forecourt.storage.store.MAX_WRITES", 3):
        for n in range(12):
            with TableStore(spark, str(tmp_path)).commit() as txn:
                txn.append("rows", spark.range(n, n + 1, numPartitions=1))
            assert len(txn.tables["rows"]) <= 3
    store = TableStore(spark, str(tmp_path))
    assert store.commit_no == 13 and large_folder in store.folders()
    assert ids(store.read()) == [*range(12), *range(100, 200)]


def test_failed_publish_parquet_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "public")
    publish_parquet(spark.range(2), path)
    with pytest.raises(Exception, match="lost executor"):
        publish_parquet(
            spark.range(5).filter(raise_error(lit("lost executor")).isNull()), path
        )
    original_rename = Folder.rename_if_free

    def fail_staging_rename(folder, name, new_name):
        return "draft" not in name and original_rename(folder, name, new_name)

    with patch.object(Folder, "rename_if_free", fail_staging_rename), pytest.raises(
        ConcurrentWriteError
    ):
        publish_parquet(spark.range(5), path)
    assert ids(spark.read.parquet(path)) == [0, 1]

    empty_result = publish_parquet(spark.range(0), path)
    assert pq.read_table(path).to_pydict() == {"id": []}
    assert ids(spark.read.parquet(empty_result.previous)) == [0, 1]


@pytest.mark.parametrize("name", ["", "notes.txt"])
def test_publish_parquet_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(JobAbortedError):
        publish_parquet(spark.range(2), str(tmp_path / name))
    assert (tmp_path / "notes.txt").read_text() == "not a table"


def test_materialize_reports_write_metrics(spark):
    df = spark.range(3).withColumn("text", repeat(lit("é"), 500))
    materialized = materialize(df, "test", top=F.max("id"))
    assert (materialized.n_rows, materialized.figures) == (3, {"top": 2})
    assert 3000 < materialized.n_bytes < 3300
    assert collect_sorted_rows(materialized.frame) == collect_sorted_rows(df)


def test_scratch_uses_shared_root_and_is_removed_on_scope_exit(spark):
    assert scratch_path(spark, "x").startswith(Folder(spark, shared_root(spark)).root)
    with scratch_scope(spark):
        scope_dir = Path(scratch_path(spark, "x").removeprefix("file:")).parent
        assert scope_dir.exists()
    assert not scope_dir.exists() and scope_dir.parent.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)
