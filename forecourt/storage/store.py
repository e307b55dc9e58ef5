"""Parquet tables with atomic commits.

Spark's ``overwrite`` deletes the old data before the new data exists, and its ``append`` can leave
partial output behind. Here every write goes to its own folder, and becomes visible only when a
small commit file lists it::

    <root>/_commits/0000000007.json
    <root>/<table>/write=<id>/[<partition>=<value>/...]part-*.parquet

Files are never deleted, so a DataFrame read before a commit stays valid after it. Small writes are
compacted incrementally, which keeps the commit file small however long a stream runs.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from forecourt.errors import ConcurrentWriteError
from forecourt.session import empty_frame, max_open_files, small_tasks, unsorted_writes
from forecourt.storage.files import Folder

# Default table name, used by single-table stores.
ROWS_TABLE = "rows"

# A table's newest writes are compacted once its write count exceeds this limit.
MAX_WRITES = 32

# Keep row groups small: a task buffers one in memory for each partition it writes to.
_PARTITION_OPTIONS = {"parquet.block.size": str(8 << 20)}

# By default Spark streams rows to up to this many shuffle partitions; above it, it buffers them.
_SHUFFLE_PARTITIONS = 200


@dataclass(frozen=True)
class _WriteEntry:
    """The output of one Spark write, excluding partitions overwritten by later commits."""

    folder: str
    schema: str
    partition_by: Sequence[str]
    live_partitions: Sequence[str] | None = None
    n_rows: int = 0

    def paths(self) -> list[str]:
        return (
            [self.folder]
            if self.live_partitions is None
            else list(self.live_partitions)
        )


class TableStore:
    """The tables under one root folder, as of the latest commit when opened or last written to.

    Only one writer at a time is supported. Committing raises ``ConcurrentWriteError`` if another
    writer has already used the commit number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.commit_no = 0
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, list[_WriteEntry]] = {}
        if latest := _latest_commit(self.folder):
            state = json.loads(self.folder.read_text(_commit_path(latest)))
            self.commit_no = state["commit_no"]
            self.notes = state["notes"]
            self._tables = {
                table: [_WriteEntry(**write) for write in writes]
                for table, writes in state["tables"].items()
            }

    def has(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str = ROWS_TABLE) -> DataFrame:
        return reduce(DataFrame.unionByName, self.read_by_schema(table))

    def read_by_schema(self, table: str) -> list[DataFrame]:
        """Return one DataFrame for each schema the table was written with."""
        if not self.has(table):
            raise FileNotFoundError(
                f"No table '{table}' is committed in {self.folder.root}"
            )
        groups = _group_by_schema(self._tables[table])
        return [
            _read_writes(self.spark, self.folder, table, writes) for writes in groups
        ]

    def folders(self, table: str = ROWS_TABLE) -> list[str]:
        """Return the Parquet folders that make up the table."""
        paths = (path for write in self._tables[table] for path in write.paths())
        return [f"{self.folder.root}/{path}" for path in paths]

    def unused_folders(self) -> list[str]:
        """Return folders of replaced or failed writes, safe to delete once no job uses them."""
        referenced = {
            write.folder for writes in self._tables.values() for write in writes
        }
        existing = self.folder.glob("*/write=*")
        return [
            f"{self.folder.root}/{folder}"
            for folder in existing
            if folder not in referenced
        ]

    def compact(self) -> None:
        """Rewrite every table into evenly sized files. Run this after many small appends."""
        with self.commit() as changes:
            for table, writes in self._tables.items():
                partition_by = writes[-1].partition_by
                rebalanced_df = self.read(table).hint("rebalance", *partition_by)
                changes.replace(table, rebalanced_df, partition_by)

    @contextmanager
    def commit(self, **notes: Any) -> Iterator["Changes"]:
        """Atomically commit the changes staged in the block, unless it raises."""
        changes = Changes(
            self.spark, self.folder, dict(self._tables), self.notes | notes
        )
        yield changes
        for table in changes.tables:
            changes.merge_newest_writes(table)
        commit_no = self.commit_no + 1
        tables = {
            name: list(map(asdict, writes)) for name, writes in changes.tables.items()
        }
        temp_path = f"_commits/{uuid4().hex}.draft"
        self.folder.create_text(
            temp_path,
            json.dumps(
                {"commit_no": commit_no, "notes": changes.notes, "tables": tables}
            ),
        )
        if not self.folder.rename_if_free(temp_path, _commit_path(commit_no)):
            raise ConcurrentWriteError(
                f"Commit {commit_no} of {self.folder.root} exists already"
            )
        self.commit_no, self.notes, self._tables = (
            commit_no,
            changes.notes,
            changes.tables,
        )


@dataclass
class Changes:
    """Staged writes for a pending commit. Write methods return the number of rows written."""

    spark: SparkSession
    folder: Folder
    tables: dict[str, list[_WriteEntry]]
    notes: dict[str, Any]

    def read(self, table: str) -> DataFrame:
        """Read a single-schema table, including the staged changes."""
        return _read_writes(self.spark, self.folder, table, self.tables[table])

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        # The "w" prefix stops partition discovery from inferring a numeric type for the ID.
        folder = f"{table}/write=w{uuid4().hex}"
        write = _WriteEntry(folder, df.schema.toNullable().json(), list(partition_by))
        write_metrics = Observation()
        writer = df.observe(write_metrics, count("*").alias("n_rows")).write
        path = f"{self.folder.root}/{folder}"
        if partition_by:
            with small_tasks(df.sparkSession), unsorted_writes(df.sparkSession):
                writer.options(**_PARTITION_OPTIONS).parquet(
                    path, partitionBy=write.partition_by
                )
        else:
            writer.parquet(path)
        n_rows = write_metrics.get["n_rows"]
        if n_rows:
            write = replace(write, n_rows=n_rows)
            self.tables[table] = [
                *filter(_WriteEntry.paths, self.tables.get(table, ())),
                write,
            ]
        elif not self.tables.get(table):
            self.tables[table] = [replace(write, live_partitions=[])]
        return n_rows

    def drop(self, table: str) -> None:
        self.tables.pop(table, None)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        self.drop(table)
        return self.append(table, df, partition_by)

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Sequence[int]
    ) -> int:
        """Overwrite the partitions where ``column`` is in ``values`` with ``df``."""
        replaced_suffixes = tuple(f"/{column}={value}" for value in values)
        retained_writes = []
        for write in self.tables.get(table, ()):
            live_paths = write.live_partitions
            if live_paths is None:
                live_paths = self.folder.glob(f"{write.folder}/{column}=*")
            if live_paths := [
                path for path in live_paths if not path.endswith(replaced_suffixes)
            ]:
                retained_writes.append(replace(write, live_partitions=live_paths))
        self.tables[table] = retained_writes
        return self.append(table, df, [column])

    def merge_newest_writes(self, table: str) -> None:
        """Compact the table's newest writes if it has more than ``MAX_WRITES``.

        Compaction stops at the first write with over twice the rows of all newer ones combined.
        The remaining writes therefore at least double in size with age, and each row is rewritten
        a logarithmic number of times.
        """
        older = list(self.tables[table])
        if len(older) <= MAX_WRITES:
            return
        to_merge = [older.pop(), older.pop()]
        while older and older[-1].n_rows <= 2 * sum(write.n_rows for write in to_merge):
            to_merge.append(older.pop())
        self.tables[table] = older
        for writes in _group_by_schema(to_merge[::-1]):
            if len(writes) == 1:
                self.tables[table] += writes
            else:
                df = _read_writes(self.spark, self.folder, table, writes)
                partition_by = writes[0].partition_by
                self.append(table, df.hint("rebalance", *partition_by), partition_by)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle ``df`` by its partition columns if a task could hit the open file limit.

    Such a task would sort its whole input split. In files written by other tools a split can be
    arbitrarily large, as it is at least one row group. After the shuffle each task has either few
    partitions or few rows. Counting the partitions costs an extra scan of their source columns.
    """
    n_partitions = df.select(*partition_by).distinct().count() if partition_by else 1
    if n_partitions <= 1 or n_partitions < max_open_files(df.sparkSession):
        return df
    return df.hint("rebalance", _SHUFFLE_PARTITIONS, *partition_by)


def _group_by_schema(writes: Sequence[_WriteEntry]) -> list[list[_WriteEntry]]:
    groups = defaultdict(list)
    for write in writes:
        groups[write.schema].append(write)
    return list(groups.values())


def _read_writes(
    spark: SparkSession, folder: Folder, table: str, writes: Sequence[_WriteEntry]
) -> DataFrame:
    schema = StructType.fromJson(json.loads(writes[0].schema))
    paths = [f"{folder.root}/{path}" for write in writes for path in write.paths()]
    if not paths:
        return empty_frame(spark, schema)
    reader = spark.read.option("basePath", f"{folder.root}/{table}").schema(schema)
    return reader.parquet(*paths).select([f"`{name}`" for name in schema.names])


def _commit_path(commit_no: int) -> str:
    return f"_commits/{commit_no:010d}.json"


def _latest_commit(folder: Folder) -> int:
    """Binary search for the latest commit. Numbers are contiguous, so no listing is needed."""

    def is_missing(commit_no: int) -> bool:
        return not folder.exists(_commit_path(commit_no))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and return the stored table."""
    store = TableStore(df.sparkSession, path)
    with store.commit() as changes:
        changes.replace(
            ROWS_TABLE, repartition_for_write(df, partition_by), partition_by
        )
    return store.read()
