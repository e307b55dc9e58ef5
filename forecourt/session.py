"""SparkSession setup for the CLI, and helpers for reading and overriding session config."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

ROWS_PER_TASK_CONF = "spark.forecourt.rowsPerTask"
BROADCAST_BYTES_CONF = "spark.forecourt.broadcastBytes"
BYTES_PER_TASK_CONF = "spark.forecourt.bytesPerTask"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Cap the partition count, since size estimates for joins can be far too high.
_MAX_PARTITIONS = 20_000


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            ARROW_BATCH_BYTES_CONF: str(8 << 20),
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, *shuffled: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that the task count scales with the input.

    Price rows expand to about 30x their on-disk size in a sort or hash table, so a default-sized
    split needs gigabytes of memory. The shuffle partition count scales with the size of the
    ``shuffled`` tables. Settings that already produce smaller tasks are left unchanged.
    """
    max_bytes = int(spark.conf.get(BYTES_PER_TASK_CONF, str(8 << 20)))
    settings = {
        key: str(max_bytes)
        for key in _PARTITION_SIZE_CONFS
        if _get_conf_bytes(spark, key) > max_bytes
    }
    input_bytes = sum(estimated_bytes(df) for df in shuffled if df.inputFiles())
    n_partitions = math.ceil(min(input_bytes / max_bytes, _MAX_PARTITIONS))
    if n_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or task_count(spark)
    ):
        settings[_INITIAL_PARTITIONS_CONF] = str(n_partitions)
    with overriding(spark, settings):
        yield


@contextmanager
def sorting_tasks(spark: SparkSession, *shuffled: DataFrame) -> Iterator[None]:
    """Apply ``small_tasks`` with a quarter of the split size, for tasks that sort and shuffle.

    A sort retains duplicate rows, and a shuffle to many partitions buffers every row again.
    """
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with small_tasks(spark, *shuffled):
        with overriding(
            spark,
            {
                split_size_key: str(
                    math.ceil(_get_conf_bytes(spark, split_size_key) / 4)
                )
            },
        ):
            yield


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    By default each task sorts all its rows first, and a split cannot be smaller than an input row
    group. Tasks fall back to sorting at 32 open files, or at the user's limit if one is set.
    """
    with overriding(spark, {_MAX_OPEN_FILES_CONF: str(max_open_files(spark))}):
        yield


def max_open_files(spark: SparkSession) -> int:
    """Return the per-task open file limit at which a partitioned write falls back to sorting."""
    return int(spark.conf.get(_MAX_OPEN_FILES_CONF, "32"))


def _get_conf_bytes(spark: SparkSession, key: str) -> float:
    """Parse a size setting such as ``16m`` into bytes. Return infinity if unset or unparseable."""
    size_match = re.fullmatch(
        r"(\d+)([kmgtp]?)i?b?", (spark.conf.get(key, None) or "").strip().lower()
    )
    return (
        int(size_match[1]) * 1024 ** "bkmgtp".index(size_match[2] or "b")
        if size_match
        else math.inf
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MiB, unless a limit is already set.

    The setting is not restored, because Spark only reads it when a DataFrame is evaluated.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(4 << 20))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold, in measured uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 << 20)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_count(spark: SparkSession) -> int:
    """Return a partition count that uses the whole cluster, for costly stages with small inputs."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate for a DataFrame (the file size for a stored table)."""
    return float(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(null_columns).limit(0)
