"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and provides
size statistics that downstream steps can use to choose an execution strategy.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from forecourt.session import is_local, overriding
from forecourt.storage.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Upper bound on the fixed-length portion of a field in Spark's row format.
FIELD_BYTES = 24

# Write options for scratch tables with roughly as many rows as the job's input.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Shuffle files are not read again once a table is written, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame, its estimated in-memory size, and metrics observed on write."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any] = field(default_factory=dict)


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared storage path, valid until the application or ``scratch_scope`` ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit. Required in long-running applications."""
    with Folder(spark, _application_folder(spark)).temporary_subfolder(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        root = Folder(spark, shared_root(spark))
        _application_folders[app_id] = root.subfolder_until_exit("forecourt")
    return _application_folders[app_id]


def materialize(
    df: DataFrame,
    label: str,
    options: Mapping[str, str] | None = None,
    **figures: Column,
) -> MaterializedFrame:
    """Write ``df`` to a scratch table, computing the ``figures`` aggregates in the same pass."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    observation = Observation()
    observed_df = df.observe(
        observation,
        count("*").alias("_rows"),
        F.sum(_row_bytes(df)).alias("_bytes"),
        *(agg_expr.alias(name) for name, agg_expr in figures.items()),
    )
    with overriding(spark, _SHUFFLE_CLEANUP_SETTINGS):
        observed_df.write.options(**(options or {})).parquet(path)
    metrics = observation.get
    return MaterializedFrame(
        spark.read.schema(df.schema).parquet(path),
        n_rows=metrics["_rows"],
        n_bytes=metrics["_bytes"] or 0,
        figures={name: metrics[name] for name in figures},
    )


def materialize_and_clean_up(
    spark: SparkSession, label: str, build_fn: Callable[[], DataFrame]
) -> MaterializedFrame:
    """Materialize the result of ``build_fn``, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_fn(), label)


def _row_bytes(df: DataFrame) -> Column:
    size = lit(FIELD_BYTES * len(df.schema)).cast("bigint")
    for column in df.schema:
        if isinstance(column.dataType, _VARIABLE_LENGTH_TYPES):
            size += coalesce(octet_length(df[column.name].cast("string")), lit(0))
    return size
