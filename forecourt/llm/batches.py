"""Helpers for running NumPy and Arrow code over a task's batches in bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from forecourt.llm.arrays import run_bounds

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Minimum size counted per row, which also caps the row count of a slice of short texts.
_ROW_BYTES = 128

# Minimum size counted per cache insert, which caps the number of cached chunks.
_MIN_CHUNK_BYTES = 64 << 10


def iter_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices that fit in ``max_bytes``, not counting each one's last text."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _ROW_BYTES)
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(*bounds) for bounds in pairwise(run_bounds(offsets // max_bytes).tolist())
    )


def batch_udf(
    function: Callable[..., pa.Array], result_type: str, slice_bytes: int | None = None
) -> Callable[..., Column]:
    """Create an Arrow UDF. If set, ``slice_bytes`` slices batches by their first column's size."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = (
            [slice(None)]
            if slice_bytes is None
            else iter_slices(columns[0], slice_bytes)
        )
        results = [
            function(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        _release_memory()
        return pa.concat_arrays(results)

    _set_default_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields a sequence of columns per output batch."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(
                list(columns), names=[str(i) for i in range(len(columns))]
            )
        _release_memory()

    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _release_memory() -> None:
    """Release unused pool memory so idle workers do not hold peak allocations between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set. Spark's default is too large for text."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches sorted by ``keys`` to group boundaries, yielding each with its group offsets.

    Unlike ``applyInArrow``, this amortizes the per-batch overhead across many small groups.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
        remainder = batch[bounds[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


class PieceCache:
    """Cache of token ids by text piece, limited to ``max_bytes``.

    Entries are never evicted, since frequent pieces tend to appear early.
    """

    def __init__(self, max_bytes: int = 64 << 20):
        self._room = max_bytes
        self._pieces = [pa.array([], pa.string())]
        self._ids = [pa.array([], pa.list_(pa.int32()))]

    def ids(
        self, unique_pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each piece, calling ``encode`` on cache misses."""
        unique_pieces = unique_pieces.cast(pa.string())
        # Build the hash table on the batch, not the cache, to keep the per-batch lookup cheap.
        matches = pc.index_in(pa.chunked_array(self._pieces), unique_pieces)
        hit_indices = matches.drop_null().to_numpy()
        is_miss = np.bincount(hit_indices, minlength=len(unique_pieces)) == 0
        new_pieces = unique_pieces.filter(is_miss)
        cached_ids = pa.chunked_array(self._ids).filter(matches.is_valid())
        encoded = (
            encode(new_pieces[row_slice])
            for row_slice in iter_slices(new_pieces, 64 << 10)
        )
        new_ids = pa.concat_arrays([self._ids[0], *encoded])
        if new_pieces.nbytes + new_ids.nbytes <= self._room and len(new_pieces):
            self._room -= max(new_pieces.nbytes + new_ids.nbytes, _MIN_CHUNK_BYTES)
            self._pieces.append(new_pieces)
            self._ids.append(new_ids)
        take_indices = len(hit_indices) + np.cumsum(is_miss) - 1
        take_indices[hit_indices] = np.arange(len(hit_indices))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)
