"""Find candidate duplicate segments in a corpus, grouped so that identical windows share a group.

A window's *anchor* is the minimum hash of its half-length substrings (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows have the same anchor, so a window whose anchor occurs
in only one document has no duplicate in another and can be pruned without false negatives.

Each remaining window is assigned to its anchor's group, keyed by the anchor's first occurrence.
Consecutive windows of a duplicated passage therefore form a single segment in one group.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from forecourt.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_bounds,
    splitmix64,
    sliding_reduce,
    window_hashes,
)
from forecourt.llm.batches import map_batches, share, iter_slices
from forecourt.session import task_count
from forecourt.storage.scratch import materialize

# A run is a sequence of consecutive windows with the same anchor. Runs are shuffled as packed
# binary because one row per run would be larger than the text itself.
_RUN_DTYPE = np.dtype(
    [("anchor", "<u4"), ("doc_id", "<i8"), ("start", "<i4"), ("n_windows", "<u2")]
)
_REQUEST_DTYPE = np.dtype(
    [("group", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("n_windows", "<u2")]
)

# Split runs, segments and groups after about one page to bound their size for long documents.
_PAGE_BYTES = 1 << 15

_TEXT_BYTES_PER_BUCKET = 16 << 20

# An anchor is hot if its sample count reaches the threshold. Its runs are spread across buckets
# to avoid skew.
_SAMPLE_SHARE = 1 / 128
_HOT_ANCHOR_SAMPLE_THRESHOLD = 16
_MAX_HOT_ANCHORS = 100_000


def find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Extract candidate segments from rows of ``doc_id``, ``text_hash`` and ``bytes``.

    The result has the same columns plus ``start`` and ``group``. If a substring of ``length`` bytes
    occurs under two or more document ids, all its occurrences are in the same group.
    """
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    n_buckets = max(task_count(spark), math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET))
    hot = share(spark, _hot_anchors(texts.drop("text_hash"), length))
    runs = map_batches(
        texts.drop("text_hash"),
        lambda batches: (
            _partition_runs(batch, length, hot.value, n_buckets) for batch in batches
        ),
        "bucket bigint, runs binary",
    )
    requests = (
        runs.groupBy("bucket")
        .applyInArrow(
            lambda bucket: _build_requests(bucket, hot.value, n_buckets),
            "bucket bigint, runs binary",
        )
        .groupBy("bucket")
        .applyInArrow(_merge_adjacent_requests, "doc_id bigint, wanted binary")
    )
    return map_batches(
        texts.join(materialize(requests, "requests").frame, "doc_id"),
        lambda batches: (_extract_segments(batch, length) for batch in batches),
        "doc_id bigint, text_hash bigint, start bigint, group bigint, bytes binary",
    )


def _anchor_runs(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of all texts in the batch and their full 64-bit anchors."""
    run_arrays, anchors = [], []
    for row_slice in iter_slices(batch["bytes"], 64 << 10):
        data, offsets = flat_bytes(batch["bytes"][row_slice])
        half_length = (length + 1) // 2
        min_hashes = sliding_reduce(
            window_hashes(data, half_length), length - half_length + 1, np.minimum
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
        is_start[offsets] = is_start[::_PAGE_BYTES] = True
        bounds = np.flatnonzero(is_start)
        row_idx = parent_row_indices(np.diff(np.searchsorted(bounds, offsets)))
        n_windows = (
            np.minimum(bounds[1:], offsets[row_idx + 1] - length + 1) - bounds[:-1]
        )
        valid_idx = np.flatnonzero(n_windows > 0)
        runs = np.zeros(len(valid_idx), _RUN_DTYPE)
        runs["doc_id"] = batch["doc_id"][row_slice].to_numpy()[row_idx[valid_idx]]
        runs["start"], runs["n_windows"] = (
            bounds[valid_idx] - offsets[row_idx[valid_idx]],
            n_windows[valid_idx],
        )
        run_arrays.append(runs)
        anchors.append(min_hashes[bounds[valid_idx]])
    return np.concatenate(run_arrays), splitmix64(np.concatenate(anchors)).view(
        np.int64
    )


def _page_group_id(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return doc_id ^ (start // _PAGE_BYTES).astype(np.int64) << 47


def _hot_anchors(texts: DataFrame, length: int) -> pa.Table:
    """Return ``anchor`` and ``group`` for the hot anchors detected in a sample.

    The choice of hot anchors does not affect which duplicates are found.
    """

    def iter_anchor_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for runs, anchors in (_anchor_runs(batch, length) for batch in batches):
            yield anchors, _page_group_id(runs["doc_id"], runs["start"])

    return (
        map_batches(
            texts.sample(_SAMPLE_SHARE, seed=0),
            iter_anchor_groups,
            "anchor bigint, group bigint",
        )
        .groupBy("anchor")
        .agg(F.min("group").alias("group"), count("*").alias("n_runs"))
        .filter(col("n_runs") >= _HOT_ANCHOR_SAMPLE_THRESHOLD)
        .orderBy(desc("n_runs"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()
        .sort_by("anchor")
    )


def _partition_runs(
    batch: pa.RecordBatch, length: int, hot: pa.Table, n_buckets: int
) -> tuple:
    """Hash-partition a batch's runs by anchor and pack them per bucket.

    Anchors are truncated to 32 bits within a bucket; collisions only add candidates. The lowest
    values are reserved for hot anchor indices. Their groups are already known, so their runs can
    be assigned to any bucket.
    """
    runs, anchors = _anchor_runs(batch, length)
    bucket = (anchors >> 32) % n_buckets
    runs["anchor"] = np.maximum(anchors.astype(np.uint32), len(hot))
    if len(hot):
        hot_anchors = hot["anchor"].to_numpy()
        hot_idx = np.searchsorted(hot_anchors[:-1], anchors)
        is_hot = hot_anchors[hot_idx] == anchors
        runs["anchor"][is_hot] = hot_idx[is_hot]
        partition_id = TaskContext.get().partitionId()
        bucket[is_hot] = splitmix64(runs["doc_id"][is_hot] + partition_id) % n_buckets
    return _pack_by_bucket(runs, bucket)


def _pack_by_bucket(
    runs: np.ndarray, bucket: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(bucket[order])
    return bucket[order[bounds[:-1]]], binary_array(runs.take(order), bounds)


def _build_requests(bucket: pa.Table, hot: pa.Table, n_buckets: int) -> pa.Table:
    """Build segment requests for runs whose anchor is hot or occurs under multiple document ids.

    Requests are tagged with their anchor's group and packed into buckets by document id.
    """
    runs = flat_bytes(bucket["runs"].combine_chunks())[0].view(_RUN_DTYPE)
    order = np.argsort(runs["anchor"])
    anchor = runs["anchor"][order]
    doc_id = runs["doc_id"][order]
    bounds = run_bounds(anchor)
    anchor_offsets = bounds[:-1]
    anchor_idx = parent_row_indices(np.diff(bounds))
    first_doc_id = np.minimum.reduceat(doc_id, anchor_offsets)
    is_later_doc = doc_id > first_doc_id[anchor_idx]
    first_doc_start = np.maximum.reduceat(
        np.where(is_later_doc, 0, runs["start"][order]), anchor_offsets
    )
    group = _page_group_id(first_doc_id, first_doc_start)
    is_hot = anchor[anchor_offsets] < len(hot)
    group[is_hot] = hot["group"].to_numpy()[anchor[anchor_offsets][is_hot]]

    candidate_idx = np.flatnonzero(
        (is_hot | np.logical_or.reduceat(is_later_doc, anchor_offsets))[anchor_idx]
    )
    candidate_runs = runs.take(order[candidate_idx])
    requests = np.empty(len(candidate_idx), _REQUEST_DTYPE)
    requests["group"] = group[anchor_idx[candidate_idx]]
    for name in _RUN_DTYPE.names[1:]:
        requests[name] = candidate_runs[name]
    doc_buckets = (splitmix64(requests["doc_id"]) % n_buckets).astype(np.int64)
    return pa.table(_pack_by_bucket(requests, doc_buckets), ["bucket", "runs"])


def _merge_adjacent_requests(bucket: pa.Table) -> pa.Table:
    """Merge adjacent requests for the same group and return one packed row per document."""
    requests = flat_bytes(bucket["runs"].combine_chunks())[0].view(_REQUEST_DTYPE)
    requests = requests.take(np.lexsort((requests["start"], requests["doc_id"])))
    # Deduplicate requests produced by duplicate input rows.
    requests = requests.take(
        run_bounds(*(requests[name] for name in _REQUEST_DTYPE.names))[:-1]
    )
    window_offsets = lengths_to_offsets(requests["n_windows"])
    n_skipped = requests["start"] - window_offsets[:-1]
    bounds = run_bounds(
        requests["doc_id"],
        requests["group"],
        n_skipped,
        requests["start"] // _PAGE_BYTES,
    )
    merged = requests.take(bounds[:-1])
    merged["n_windows"] = np.diff(window_offsets[bounds])
    doc_bounds = run_bounds(merged["doc_id"])
    doc_id = merged["doc_id"][doc_bounds[:-1]]
    return pa.table({"doc_id": doc_id, "wanted": binary_array(merged, doc_bounds)})


def _extract_segments(batch: pa.RecordBatch, length: int) -> tuple:
    """Extract the bytes covered by the requested windows of each text."""
    data, offsets = flat_bytes(batch["bytes"])
    packed, packed_offsets = flat_bytes(batch["wanted"])
    requests, row_idx = packed.view(_REQUEST_DTYPE), parent_row_indices(
        np.diff(packed_offsets) // _REQUEST_DTYPE.itemsize
    )
    # Texts with the same id share requests, so a request may extend past the end of a text.
    remaining_bytes = np.diff(offsets)[row_idx] - requests["start"]
    n_bytes = np.minimum(
        requests["n_windows"].astype(np.int64) + length - 1, remaining_bytes
    )
    row_idx, requests, n_bytes = (
        values[n_bytes >= length] for values in (row_idx, requests, n_bytes)
    )
    return (
        batch["doc_id"].take(row_idx),
        batch["text_hash"].take(row_idx),
        requests["start"].astype(np.int64),
        requests["group"].copy(),
        binary_array(
            data[concat_ranges(offsets[row_idx] + requests["start"], n_bytes)],
            lengths_to_offsets(n_bytes),
        ),
    )
