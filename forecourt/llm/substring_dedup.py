"""Cross-document substring deduplication using suffix arrays over size-bounded blocks.

``repeat_candidates`` assigns all occurrences of a window to the same group. Groups are packed into
blocks, and ``burrows_wheeler`` identifies the equal windows within each block. A group too large
for one block is split into parts. Each part resolves all but its earliest occurrences locally, and
only those are then compared across parts.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from forecourt.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_bounds,
)
from forecourt.llm.batches import batch_udf
from forecourt.llm.burrows_wheeler import prefix_classes
from forecourt.llm.columns import pack_columns, unpack_columns
from forecourt.llm.repeat_candidates import find_candidate_segments
from forecourt.operators.joins import adaptive_join
from forecourt.session import task_count
from forecourt.storage.scratch import materialize_and_clean_up, materialize

_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_REMOVAL_ARROW_TYPE = pa.struct(
    [("removed", _SPANS_ARROW_TYPE), ("kept_bytes", pa.binary())]
)
_REMOVAL_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 512 << 10,
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a lower id.

    Adds ``removed``, the maximal removed byte ranges of the UTF-8 text (``start``, exclusive
    ``end``), and ``kept_bytes``, the remaining bytes. Matches are computed on the original input
    and never cross document boundaries. With ``whole_characters``, a character is removed only if
    all its bytes are, so the output is valid UTF-8.

    Null text is treated as empty, and texts are never truncated. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id keep their full
    text and do not affect other rows. Empty input produces an empty result.
    """
    doc_id = col("doc_id").cast("bigint")
    content = _text_to_bytes(col("text"))
    key = struct(doc_id.alias("doc_id"), xxhash64(content).alias("text_hash"))
    texts = (
        docs.filter(doc_id.isNotNull() & (octet_length("text") >= length))
        .select(key.alias("key"), content.alias("bytes"))
        .select("key.*", "bytes")
    )
    spans = materialize_and_clean_up(
        docs.sparkSession,
        "spans",
        lambda: _find_duplicate_spans(texts, length, block_bytes),
    )
    remove_spans_udf = batch_udf(
        partial(_remove_spans, whole_characters=whole_characters), _REMOVAL_SCHEMA
    )
    # Both join sides come directly from a shuffle, so AQE can split skew caused by duplicate rows.
    with_spans = pack_columns(docs, key=key).join(spans.frame, "key", "left")
    deduplicated = with_spans.withColumn(
        "cut", remove_spans_udf(_text_to_bytes(col("row.text")), "spans")
    )
    return unpack_columns(
        deduplicated, removed=col("cut.removed"), kept_bytes=col("cut.kept_bytes")
    )


def _text_to_bytes(text: Column) -> Column:
    return coalesce(text.cast("binary"), lit(b""))


def _find_duplicate_spans(texts: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` to remove for each text ``key``."""
    block_runs = (
        _assign_blocks(find_candidate_segments(texts, length), block_bytes)
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_duplicate_windows(block, length),
            "doc_id bigint, text_hash bigint, start bigint, end bigint, unsettled binary",
        )
    )
    runs = materialize(block_runs, "judged-runs").frame
    local_duplicates = runs.filter(col("unsettled").isNull()).drop("unsettled")
    return (
        _find_duplicates_across_parts(runs.filter(col("unsettled").isNotNull()), length)
        .unionByName(local_duplicates)
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )


def _find_duplicates_across_parts(runs: DataFrame, length: int) -> DataFrame:
    """Find windows that are the earliest occurrence in their own part but not across all parts.

    A window can occur in every part of a very large group, so its rows must not all be shuffled to
    a single task.
    """
    doc_id = col("doc_id")
    start = col("start")
    offset = col("offset")
    offsets = explode(sequence(lit(0), F.length("unsettled") - length))
    windows = runs.withColumn("offset", offsets).select(
        "doc_id",
        "text_hash",
        (start + offset).alias("start"),
        substring("unsettled", offset + 1, length).alias("window"),
    )
    shared_windows = (
        windows.groupBy("window")
        .agg(nullif(F.min(doc_id), F.max(doc_id)).alias("first_id"))
        .dropna()
    )
    return (
        adaptive_join(windows, shared_windows, ["window"])
        .filter(doc_id > col("first_id"))
        .select("doc_id", "text_hash", "start", (start + length).alias("end"))
    )


def _assign_blocks(segments: DataFrame, block_bytes: int) -> DataFrame:
    """Add a ``block`` id and ``is_part``, which flags blocks holding part of an oversized group."""
    n_bytes = F.sum(F.length("bytes"))
    with_ids = segments.withColumn("number", monotonically_increasing_id())
    materialized = materialize(with_ids, "stretches", n_bytes=n_bytes)
    # Hash partitioning fills blocks unevenly, so target an average size well below the limit.
    target_bytes = block_bytes / 4
    oversized_groups = (
        materialized.frame.groupBy("group")
        .agg(when(n_bytes > block_bytes, ceil(n_bytes / target_bytes)).alias("n_parts"))
        .dropna()
    )
    n_blocks = math.ceil((materialized.figures["n_bytes"] or 1) / target_bytes)
    salt = pmod(xxhash64("number"), "n_parts")
    unsalted_block = pmod(xxhash64("group"), lit(n_blocks))
    return (
        adaptive_join(materialized.frame, oversized_groups, ["group"], "left")
        .withColumn("is_part", col("n_parts").isNotNull())
        .withColumn(
            "block",
            when(col("is_part"), xxhash64("group", salt)).otherwise(unsalted_block),
        )
        .drop("group", "number", "n_parts")
        .repartition(task_count(segments.sparkSession), "block")
    )


def _find_duplicate_windows(block: pa.Table, length: int) -> pa.Table:
    """Return runs of consecutive windows that also occur under a lower document id in the block.

    If the block is part of a split group, also return the remaining runs with their bytes, so they
    can be compared across parts.
    """
    data, offsets = flat_bytes(block["bytes"].combine_chunks())
    n_windows = np.diff(offsets) - length + 1
    position = concat_ranges(offsets[:-1], n_windows)
    segment_idx = parent_row_indices(n_windows)
    window_class = prefix_classes(data, length)[position]
    doc_id = block["doc_id"].to_numpy()[segment_idx]
    min_doc_id = np.full(len(data), doc_id.max())
    np.minimum.at(min_doc_id, window_class, doc_id)
    is_duplicate = doc_id > min_doc_id[window_class]

    bounds = run_bounds(segment_idx, is_duplicate)
    run_starts = bounds[:-1]
    should_emit = (
        is_duplicate[run_starts] | block["is_part"].to_numpy()[segment_idx[run_starts]]
    )
    run_starts = run_starts[should_emit]
    n_bytes = np.diff(bounds)[should_emit] + length - 1
    source = block.select(["doc_id", "text_hash", "start"]).take(
        segment_idx[run_starts]
    )
    start = (
        source["start"].to_numpy()
        + position[run_starts]
        - offsets[segment_idx[run_starts]]
    )
    unresolved_lengths = np.where(is_duplicate[run_starts], 0, n_bytes)
    unresolved_bytes = binary_array(
        data[concat_ranges(position[run_starts], unresolved_lengths)],
        lengths_to_offsets(unresolved_lengths),
    )
    runs = pa.table(
        {
            "doc_id": source["doc_id"],
            "text_hash": source["text_hash"],
            "start": start,
            "end": start + n_bytes,
            "unsettled": pc.if_else(is_duplicate[run_starts], None, unresolved_bytes),
        }
    )
    # Deduplicate the identical runs produced by duplicate input rows.
    return runs.group_by(runs.column_names, use_threads=False).aggregate([])


def _remove_spans(
    contents: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    results = []
    for content, doc_spans in zip(contents.to_pylist(), spans.to_pylist()):
        runs = []
        for span in doc_spans or ():
            if runs and span["start"] <= runs[-1][1]:
                runs[-1] = runs[-1][0], max(runs[-1][1], span["end"])
            else:
                runs.append((span["start"], span["end"]))
        if whole_characters:
            runs = [
                run
                for run in (_trim_to_char_boundaries(content, *run) for run in runs)
                if run[0] < run[1]
            ]
        bounds = [0, *(offset for run in runs for offset in run), len(content)]
        kept_bytes = b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results.append((runs, kept_bytes))
    return pa.array(results, _REMOVAL_ARROW_TYPE)


def _trim_to_char_boundaries(content: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a byte range so that it covers only complete UTF-8 characters."""

    def is_continuation_byte(offset: int) -> bool:
        return offset < len(content) and content[offset] & 0xC0 == 0x80

    while start < end and is_continuation_byte(start):
        start += 1
    while start < end and is_continuation_byte(end):
        end -= 1
    return start, end
