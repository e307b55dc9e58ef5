"""Parse staged CSV blocks into records or value counts."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from forecourt.sources.tasks.csv_text import parse_block

# Limits on how much is parsed at once. The block count is capped too, since even a tiny block
# allocates buffers for every column.
PIECE_BYTES = 2 << 20
PIECE_BLOCKS = 64


def record_batches(
    batches: Iterator[pa.RecordBatch], names: Mapping[str, str], markers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse blocks into the columns mapped by ``names``, plus archive ID, record number and period."""
    columns = [*names.values(), "archive_id", "record_no", "ano_ref", "semestre_ref"]
    for batch in _pieces(batches):
        parsed_blocks = [
            parse_block(*block, list(names), markers) for block in _iter_blocks(batch)
        ]
        n_records = np.array([len(fields[0]) for fields in parsed_blocks])
        block_indices = np.repeat(np.arange(len(batch)), n_records)
        offsets = batch["records_before"].to_numpy() - (
            np.cumsum(n_records) - n_records
        )
        record_no = np.arange(1, len(block_indices) + 1) + offsets[block_indices]
        archive_id, *period = (
            batch.select(["archive_id", *columns[-2:]]).take(block_indices).columns
        )
        fields = (
            _concat_chunked_arrays(arrays).combine_chunks()
            for arrays in zip(*parsed_blocks)
        )
        yield pa.record_batch([*fields, archive_id, record_no, *period], columns)


def value_count_batches(
    batches: Iterator[pa.RecordBatch], markers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial value counts for each column in each sub-batch of blocks."""
    for batch in _pieces(batches):
        arrays_by_column = defaultdict(list)
        for text, header in _iter_blocks(batch):
            names = list(dict.fromkeys(header))
            for name, array in zip(names, parse_block(text, header, names, markers)):
                arrays_by_column[name].append(array)
        for name, arrays in arrays_by_column.items():
            values, counts = _concat_chunked_arrays(arrays).value_counts().flatten()
            yield pa.record_batch(
                {
                    "column_name": pa.repeat(name, len(values)),
                    "text": values,
                    "n": counts,
                }
            )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches into sub-batches on reaching ``PIECE_BYTES`` or ``PIECE_BLOCKS``."""
    for batch in batches:
        start, n_bytes = 0, 0
        for end, text in enumerate(batch["text"], 1):
            n_bytes += text.as_buffer().size
            if (
                n_bytes >= PIECE_BYTES
                or end - start == PIECE_BLOCKS
                or end == len(batch)
            ):
                yield batch.slice(start, end - start)
                start, n_bytes = end, 0


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[bytes, list[str]]]:
    return zip((text.as_py() for text in batch["text"]), batch["header"].to_pylist())


def _concat_chunked_arrays(arrays: Sequence[pa.ChunkedArray]) -> pa.ChunkedArray:
    return pa.chunked_array([chunk for array in arrays for chunk in array.chunks])
