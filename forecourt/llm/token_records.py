"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory of shards. All numbers are little-endian.

``<shard>.records``
    For each document: the payload length (8 bytes), the masked CRC-32 of that length (4), the
    payload, and its masked CRC-32 (4). A payload holds the ``doc_id`` (8), its not-null flag (1),
    the byte width of a token id (1: two if all ids fit, otherwise four), and the token ids.
``<shard>.index``
    For each record, plus a final end-of-file entry: the byte offset (8) and token offset (8).
``manifest``
    Parquet, one row per shard: ``shard``, ``n_records``, ``n_tokens`` and ``first_token``.

Each task attempt writes uniquely named shards. The manifest is written last and lists only shards
from attempts that Spark commits, so a lost executor at worst leaves orphan files.
"""

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from struct import calcsize, pack, unpack_from
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from tokenizers import AddedToken, Tokenizer

from forecourt.llm.arrays import (
    concat_lists,
    list_array,
    lengths_to_offsets,
    pack_int_lists,
    run_bounds,
    split_words,
)
from forecourt.llm.batches import (
    BATCH_BYTES,
    PieceCache,
    map_batches,
    share,
    iter_slices,
)
from forecourt.llm.columns import text_or_empty
from forecourt.operators.ordering import running_count
from forecourt.session import task_count
from forecourt.sources.tasks.transfer import filesystem_of
from forecourt.storage.files import Folder

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<q?B"
_INDEX_DTYPE = np.dtype([("offset", "<i8"), ("tokens", "<i8")])

# Added to the rotated CRC so that data with embedded checksums does not trivially pass validation.
_CRC_MASK_DELTA = 0xA282EAD8

# Words never contain whitespace, so this can be added as a token that marks word boundaries.
_WORD_SEPARATOR = "\n"


class TextEncoder:
    """Encoder backed by a ``tokenizers`` file. Special tokens in the input are treated as text.

    Set ``by_word`` only if the tokenizer discards whitespace and never merges across it. Each
    worker then encodes each distinct word once and caches the result.
    """

    def __init__(self, path: str | Path, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._words = PieceCache() if by_word else None
        if by_word:
            self._tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._words is None:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        words, indices, offsets = split_words(texts)
        return concat_lists(
            self._words.ids(words, self._encode_words).take(indices), offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in one tokenizer call, which is twice as fast as one call per word."""
        ids = self._ids(
            _WORD_SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False), ""])
        )
        sep_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        )
        return list_array(
            np.delete(ids, sep_indices), sep_indices - np.arange(len(sep_indices))
        )

    def _ids(self, text: str) -> np.ndarray:
        # Each task has a single core, and ``encode_special_tokens`` does not survive pickling.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def write_token_records(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    path: str,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the records sorted by ``doc_id``.

    Null or empty text produces a record containing only the EOS token. Null ids sort last, ties
    are broken by text hash, and duplicate rows are preserved. Records never span shards, regardless
    of length. Other columns are ignored. Empty input produces a dataset with no shards.
    Raises ``FileExistsError`` if ``path`` already contains a dataset.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{folder.root} already holds token records")
    root = folder.root
    broadcast_encoder = share(spark, encoder)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(),
                broadcast_encoder.value.encode(chunk["text"]),
            ):
                yield _serialize_record(
                    doc_id, np.append(ids.values.to_numpy(), eos_id)
                ), len(ids) + 1

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        records = iter_records(batches)
        partition_id = TaskContext.get().partitionId()
        for shard_idx, first in enumerate(records):
            shard = f"{partition_id:07d}-{shard_idx:05d}-{uuid4().hex}"
            n_records, n_tokens = _write_shard(
                root, shard, chain([first], records), shard_bytes
            )
            yield [shard], [n_records], [n_tokens]

    # The input partition id acts as a salt, spreading heavily duplicated rows over several ranges.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = map_batches(
        sorted_docs, write_partition, "shard string, n_records bigint, n_tokens bigint"
    )
    first_token = (col("n_through") - col("n_tokens")).alias("first_token")
    manifest = running_count(shards, [], ["shard"], "n_tokens").select(
        *shards.columns, first_token
    )
    manifest.write.parquet(f"{root}/manifest")


def read_token_records(
    spark: SparkSession, path: str, seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    With a ``seed``, shards are randomly assigned to tasks and each shard's records are read in
    random order by seeking to their offsets. A checksum mismatch fails the read.
    With ``packed``, token ids are returned as binary, four little-endian bytes per id.
    """
    root = Folder(spark, path).root

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            rng = None if seed is None else np.random.default_rng(abs(row["turn"]))
            for doc_ids, token_offsets, ids in _read_shard(root, row["shard"], rng):
                yield doc_ids, row["first_token"] + token_offsets, (
                    pack_int_lists(ids) if packed else ids
                )

    shards = (
        spark.read.parquet(f"{root}/manifest")
        .withColumn("turn", xxhash64(lit(seed or 0), "first_token"))
        .repartitionByRange(task_count(spark), "turn")
        .sortWithinPartitions("turn")
    )
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        shards, read_partition, f"doc_id bigint, start bigint, token_ids {ids_type}"
    )


def _write_shard(
    root: str, shard: str, records: Iterator[tuple[bytes, int]], shard_bytes: int
) -> tuple[int, int]:
    """Write records until the shard is full, and return its record and token counts."""
    fs, folder = filesystem_of(root)
    fs.create_dir(folder)
    index = bytearray(_INDEX_DTYPE.itemsize)
    offset = 0
    total_tokens = 0
    with fs.open_output_stream(f"{folder}/{shard}.records", buffer_size=1 << 20) as out:
        for record, n_tokens in records:
            offset, total_tokens = offset + out.write(record), total_tokens + n_tokens
            index += pack(_LENGTH, offset) + pack(_LENGTH, total_tokens)
            if offset >= shard_bytes:
                break
    with fs.open_output_stream(f"{folder}/{shard}.index") as out:
        out.write(index)
    return len(index) // _INDEX_DTYPE.itemsize - 1, total_tokens


def _read_shard(
    root: str, shard: str, rng: np.random.Generator | None
) -> Iterator[tuple]:
    fs, folder = filesystem_of(root)
    with fs.open_input_file(f"{folder}/{shard}.index") as source:
        index = np.frombuffer(source.read(), _INDEX_DTYPE)
    offsets = index["offset"]
    sizes = np.diff(index["offset"])
    read_order = np.arange(len(sizes)) if rng is None else rng.permutation(len(sizes))
    with fs.open_input_file(f"{folder}/{shard}.records") as source:
        for begin, end in pairwise(
            run_bounds(np.cumsum(sizes[read_order]) // BATCH_BYTES)
        ):
            batch_indices = read_order[begin:end]
            if rng is None:
                reader = pa.BufferReader(
                    source.read_at(sizes[batch_indices].sum(), offsets[begin])
                )
                frames = [reader.read(size) for size in sizes[batch_indices]]
            else:
                frames = [source.read_at(sizes[i], offsets[i]) for i in batch_indices]
            doc_ids, ids = zip(*(_deserialize_record(frame, shard) for frame in frames))
            token_ids = list_array(
                np.concatenate(ids).astype(np.int32),
                lengths_to_offsets([*map(len, ids)]),
            )
            yield pa.array(doc_ids, pa.int64()), index["tokens"][
                batch_indices
            ], token_ids


def _append_checksum(data: bytes) -> bytes:
    """Return ``data`` followed by its masked CRC-32."""
    crc = zlib.crc32(data)
    return data + pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _frame_payload(payload: bytes) -> bytes:
    return _append_checksum(pack(_LENGTH, len(payload))) + _append_checksum(payload)


def _serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    header = pack(_HEAD, doc_id or 0, doc_id is not None, width)
    return _frame_payload(header + ids.astype(f"<u{width}").tobytes())


def _deserialize_record(frame: bytes, shard: str) -> tuple[int | None, np.ndarray]:
    payload = frame[calcsize(_LENGTH) + calcsize(_CHECKSUM) : -calcsize(_CHECKSUM)]
    if _frame_payload(payload) != frame:
        raise ValueError(f"A record of shard {shard} fails its length or checksum")
    doc_id, has_id, width = unpack_from(_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=calcsize(_HEAD)
    )
