"""Byte-level BPE encoding and decoding with a two-tier lookup.

A regex splits each text into pre-tokens. A minimal perfect hash resolves those that exactly match
a vocabulary token. The rest go through BPE merging, using a linked list of their bytes and a heap
of adjacent pairs. Each worker caches its merge results, and no shuffle is required.
"""

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from forecourt.llm.arrays import (
    concat_lists,
    list_array,
    lengths_to_offsets,
    pack_int_lists,
    struct_array,
)
from forecourt.llm.batches import BATCH_BYTES, PieceCache, batch_udf, share
from forecourt.llm.columns import text_or_empty, with_fields
from forecourt.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._whole = PerfectHash(pa.array(ranks.keys(), pa.binary()))
        self._whole_ids = np.fromiter(ranks.values(), np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._merged = PieceCache()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a file with one Base64 token and its rank per line. Only the driver needs access."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(line[0]): int(line[1]) for line in lines if line}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        matches = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        pieces_per_text = [
            pa.array(text_matches, pa.string()) for text_matches in matches
        ]
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        ids = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        return concat_lists(ids, lengths_to_offsets([*map(len, pieces_per_text)]))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(list_array(tokens, offsets), b""), None
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        vocab_indices = self._whole.find(pieces)
        is_miss = vocab_indices < 0
        hits = self._whole_ids[vocab_indices[~is_miss]]
        merged = self._merged.ids(pieces.filter(is_miss), self._merge_each)
        hits_then_misses = pa.concat_arrays(
            [list_array(hits, np.arange(len(hits) + 1)), merged]
        )
        take_indices = (
            np.where(is_miss, len(hits) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        )
        return hits_then_misses.take(take_indices)

    def _merge_each(self, pieces: pa.Array) -> pa.Array:
        ids = [
            *map(self._merge, pieces.cast(pa.binary()).to_numpy(zero_copy_only=False))
        ]
        return list_array(
            np.fromiter(chain(*ids), np.int32), lengths_to_offsets([*map(len, ids)])
        )

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merges remain."""
        get_rank, n = self._ranks.get, len(piece)
        # Segments are indexed by start offset. An end of 0 marks one merged into its predecessor.
        ends = list(range(1, n + 1))
        prev_start = list(range(-1, n))
        pairs = (
            (get_rank(piece[start : start + 2]), start, start + 2)
            for start in range(n - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if end < n and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without truncation or special tokens.

    Null or empty text yields an empty array. Merging takes O(n log n) for a pre-token of any
    length, and rank ties go to the leftmost pair. Rows are encoded independently, regardless of
    duplicates or other column values. Empty input produces an empty DataFrame.
    """
    broadcast = share(docs.sparkSession, tokenizer)
    encode_udf = batch_udf(
        lambda texts: broadcast.value.encode(texts), "array<int>", BATCH_BYTES
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null for null input or unknown ids."""
    broadcast = share(encoded_df.sparkSession, tokenizer)
    decode_udf = batch_udf(lambda ids: broadcast.value.decode(ids), "binary")
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer: ByteBpe, packed: bool = False) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF, using one Python worker instead of two.

    If ``packed`` is set, token ids are returned as bytes in little-endian uint32 format.
    """
    broadcast = share(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast.value.encode(texts)
        token_ids = pack_int_lists(ids) if packed else ids
        return struct_array(token_ids=token_ids, decoded=broadcast.value.decode(ids))

    ids_type = "binary" if packed else "array<int>"
    udf = batch_udf(
        encode_and_decode, f"token_ids {ids_type}, decoded binary", BATCH_BYTES
    )
    return with_fields(docs, udf(text_or_empty()))
