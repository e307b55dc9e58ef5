import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.batches import PieceCache
from forecourt.llm.byte_bpe import ByteBpe, decode, encode
from forecourt.llm.inputs import (
    BYTE_VOCABULARY_FILE,
    WORD_TOKENIZER_FILE,
    tokenizer_file,
)
from forecourt.llm.perfect_hash import PerfectHash
from forecourt.llm.token_records import (
    TextEncoder,
    read_token_records,
    write_token_records,
)
from tests.helpers import column, collect_sorted_rows
from tests.llm.brute_force import byte_encoding, reference_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_input_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)

texts_strategy = st.lists(
    st.text("".join(EDGE_CASE_TEXTS[1:]) + "   aaee'", max_size=40), min_size=1
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(tokenizer_file(BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return byte_encoding()


@pytest.fixture(scope="module")
def encoders():
    return [
        TextEncoder(tokenizer_file(WORD_TOKENIZER_FILE), by_word)
        for by_word in (True, False)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=3), min_size=1, unique=True), st.lists(st.binary()))
def test_perfect_hash_finds_all_keys_without_false_positives(keys, probe_keys):
    indices = PerfectHash(pa.array(keys)).find(pa.array(keys + probe_keys)).tolist()
    assert indices == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_encoding_matches_reference_tokenizers(vocabulary, library, encoders, texts):
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == [*map(library.encode_ordinary, texts)]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]
    per_word_ids, full_text_ids = (
        encoder.encode(pa.array(texts)).to_pylist() for encoder in encoders
    )
    assert per_word_ids == full_text_ids


def test_cache_encodes_only_misses_and_stays_correct_when_full():
    cache, cache_misses = PieceCache(max_bytes=60), []

    def encode_code_points(pieces: pa.Array) -> pa.Array:
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [[ord(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    for pieces in ("ab", "cbd", "dza"):
        assert cache.ids(pa.array([*pieces]), encode_code_points).to_pylist() == [
            [ord(p)] for p in pieces
        ]
    assert "".join(cache_misses) == "abcddz"


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 20_001),
        (2, generate_text(2, 4_000).replace(" ", "")),
    ]
    actual = decode(encode(documents(spark, rows), vocabulary), vocabulary).collect()
    assert [row.token_ids for row in actual] == [
        library.encode_ordinary(t or "") for _, t in rows
    ]
    assert [row.decoded for row in actual] == [
        (text or "").encode() for _, text in rows
    ]
    assert_preserves_input_columns(actual)
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(vocabulary):
    token_ids = pa.array([None, [], [1, None], [-1], [10**6]], pa.list_(pa.int32()))
    assert vocabulary.decode(token_ids).to_pylist() == [None, b"", None, None, None]


def test_records_round_trip_in_order_and_shuffled(spark, encoders, tmp_path):
    path = str(tmp_path / "token ids")
    rows = [
        *make_edge_case_rows(),
        *((n * 37 % 101, generate_text(n, 20)) for n in range(101)),
    ]
    write_token_records(documents(spark, rows), encoders[0], 2, path, shard_bytes=4_000)
    actual = sorted(
        read_token_records(spark, path).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*rows)
    assert collect_sorted_rows(
        (row.doc_id, row.token_ids) for row in actual
    ) == collect_sorted_rows(
        (doc_id, [*token_ids, 2])
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts))
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(r.token_ids) for r in actual[:-1]),
    ]

    shuffled_rows, same_seed_rows, other_seed_rows = (
        read_token_records(spark, path, seed).collect() for seed in (1, 1, 2)
    )
    assert (
        shuffled_rows == same_seed_rows != other_seed_rows
        and sorted(other_seed_rows, key=lambda row: row.start) == actual
    )
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, rows), encoders[0], 2, path)


def test_record_binary_layout_and_checksum_validation(spark, encoders, tmp_path):
    def append_checksum(data: bytes) -> bytes:
        crc_bits = f"{zlib.crc32(data):032b}"
        return data + struct.pack(
            "<I", (int(crc_bits[17:] + crc_bits[:17], 2) + 0xA282EAD8) % 2**32
        )

    write_token_records(
        documents(spark, [(7, None)]), encoders[0], 70_000, str(tmp_path)
    )
    (shard,) = tmp_path.glob("*.records")
    record = append_checksum(struct.pack("<Q", 14)) + append_checksum(
        struct.pack("<q?BI", 7, True, 4, 70_000)
    )
    assert shard.read_bytes() == record
    assert shard.with_suffix(".index").read_bytes() == struct.pack(
        "<4q", 0, 0, len(record), 1
    )
    (tmp_path / "0000000-00000-of-a-lost-executor.records").write_bytes(record[:9])
    assert column(read_token_records(spark, str(tmp_path)), "token_ids") == [[70_000]]

    # Corrupt the record by flipping one bit of the last token ID.
    shard.write_bytes(record[:-5] + b"\1" + record[-4:])
    with pytest.raises(Exception, match="checksum"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_dataset_round_trips(spark, encoders, tmp_path):
    write_token_records(documents(spark, []), encoders[0], 2, str(tmp_path))
    assert read_token_records(spark, str(tmp_path)).collect() == []
