"""Tests for reading a single ZIP archive. All corrupt test files are synthetic."""

import csv
import io
import random
import tracemalloc
import zipfile
from itertools import count
from unittest.mock import MagicMock, patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.sources.tasks import csv_text, unzip
from forecourt.sources.tasks.csv_text import parse_block
from forecourt.sources.tasks.unzip import ArchiveError, StorageError, read_blocks
from tests.helpers import make_zip


def read(content: bytes, is_stored: bool = False) -> tuple[list[str], list[list[str]]]:
    stored_file = unzip._StoredFile(
        pa.BufferReader(content), len(content), "made-up.zip"
    )
    blocks = list(read_blocks(stored_file if is_stored else io.BytesIO(content)))
    records = []
    for header, text, n_records in blocks:
        if n_records:
            columns = [
                column.to_pylist() for column in parse_block(text, header, header, ())
            ]
            assert len(columns[0]) == n_records
            records += map(list, zip(*columns))
    return blocks[-1].header, records


def zip_with_bad_checksum(content: bytes) -> bytes:
    return make_zip(content + b"END", method=zipfile.ZIP_STORED).replace(b"END", b"end")


@pytest.mark.parametrize("block_bytes", [2, 1 << 16])
@pytest.mark.parametrize(
    "text, header, records",
    [
        ("\ufeffa;b\r\n1;2\r\n", ["a", "b"], [["1", "2"]]),
        ('\ufeff"a;""x""";b', ['a;"x"', "b"], []),
        ("a;b\n\ufeff1;2", ["a", "b"], [["\ufeff1", "2"]]),
        ("\n  \r\na;b\n\n   \n;\n1\n\t", ["a", "b"], [["", ""], ["1", ""], ["\t", ""]]),
        ('a;b\n"1;\r\n\n2";"x""y"\n3', ["a", "b"], [["1;\r\n\n2", 'x"y'], ["3", ""]]),
        ('a;b\n5" pipe;"x"y\n "y;z"\n', ["a", "b"], [['5" pipe', "xy"], [' "y', 'z"']]),
        ('a\n""\n \n" "\n', ["a"], [[""], [" "]]),
        ("a;b\nx\ry;z\r\r\n1\r\r\n", ["a", "b"], [["x\ry", "z\r"], ["1\r", ""]]),
        ("a;;a\n1;2;3", ["a", "", "a"], [["1", "2", "1"]]),
    ],
)
def test_parses_header_and_records(text, header, records, block_bytes):
    with patch.object(unzip, "BLOCK_BYTES", block_bytes):
        assert read(make_zip(text)) == (header, records)


@pytest.mark.parametrize("block_bytes", [2, 1 << 16])
@pytest.mark.parametrize(
    "status, content",
    [
        ("bad_zip", b""),
        ("bad_zip", b"<html>not found</html>"),
        ("bad_zip", make_zip("a;b\n1;2")[:-10]),
        ("member_count", make_zip()),
        ("member_count", make_zip("a", "b")),
        ("bad_checksum", zip_with_bad_checksum(b"a\n1\n")),
        ("bad_checksum", zip_with_bad_checksum(b"a\n1;2\n\xe3o\n" + b"x\n" * 5000)),
        ("bad_encoding", make_zip("a\nS\xe3o".encode("latin-1"))),
        ("bad_encoding", make_zip(b"a\n1;2\n\xc3")),
        ("no_header", make_zip("")),
        ("no_header", make_zip("\ufeff \r\n\n")),
        ("bad_record", make_zip("a;b\n1;2\n1;2;")),
        ("bad_record", make_zip('a;b\n1;"2\n3;4\n')),
        ("bad_record", make_zip('a;b\n1;"2""')),
        ("bad_record", make_zip('"a;b\n')),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("is_stored", [False, True])
def test_corrupt_archive_reports_most_severe_error(
    status, content, block_bytes, is_stored
):
    with patch.object(unzip, "BLOCK_BYTES", block_bytes), pytest.raises(
        ArchiveError
    ) as exc_info:
        read(content, is_stored)
    assert exc_info.value.status == status


def test_parses_quoted_field_longer_than_lookahead_threshold():
    field = "opened\n" + "row\n" * 400_000
    with patch.object(csv_text, "LOOK_AHEAD_BYTES", 1000):
        assert read(make_zip(f'a\n"{field}"\nlast')) == (["a"], [[field], ["last"]])


def test_unclosed_quote_does_not_buffer_rest_of_file():
    content = make_zip('a\n"never closed\n' + "row\n" * 10_000_000)
    tracemalloc.start()
    with patch.object(csv_text, "LOOK_AHEAD_BYTES", 1000), pytest.raises(
        ArchiveError
    ) as exc_info:
        read(content)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert exc_info.value.status == "bad_record" and peak_bytes < 10_000_000


@settings(deadline=None, database=None, max_examples=500)
@given(st.text('a;"\n', max_size=14), st.integers(1, 5))
def test_lookahead_does_not_change_result(body, block_bytes):
    def read_result_or_status():
        try:
            return read(make_zip(f"x;y;z\n{body}"))
        except ArchiveError as error:
            return error.status

    expected = read_result_or_status()
    with (
        patch.object(unzip, "BLOCK_BYTES", block_bytes),
        patch.object(csv_text, "LOOK_AHEAD_BYTES", -1),
    ):
        assert read_result_or_status() == expected


def statuses_on_storage(filesystem) -> list[str]:
    manifest = pa.record_batch(
        {"id": [1], "zip_bytes": [None], "location": ["made-up.zip"]}
    )
    with patch.object(unzip, "filesystem_of", return_value=(filesystem, "made-up.zip")):
        (batch,) = unzip.unpack_batches([manifest], ["id"], keep_text=True)
    return batch["status"].to_pylist()


def test_storage_failure_on_any_call_is_not_reported_as_corruption():
    content = make_zip("a\n" + "1\n" * 1000)

    def make_mock_filesystem(fail_at_call: int | None):
        call_counter, filesystem = count(), MagicMock()

        def inject_failure(func):
            def wrapper(*args):
                if next(call_counter) == fail_at_call:
                    raise ConnectionResetError("made-up outage")
                return func(*args)

            return wrapper

        file = MagicMock(size=inject_failure(content.__len__))
        file.read_at = inject_failure(
            lambda size, offset: content[offset : offset + size]
        )
        filesystem.get_file_info = inject_failure(lambda _: MagicMock(is_file=True))
        filesystem.open_input_file = inject_failure(lambda _: file)
        return filesystem, call_counter

    healthy_filesystem, call_counter = make_mock_filesystem(None)
    assert statuses_on_storage(healthy_filesystem) == ["loaded"]
    n_calls = next(call_counter)
    assert n_calls > 6
    for call_index in range(n_calls):
        with pytest.raises(StorageError, match="made-up outage"):
            statuses_on_storage(make_mock_filesystem(call_index)[0])


field_strategy = st.text('ab;"\n\r\0 é𝔸', max_size=6)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(field_strategy, min_size=2, max_size=3), max_size=8),
    st.integers(1, 20),
)
def test_records_round_trip_at_any_block_size(rows, block_bytes):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([["x", "y", "z"], *rows])
    with patch.object(unzip, "BLOCK_BYTES", block_bytes):
        _, records = read(make_zip(buffer.getvalue()))
    assert records == [row + [""] * (3 - len(row)) for row in rows]


@pytest.mark.parametrize("oddity", ["\0", "\r", "\\"])
def test_parses_long_fields_with_special_characters(oddity):
    rng = random.Random(1)
    tokens = ["a longer word", ";", '"', "\n", "\r\n", oddity]
    rows = [
        ["".join(rng.choices(tokens, k=12)) for _ in range(3)] for _ in range(30_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([["x", "y", "z"], *rows])
    with patch.object(unzip, "BLOCK_BYTES", 4 << 20):
        assert read(make_zip(buffer.getvalue()))[1] == rows


@settings(deadline=None, database=None, max_examples=500)
@given(st.data())
def test_single_byte_corruption_does_not_crash_reader(data):
    content = bytearray(make_zip("a;b\n1;2\n"))
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    try:
        assert read(bytes(content), data.draw(st.booleans())) == (
            ["a", "b"],
            [["1", "2"]],
        )
    except ArchiveError as error:
        assert error.status in ("bad_zip", "member_count", "bad_checksum")
