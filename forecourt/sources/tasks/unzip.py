"""Unzip and validate archives.

A ZIP member is not splittable, so this is the only step where one task processes a whole archive.
It therefore does the minimum: decompress, validate and split into blocks, holding about one block
in memory. The blocks can then be parsed in parallel.
"""

import codecs
import io
import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileType

from forecourt.sources.tasks.csv_text import (
    MalformedCsvError,
    Block,
    iter_normalised_blocks,
)
from forecourt.sources.tasks.transfer import filesystem_of

LOADED = "loaded"

BLOCK_BYTES = 512 << 10
BATCH_BYTES = 8 << 20

# One row per block. An archive's last row also carries its status and may have null text.
UNPACKED_SCHEMA = pa.schema(
    [
        ("header", pa.list_(pa.string())),
        ("records_before", pa.int64()),
        ("text", pa.binary()),
        ("status", pa.string()),
        ("detail", pa.string()),
        ("n_rows", pa.int64()),
    ]
)

# Exceptions raised by zipfile and its decompressors for corrupt or unsupported input.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class ArchiveError(Exception):
    """Raised when an archive fails validation. ``status`` identifies the type of failure."""

    def __init__(self, status: str, detail: object):
        super().__init__(str(detail))
        self.status = status


class StorageError(Exception):
    """Raised on a storage failure, so Spark retries the task instead of rejecting the archive.

    Does not subclass ``OSError``, which zipfile treats as a sign of corruption.
    """


class _StoredFile(io.RawIOBase):
    """Seekable file on shared storage.

    Reads past the end return no bytes, since a bad offset is an archive error, not a storage error.
    """

    def __init__(self, file: pa.NativeFile, size: int, location: str):
        self._file = file
        self._size = size
        self._location = location
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining_bytes = max(self._size - self._position, 0)
        read_size = remaining_bytes if size < 0 else min(size, remaining_bytes)
        with _wrap_storage_errors(self._location):
            content = (
                self._file.read_at(read_size, self._position) if read_size else b""
            )
        if len(content) < read_size:
            raise StorageError(f"{self._location} ended before its stated size")
        self._position += read_size
        return content

    def close(self) -> None:
        self._file.close()
        super().close()


@contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"Could not read {location}: {error}") from error


def unpack_batches(
    batches: Iterator[pa.RecordBatch], labels: list[str], keep_text: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each archive into one row per block, carrying over the metadata columns in ``labels``."""

    def build_output_batch(
        batch: pa.RecordBatch, archive_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        columns = batch.select(labels).take(archive_indices).columns
        columns += pa.RecordBatch.from_pylist(rows, UNPACKED_SCHEMA).columns
        return pa.RecordBatch.from_arrays(columns, names=labels + UNPACKED_SCHEMA.names)

    for batch in batches:
        archive_indices, rows, size = [], [], 0
        for index, (content, location) in enumerate(
            zip(batch["zip_bytes"], batch["location"])
        ):
            for row in _archive_rows(content.as_py(), location.as_py(), keep_text):
                archive_indices.append(index)
                rows.append(row)
                size += len(row["text"] or b"")
                if size >= BATCH_BYTES:
                    yield build_output_batch(batch, archive_indices, rows)
                    archive_indices, rows, size = [], [], 0
        if rows:
            yield build_output_batch(batch, archive_indices, rows)


def _archive_rows(
    content: bytes | None, location: str | None, keep_text: bool
) -> Iterator[dict]:
    """Yield an archive's block rows. The last carries the status, with no header or text on failure."""
    pending_row = {"records_before": 0, "text": None}
    n_rows = 0
    try:
        with _open_archive(content, location) as file:
            for block in read_blocks(file):
                pending_row["header"] = block.header
                if block.n_records and keep_text:
                    if pending_row["text"]:
                        yield pending_row
                    pending_row = pending_row | {
                        "records_before": n_rows,
                        "text": block.text,
                    }
                n_rows += block.n_records
    except ArchiveError as error:
        yield pending_row | {
            "header": None,
            "text": None,
            "status": error.status,
            "detail": str(error),
        }
    else:
        yield pending_row | {"status": LOADED, "n_rows": n_rows}


def _open_archive(content: bytes | None, location: str | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    if location is None:
        raise ArchiveError("missing", "the file could not be fetched")
    with _wrap_storage_errors(location):
        filesystem, path = filesystem_of(location)
        if filesystem.get_file_info(path).type == FileType.Directory:
            raise ArchiveError("missing", f"{location} is a folder")
        try:
            file = filesystem.open_input_file(path)
        except (FileNotFoundError, NotADirectoryError) as error:
            raise ArchiveError("missing", error) from error
        return _StoredFile(file, file.size(), location)


def read_blocks(file: BinaryIO) -> Iterator[Block]:
    """Yield the blocks of a zipped CSV. May raise ``ArchiveError`` even after the last block."""

    def read_chunks() -> Iterator[bytes]:
        return _validate_utf8(_decompress(file))

    has_header = False
    try:
        for block in iter_normalised_blocks(read_chunks):
            has_header = True
            yield block
    except MalformedCsvError as error:
        _drain_chunks(read_chunks())
        raise ArchiveError("bad_record", error) from error
    if not has_header:
        raise ArchiveError("no_header", "the file has no line that is not blank")


def _decompress(file: BinaryIO) -> Iterator[bytes]:
    try:
        archive = zipfile.ZipFile(file)
    except _ZIP_ERRORS as error:
        raise ArchiveError("bad_zip", error) from error
    members = archive.infolist()
    if len(members) != 1:
        raise ArchiveError("member_count", f"{len(members)} members instead of one")
    try:
        with archive.open(members[0]) as member:
            yield member.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
            while chunk := member.read(BLOCK_BYTES):
                yield chunk
    except _ZIP_ERRORS as error:
        raise ArchiveError("bad_checksum", error) from error


def _validate_utf8(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for chunk in chunks:
            decoder.decode(chunk)
            yield chunk
        decoder.decode(b"", final=True)
    except UnicodeDecodeError as error:
        _drain_chunks(chunks)
        raise ArchiveError("bad_encoding", f"not UTF-8: {error.reason}") from error


def _drain_chunks(chunks: Iterator[bytes]) -> None:
    """Consume all chunks so that file corruption is reported instead of a downstream error."""
    deque(chunks, maxlen=0)
