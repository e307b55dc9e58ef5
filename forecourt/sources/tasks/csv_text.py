"""Split CSV text into blocks that Arrow's reader can parse independently.

Neither Arrow nor Spark has a mode that pads short records but rejects long ones. Blocks are
therefore normalised during splitting: each holds only complete records with exactly as many fields
as the header.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv

# Before buffering more than this for one record, check for an unclosed quote with a second reader.
LOOK_AHEAD_BYTES = 8 << 20

# Arrow treats a bare carriage return as a line ending and can miss a quote after a NUL. Replace both
# during parsing with placeholder bytes that never occur in UTF-8.
_PLACEHOLDER_BYTES = {b"\r": b"\xfe", b"\0": b"\xff"}
_NEEDS_PLACEHOLDER = re.compile(rb"\r(?!\n)|\0")

_QUOTED_TEXT = rb'(?:[^"]++|"")*+'

# Matches from a quote at the start of a field through its closing quote or the end of the text.
_QUOTED_PART = re.compile(rb'"(?<![^;\n]")%b"?' % _QUOTED_TEXT)

# Matches a field's quoted part, unquoted part and trailing delimiter.
_FIELD = re.compile(rb'(?:"(%b)")?+([^;]*+);' % _QUOTED_TEXT)

_NON_SEPARATOR_BYTES = bytes(set(range(256)) - set(b";\n"))


class MalformedCsvError(ValueError):
    """Raised when the text is not well-formed CSV."""


class Block(NamedTuple):
    header: list[str]
    text: bytes
    n_records: int


def iter_normalised_blocks(
    read_chunks: Callable[[], Iterator[bytes]],
) -> Iterator[Block]:
    """Yield data records in roughly chunk-sized normalised blocks, or nothing if there is no header.

    Each call to ``read_chunks`` must return a new iterator from the start of the input.
    """
    header = None
    for text, masked_text in _align_chunks_to_records(read_chunks):
        if header and _has_uniform_field_count(masked_text, len(header)):
            yield Block(header, text, masked_text.count(b"\n"))
            continue
        records = []
        for record, n_fields in _split_records(text, masked_text):
            if header is None:
                header = _split_fields(record)
            elif n_fields <= len(header):
                records.append(record + b";" * (len(header) - n_fields) + b"\r\n")
            else:
                raise MalformedCsvError(
                    f"a record has {n_fields} fields, and the header {len(header)}"
                )
        if header:
            yield Block(header, b"".join(records), len(records))


def parse_block(
    text: bytes, header: Sequence[str], wanted: Sequence[str], markers: Sequence[str]
) -> list[pa.ChunkedArray]:
    """Parse the ``wanted`` columns of a normalised block as strings.

    Missing columns and values listed in ``markers`` become null.
    """
    selected_ids = [
        str(header.index(name)) if name in header else "absent" for name in wanted
    ]
    column_ids = [str(index) for index in range(len(header))]
    needs_escaping = b"\0" in text or text.count(b"\r") != text.count(b"\r\n")
    if needs_escaping:
        text = _NEEDS_PLACEHOLDER.sub(lambda match: _PLACEHOLDER_BYTES[match[0]], text)
    # Prepend an empty line so that Arrow does not treat a leading U+FEFF as a byte-order mark.
    text = b"\n" + text
    table = pyarrow.csv.read_csv(
        pa.BufferReader(text),
        pyarrow.csv.ReadOptions(
            column_names=column_ids, use_threads=False, block_size=len(text)
        ),
        pyarrow.csv.ParseOptions(delimiter=";", newlines_in_values=True),
        pyarrow.csv.ConvertOptions(
            column_types=dict.fromkeys(selected_ids, pa.string()),
            include_columns=list(set(selected_ids)),
            include_missing_columns=True,
            null_values=markers,
            strings_can_be_null=True,
            check_utf8=False,
        ),
    )
    return [
        _restore_control_chars(table[col]) if needs_escaping else table[col]
        for col in selected_ids
    ]


def _restore_control_chars(column: pa.ChunkedArray) -> pa.ChunkedArray:
    for original, placeholder in _PLACEHOLDER_BYTES.items():
        column = pc.replace_substring(column, placeholder, original)
    return column


def _mask_quoted_text(text: bytes) -> bytes:
    """Mask quoted text, preserving its length, to hide embedded delimiters and newlines."""
    return _QUOTED_PART.sub(lambda match: b'"' * len(match[0]), text)


def _align_chunks_to_records(
    read_chunks: Callable[[], Iterator[bytes]],
) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(text, masked_text)`` chunks that end on record boundaries."""
    buffer = bytearray()
    scan_threshold = 0
    has_looked_ahead = False
    for chunk in chain(read_chunks(), [None]):
        buffer += b"\n" if chunk is None else chunk
        if chunk is not None and len(buffer) < scan_threshold:
            continue
        text = bytes(buffer)
        masked_text = _mask_quoted_text(text)
        end = masked_text.rfind(b"\n") + 1
        yield text[:end], masked_text[:end]
        del buffer[:end]
        if len(buffer) > LOOK_AHEAD_BYTES and not has_looked_ahead:
            if _ends_inside_quote(read_chunks()):
                break
            has_looked_ahead = True
        # Rescan only once the buffer has doubled, so very long records still take linear time.
        scan_threshold = 2 * len(buffer)
    if buffer:
        raise MalformedCsvError("a quote is never closed")


def _ends_inside_quote(chunks: Iterator[bytes]) -> bool:
    """Return whether the input ends inside a quoted field.

    Holds one chunk at a time, prefixed with the shortest text that reproduces the parser state.
    """
    state = b""
    for chunk in filter(None, chunks):
        text = state + chunk
        last_match = deque(_QUOTED_PART.finditer(text), maxlen=1)
        if last_match and last_match[0].end() == len(text):
            state = b'"' if last_match[0][0].count(b'"') % 2 else b'""'
        else:
            state = b"" if text.endswith((b";", b"\n")) else b"x"
    return state == b'"'


def _has_uniform_field_count(masked_text: bytes, n_fields: int) -> bool:
    """Return whether every line has ``n_fields`` fields, without iterating over the lines.

    Always false for a single column, which has no delimiters to tell records from blank lines.
    """
    separators = masked_text.translate(None, _NON_SEPARATOR_BYTES)
    return n_fields > 1 and separators == (
        b";" * (n_fields - 1) + b"\n"
    ) * separators.count(b"\n")


def _split_records(text: bytes, masked_text: bytes) -> Iterator[tuple[bytes, int]]:
    """Yield each non-blank record, without its line ending, and its field count."""
    start = 0
    for line in masked_text.split(b"\n"):
        content = line.removesuffix(b"\r")
        if content.strip(b" "):
            yield text[start : start + len(content)], content.count(b";") + 1
        start += len(line) + 1


def _split_fields(record: bytes) -> list[str]:
    parts = _FIELD.findall(record + b";")
    return [
        (quoted.replace(b'""', b'"') + unquoted).decode() for quoted, unquoted in parts
    ]
