"""In-memory reference archive reader, used to verify the distributed scan."""

import csv
import io
import zipfile
import zlib
from dataclasses import dataclass, field

import pyarrow.parquet as pq

from forecourt.schema import KNOWN_COLUMNS, MISSING_MARKERS


@dataclass
class Archive:
    row: dict
    status: str
    header: list[str] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)

    @property
    def period(self) -> tuple[int, int]:
        return self.row["ano_ref"], self.row["semestre_ref"]

    def prices(self) -> list[float]:
        return [parse_price(r) for r in self.records if parse_price(r) is not None]

    def price_sum(self) -> float | None:
        return sum(self.prices()) if self.prices() else None

    def snapshot_rows(self) -> list[tuple]:
        parsed = (
            record | {"Valor de Venda": parse_price(record)} for record in self.records
        )
        return [
            (*(r.get(c.header) for c in KNOWN_COLUMNS), *self.period) for r in parsed
        ]


def parse_price(record: dict) -> float | None:
    text = record.get("Valor de Venda")
    return text and float(text.replace(",", "."))


def read_archives(data_dir: str, table: str = "price_archives") -> list[Archive]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [Archive(row, *read_zip(row["zip_bytes"])) for row in rows]


def loaded(
    archives: list[Archive], first_year: int = 2020, last_year: int = 2025
) -> list[Archive]:
    return [
        a
        for a in archives
        if a.status == "loaded" and first_year <= a.period[0] <= last_year
    ]


def read_zip(content: bytes | None) -> tuple:
    if content is None:
        return ("missing",)
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return ("bad_zip",)
    if len(archive.namelist()) != 1:
        return ("member_count",)
    try:
        text = archive.read(archive.namelist()[0]).decode("utf-8-sig")
        lines = list(
            csv.reader(io.StringIO(text, newline=""), delimiter=";", strict=True)
        )
    except (zipfile.BadZipFile, zlib.error):
        return ("bad_checksum",)
    except UnicodeDecodeError:
        return ("bad_encoding",)
    except csv.Error:
        return ("bad_record",)
    lines = [line for line in lines if len(line) > 1 or "".join(line).strip(" ")]
    if not lines:
        return ("no_header",)
    header, *records = lines
    if any(len(record) > len(header) for record in records):
        return ("bad_record",)
    fields = (
        [None if text in MISSING_MARKERS else text for text in record]
        for record in records
    )
    return (
        "loaded",
        header,
        [dict(reversed(list(zip(header, values)))) for values in fields],
    )
