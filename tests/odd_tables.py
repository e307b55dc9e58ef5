"""Build a test data directory by appending synthetic edge-case rows to the source tables."""

import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from forecourt.schema import KNOWN_RAW_NAMES, MISSING_MARKERS
from tests.helpers import NOON, feed_frame, frame, raw_frame, served_frame

DATES = [
    *(
        "1/1/0001",
        "31/12/9999",
        "10/10/1582",
        "29/2/2024",
        "31/12/1969",
        "30/12/2024",
        "1/1/2025",
    ),
    *(
        "29/02/2025",
        "1/1/0000",
        "05/01/25",
        "2025-01-05",
        " 5/1/2025",
        "5/1/2025\n",
        "５/1/2025",
    ),
    *("0/1/2025", "1/13/2025", "001/1/2025", "", None),
]
TAX_IDS = [
    None,
    "",
    "sem numero",
    "１２",
    "123",
    "123456000190",
    "123456789012345",
    "00123456000190",
]
SPELLING_VARIANTS = ["SÃO  JOSÉ ", "sa\u0303o jose\u0301", "São José"]
TEXTS = [None, "", " ", "NA", *SPELLING_VARIANTS, "𝔸", "\uffee", "a\nb"]
LONG_NAME = "".join(chr(0x41 + (n * n) % 23) for n in range(300))
RECEIPT_SCHEMA = "receipt_id bigint, cnpj string, produto string, data_coleta date, valor_recibo double"


def write_edge_case_tables(
    spark: SparkSession, source_dir: str, output_dir: Path
) -> str:
    edge_case_dfs = {
        "raw_prices": raw_frame(spark, _raw_rows()),
        "price_feed": feed_frame(spark, _assign_ids(_feed_lines(), "line_id")),
        "served_prices": served_frame(spark, _assign_ids(_serving_rows(), "id")),
        "pump_receipts": frame(
            spark, _assign_ids(_receipts(), "receipt_id"), RECEIPT_SCHEMA
        ),
    }
    for name, df in edge_case_dfs.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = (
            df.toArrow().select(source_table.column_names).cast(source_table.schema)
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
    for name in ("price_archives", "archive_reissues", "state_codes", "product_codes"):
        shutil.copy(f"{source_dir}/{name}.parquet", output_dir)
    return str(output_dir)


def _assign_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [row | {id_column: 2**40 + n} for n, row in enumerate(rows)]


def _common_dirty_rows() -> list[dict]:
    return [
        dict.fromkeys(KNOWN_RAW_NAMES),
        *({"data_da_coleta": text} for text in DATES),
        *({"cnpj_da_revenda": text} for text in TAX_IDS),
        *(
            {name: text}
            for name in (
                "municipio",
                "bairro",
                "estado_sigla",
                "regiao_sigla",
                "produto",
            )
            for text in TEXTS
        ),
        *[{"bairro": None}] * 25,
        *[{"produto": "ETANOL"}] * 25,
    ]


def _raw_rows() -> list[dict]:
    prices = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        0.0,
        -1.0,
        3.4985,
        -3.4985,
        1.0005,
    ]
    same_street_rows = [
        {
            "cnpj_da_revenda": f"{station:014d}",
            "data_da_coleta": f"{day}/5/2024",
            "valor_de_venda": 6.0 if day > station else 5 + station / 100,
            "nome_da_rua": " rua nova " if day % 2 else "RUA NOVA",
            "numero_rua": str(station + day % 2) if station != 6 else "S/N",
        }
        for station in range(1, 12)
        for day in range(1, 21 if station < 10 else 20)
    ]
    overflow_boundary_rows = [
        {"valor_de_venda": price, "produto": "CARO"}
        for price in (9999999.9994, 9999999.9995)
    ]
    return [
        *_common_dirty_rows(),
        *({"valor_de_venda": p} for p in prices),
        *same_street_rows,
        *overflow_boundary_rows,
    ]


def _feed_lines() -> list[dict]:
    prices = [
        "5.49",
        "1.234,5",
        "5,",
        ",5",
        "5,49\n",
        " 5",
        "1e3",
        "+5,490",
        "-0",
        "007",
        "3,4985",
    ]
    prices += [
        "9999999,9994",
        "9999999,9995",
        "-10000000",
        "5",
        "5,5",
        "6,05",
        "6,6551",
    ]
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        NOON + day,
        NOON + day + microsecond,
        NOON - day,
        NOON - day - microsecond,
    ]
    timestamps += [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2025, 3, 17, tzinfo=UTC),
    ]
    return [
        *_common_dirty_rows(),
        *({"valor_de_venda": text} for text in prices),
        *({"valor_de_venda": marker, "bandeira": marker} for marker in MISSING_MARKERS),
        *({"received_at": timestamp} for timestamp in timestamps),
        {"valor_de_venda": "x", "data_da_coleta": "y"},
    ]


def _serving_rows() -> list[dict]:
    station_names = [
        "A",
        "BC",
        "a",
        "ABCD",
        "𝔸𝔹CD",
        "ÁBCD",
        "",
        None,
        *["POSTO IGUAL"] * 6,
    ]
    station_names += [
        LONG_NAME,
        LONG_NAME[1:] + "Z",
        LONG_NAME[3:],
        LONG_NAME.replace("B", "𝔸", 1),
    ]
    station_names += [LONG_NAME[:length] for length in range(61, 70)]
    boundary_dates = [
        date(1, 1, 1),
        date(9999, 12, 1),
        date(1969, 12, 31),
        date(2024, 12, 30),
    ]
    return [
        *({"cnpj": f"9{n}", "revenda": name} for n, name in enumerate(station_names)),
        *(
            {"data_coleta": day, "bandeira": brand}
            for day in boundary_dates
            for brand in ("X", "Y")
        ),
        {"data_coleta": date(2025, 1, 1), "bandeira": "X", "valor_venda": 7},
        *(
            {"valor_venda": price}
            for price in (0, -1, "0.001", "9999999.999", "6.039", "6.04")
        ),
        *({name: text} for name in ("cidade", "bandeira") for text in TEXTS),
        *({"cnpj": text} for text in (None, None, "", "")),
        {"cnpj": "77", "produto": "ETANOL", "valor_venda": "4.13"},
        {"cnpj": "77", "produto": "GASOLINA", "valor_venda": "5.9"},
    ]


def _receipts() -> list[dict]:
    """Return receipts covering each discrepancy type, plus invalid receipts.

    The station reported a price of 6.0 on every day after the first.
    """
    prices_by_day = [
        [6.0],
        [6.0005],
        [0.6],
        [6.1, 6.1, 0.0, None],
        [5.99],
        [5.0, 7.0],
        [float("nan")],
    ]
    defaults = {"cnpj": f"{1:014d}", "produto": "GASOLINA"}
    transposed_digits_receipt = defaults | {
        "data_coleta": date(2024, 5, 1),
        "valor_recibo": 5.1,
    }
    return [transposed_digits_receipt] + [
        defaults | {"data_coleta": date(2024, 5, day), "valor_recibo": price}
        for day, prices in enumerate(prices_by_day, 2)
        for price in prices
    ]
