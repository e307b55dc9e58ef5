"""Column names, types and limits of the price tables.

A column has up to three names: its *header* in the published CSV, its *raw* name in the snapshot
and the feed, and its *clean* name in the clean and serving tables.
"""

from typing import NamedTuple


class KnownColumn(NamedTuple):
    header: str
    raw: str
    clean: str


# The twelve source columns retained by cleaning, in clean table order.
KNOWN_COLUMNS = (
    KnownColumn("Revenda", "revenda", "revenda"),
    KnownColumn("CNPJ da Revenda", "cnpj_da_revenda", "cnpj"),
    KnownColumn("Regiao - Sigla", "regiao_sigla", "regiao"),
    KnownColumn("Estado - Sigla", "estado_sigla", "uf"),
    KnownColumn("Municipio", "municipio", "cidade"),
    KnownColumn("Bairro", "bairro", "bairro"),
    KnownColumn("Cep", "cep", "cep"),
    KnownColumn("Produto", "produto", "produto"),
    KnownColumn("Data da Coleta", "data_da_coleta", "data_coleta"),
    KnownColumn("Valor de Venda", "valor_de_venda", "valor_venda"),
    KnownColumn("Unidade de Medida", "unidade_de_medida", "unidade_medida"),
    KnownColumn("Bandeira", "bandeira", "bandeira"),
)

PRICE_HEADER = "Valor de Venda"

# Year and half-year of a row's source archive; its collection date may fall outside that period.
PERIOD_COLUMNS = ("ano_ref", "semestre_ref")

# Default range of years to ingest.
FIRST_YEAR, LAST_YEAR = 2020, 2025

HEADER_TO_RAW_NAME = {column.header: column.raw for column in KNOWN_COLUMNS}
RAW_TO_CLEAN_NAME = {column.raw: column.clean for column in KNOWN_COLUMNS}
KNOWN_RAW_NAMES = tuple(RAW_TO_CLEAN_NAME)
RAW_COLUMNS = (*KNOWN_RAW_NAMES, *PERIOD_COLUMNS)
CLEAN_COLUMNS = (*RAW_TO_CLEAN_NAME.values(), *PERIOD_COLUMNS)

# Cleaning drops rows with a missing value in any of these columns.
REQUIRED_COLUMNS = ("uf", "bairro", "produto", "data_coleta", "valor_venda")

# Null markers, matched case-sensitively on the whole field: the defaults of pandas' CSV reader.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TAX_ID_DIGITS = 14

# Data columns, price type and maximum string lengths of the serving table.
SERVING_COLUMNS = (
    "revenda",
    "cnpj",
    "regiao",
    "uf",
    "cidade",
    "produto",
    "data_coleta",
    "valor_venda",
    "bandeira",
)
SERVING_PRICE_TYPE = "decimal(10,3)"
SERVING_TEXT_LIMITS = {"cnpj": TAX_ID_DIGITS, "regiao": 2, "uf": 2}

# A time series is keyed by station and product; an observation is one day in that series.
SERIES_KEY = ("cnpj", "produto")
OBSERVATION_KEY = (*SERIES_KEY, "data_coleta")

ETHANOL = "ETANOL"
GASOLINE = "GASOLINA"


def _build_ddl(names: tuple[str, ...], **types: str) -> str:
    types = dict.fromkeys(PERIOD_COLUMNS, "int") | types
    return ", ".join(f"{name} {types.get(name, 'string')}" for name in names)


RAW_SCHEMA = _build_ddl(RAW_COLUMNS, valor_de_venda="double")
CLEAN_SCHEMA = _build_ddl(CLEAN_COLUMNS, data_coleta="date", valor_venda="double")
FEED_SCHEMA = _build_ddl(
    ("line_id", "received_at", *RAW_COLUMNS), line_id="bigint", received_at="timestamp"
)
SERVING_SCHEMA = _build_ddl(
    ("id", *SERVING_COLUMNS),
    id="bigint",
    data_coleta="date",
    valor_venda=SERVING_PRICE_TYPE,
)
ARCHIVE_TABLE_SCHEMA = _build_ddl(
    ("archive_id", *PERIOD_COLUMNS, "file_name", "published_at", "zip_bytes"),
    archive_id="bigint",
    published_at="timestamp",
    zip_bytes="binary",
)
