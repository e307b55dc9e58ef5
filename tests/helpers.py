"""Test data builders and result assertions. All rows here are synthetic."""

import io
import math
import zipfile
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schema import (
    ARCHIVE_TABLE_SCHEMA,
    FEED_SCHEMA,
    KNOWN_COLUMNS,
    RAW_SCHEMA,
    SERVING_SCHEMA,
)

HEADER = ";".join(column.header for column in KNOWN_COLUMNS)
NOON = datetime(2025, 3, 4, 12, tzinfo=UTC)

_DEFAULT_RAW_ROW = {
    "revenda": "POSTO A",
    "cnpj_da_revenda": " 00.123.456/0001-90",
    "regiao_sigla": "SE",
    "estado_sigla": "SP",
    "municipio": "SANTOS",
    "bairro": "CENTRO",
    "cep": "11000-000",
    "produto": "GASOLINA",
    "data_da_coleta": "03/03/2025",
    "valor_de_venda": 5.49,
    "unidade_de_medida": "R$ / litro",
    "bandeira": "BRANCA",
    "ano_ref": 2025,
    "semestre_ref": 1,
}
_DEFAULT_SERVED_ROW = {
    "revenda": "POSTO A",
    "cnpj": "00123456000190",
    "regiao": "SE",
    "uf": "SP",
    "cidade": "SANTOS",
    "produto": "GASOLINA",
    "data_coleta": date(2025, 3, 3),
    "valor_venda": "5.49",
    "bandeira": "BRANCA",
}


def frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def raw_frame(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    """Build snapshot rows by applying each dict of overrides in ``changes`` to the default row."""
    extra_fields = "nome_da_rua string, numero_rua string, complemento string, valor_de_compra double"
    return frame(
        spark,
        [_DEFAULT_RAW_ROW | overrides for overrides in changes],
        f"{RAW_SCHEMA}, {extra_fields}",
    )


def feed_frame(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    defaults = _DEFAULT_RAW_ROW | {"valor_de_venda": "5,49", "received_at": NOON}
    rows = [
        defaults | {"line_id": n} | overrides for n, overrides in enumerate(changes, 1)
    ]
    return frame(spark, rows, FEED_SCHEMA)


def served_frame(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    rows = [
        _DEFAULT_SERVED_ROW | {"id": n} | overrides
        for n, overrides in enumerate(changes, 1)
    ]
    for row in rows:
        row["valor_venda"] = round(Decimal(str(row["valor_venda"])), 3)
    return frame(spark, rows, SERVING_SCHEMA)


def archive_frame(
    spark: SparkSession, changes: Iterable[dict], reissues=False
) -> DataFrame:
    defaults = {"ano_ref": 2024, "semestre_ref": 1, "published_at": NOON}
    rows = [
        defaults
        | {"archive_id": n, "reissue_id": n, "file_name": f"{n}.zip"}
        | overrides
        for n, overrides in enumerate(changes, 1)
    ]
    return frame(spark, rows, "reissue_id bigint, " * reissues + ARCHIVE_TABLE_SCHEMA)


def make_zip(*members: str | bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for n, content in enumerate(members):
            archive.writestr(f"member-{n}.csv", content)
    return buffer.getvalue()


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples, with timezone-naive UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(
                values.cast(_strip_timezone(values.type)).to_pylist()
                for values in result.columns
            )
        )
    return sorted(map(tuple, result), key=_sort_key)


def _strip_timezone(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats rounded and last, so rounding error does not affect order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert list(map(_strip_timezone, actual.schema.types)) == list(
        map(_strip_timezone, expected.schema.types)
    )
    assert_same_rows(actual, expected)
