"""Type inference for string columns whose numbers use a decimal comma.

Spark's ``inferSchema`` leaves such numbers as strings and strips the leading zeros of tax ids.
"""

from collections.abc import Mapping
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from forecourt.functions.numbers import decimal_comma, is_decimal_comma, is_long
from forecourt.operators.cleaning import sample_malformed_value, raise_if_malformed
from forecourt.schema import KNOWN_RAW_NAMES


class InferredType(IntEnum):
    """Value types from narrowest to widest. A column takes the widest type among its values."""

    EMPTY = 0
    INTEGER = 1
    NUMBER = 2
    TEXT = 3

    @property
    def data_type(self) -> str:
        return {InferredType.INTEGER: "long", InferredType.TEXT: "string"}.get(
            self, "double"
        )


# Known columns skip inference: all are strings except the price.
KNOWN_TYPES = dict.fromkeys(KNOWN_RAW_NAMES, "string") | {"valor_de_venda": "double"}


def infer_column_type(text: Column) -> Column:
    """Build an aggregate that returns the narrowest ``InferredType`` covering all values."""
    value_type = (
        when(~is_decimal_comma(text), InferredType.TEXT.value)
        .when(is_long(text), InferredType.INTEGER.value)
        .when(text.isNotNull(), InferredType.NUMBER.value)
    )
    return coalesce(F.max(value_type), lit(InferredType.EMPTY.value))


def cast_from_text(text: Column, data_type: str) -> Column:
    """Cast a string column to ``data_type``, parsing decimal commas."""
    return text if data_type == "string" else decimal_comma(text, data_type)


def type_columns(
    df: DataFrame, type_overrides: Mapping[str, str] = KNOWN_TYPES
) -> DataFrame:
    """Cast each string column to its type in ``type_overrides``, or the narrowest type that fits.

    Raises ``JobAbortedError`` if a value cannot be parsed as its column's override type.
    """
    string_columns = {
        name: col(f"`{name}`") for name, data_type in df.dtypes if data_type == "string"
    }

    def build_aggregate(name: str) -> Column:
        if name in type_overrides:
            return sample_malformed_value(
                string_columns[name],
                lambda text: cast_from_text(text, type_overrides[name]),
            )
        return infer_column_type(string_columns[name])

    types = dict(type_overrides)
    if columns_to_scan := [
        name for name in string_columns if type_overrides.get(name) != "string"
    ]:
        for name, result in zip(
            columns_to_scan, df.agg(*map(build_aggregate, columns_to_scan)).first()
        ):
            if name in type_overrides:
                raise_if_malformed(name, result)
            else:
                types[name] = InferredType(result).data_type
    return df.withColumns(
        {
            name: cast_from_text(text, types[name])
            for name, text in string_columns.items()
        }
    )
