"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from forecourt.operators.joins import adaptive_join
from forecourt.storage.scratch import MaterializedFrame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count() -> Column:
    return size(extract_words(text_or_empty())).cast("bigint")


def fingerprint(value: Column) -> Column:
    """Hash a value to a 128-bit join key, wide enough to distinguish 10^15 values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add ``temp_columns``, nesting the input columns in a ``row`` struct to avoid collisions."""
    aliased_columns = (column.alias(name) for name, column in temp_columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_columns(packed: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in results.items()),
    )


def with_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column."""
    packed = pack_columns(df, result=result)
    names = packed.schema["result"].dataType.names
    return unpack_columns(packed, **{name: col("result")[name] for name in names})


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame | MaterializedFrame
) -> DataFrame:
    """Pack the input columns into a ``row`` struct and left join to ``lookup`` on ``key``."""
    return adaptive_join(pack_columns(df, key=key), lookup, ["key"], "left")
