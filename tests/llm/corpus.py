"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "_key",
    "id",
    "item",
    "result",
    "words",
    "size",
    "Score",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "123 456 !!!",
    "\0 nul\x1c\x85\xa0  separators　 ",
    "İstanbul ǅ ΟΔΟΣ Straße é ́ 𝔸𝔹 👩‍👩‍👧 中文字",
    "it's <|endoftext|> they'LL   go\n\n  on\r\n",
]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return (doc_id, text) rows covering edge cases.

    Includes unusual and very long texts; null, boundary and duplicate IDs; and a duplicate row.
    """
    duplicate_text = generate_text(901, 30)
    other_text = generate_text(902, 30)
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(900, long_text_words)], 1000),
        *[
            (2000, duplicate_text),
            (2000, duplicate_text),
            (2000, other_text),
            (None, other_text),
            (None, None),
        ],
        *[(-(2**63), generate_text(903, 30)), (2**63 - 1, generate_text(903, 30))],
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    return with_conflicting_columns(frame(spark, records, SCHEMA))


def assert_preserves_input_columns(rows: list, *output_columns: str) -> None:
    for row in rows:
        assert all(
            row[name] == "mine"
            for name in CONFLICTING_COLUMNS
            if name.lower() not in output_columns
        )
