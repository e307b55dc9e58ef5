"""Tests for the cleaning steps, using deliberately malformed synthetic rows."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from forecourt.errors import JobAbortedError
from forecourt.functions.dates import day_first_date
from forecourt.functions.text import normalize_text
from forecourt.operators import cleaning, profiling
from forecourt.operators.inference import type_columns
from forecourt.operators.observations import (
    clean_snapshot_rows,
    normalise_snapshot_rows,
)
from forecourt.operators.serving_form import conform_for_load, to_serving_rows
from forecourt.plans.clean import clean, clean_with_quarantine
from forecourt.schema import KNOWN_COLUMNS, MISSING_MARKERS
from tests.helpers import column, feed_frame, frame, raw_frame, collect_sorted_rows


def texts(spark, values):
    return frame(spark, [{"text": value} for value in values], "text string")


def test_null_markers_require_exact_case_sensitive_match(spark):
    non_markers = ["na", " NA", "NAN", " ", "Null"]
    default_df = cleaning.nullify_markers(
        texts(spark, [*MISSING_MARKERS, *non_markers])
    )
    assert column(default_df, "text") == [None] * 19 + non_markers
    custom_df = cleaning.nullify_markers(
        texts(spark, ["\\N", "d'or", "NA"]), ["\\N", "d'or"]
    )
    assert column(custom_df, "text") == [None, None, "NA"]


def test_parses_decimal_comma(spark):
    input_df = texts(spark, ["5,49", "-1", "+0,50", "007", None])
    parsed_df = cleaning.parse_decimal_comma(input_df, ["text"])
    assert column(parsed_df, "text") == [5.49, -1, 0.5, 7, None]


@pytest.mark.parametrize("text", ["1.234,5", "5.49", "1d", "5,49\n", "５"])
def test_malformed_number_aborts_job(spark, text):
    with pytest.raises(JobAbortedError, match="Malformed"):
        cleaning.parse_decimal_comma(texts(spark, ["1", text]), ["text"])


def test_date_parsing_matches_python_datetime(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    years = (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
    candidates = [(y, m, d) for y in years for m in range(14) for d in range(33)]
    for date_format in ("{2}/{1}/{0:04d}", "{2:02d}/{1:02d}/{0:04d}"):
        input_df = texts(spark, [date_format.format(*ymd) for ymd in candidates])
        parsed_df = input_df.select(day_first_date(col("text")).alias("day"))
        assert parsed_df.toArrow()["day"].to_pylist() == [
            date_or_none(*ymd) for ymd in candidates
        ]


def test_normalizes_case_accents_and_spaces(spark):
    input_df = texts(spark, [" São  josé ", "SA\u0303O JOSE\u0301", "a\tb", None])
    normalized_df = input_df.select(normalize_text(col("text")).alias("text"))
    assert column(normalized_df, "text") == ["SAO JOSE", "SAO JOSE", "A\tB", None]


def test_types_are_inferred_unless_declared(spark):
    names = ["cnpj_da_revenda", "whole", "huge", "mixed", "words", "empty"]
    rows = [
        ("001", "+1", str(2**63), "1", "1", None),
        ("002", "-2", "1", "1,5", "1.5", None),
    ]
    typed_df = type_columns(
        spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    )
    expected_types = ["string", "bigint", "double", "double", "string", "double"]
    assert typed_df.dtypes == list(zip(names, expected_types))
    assert collect_sorted_rows(typed_df)[1] == ("002", -2, 1.0, 1.5, "1.5", None)


@pytest.mark.parametrize("text", ["31/02/2024", "2024-01-05", "05/01/24"])
def test_malformed_date_aborts_job_even_in_dropped_row(spark, tmp_path, text):
    raw_df = raw_frame(spark, [{}, {"data_da_coleta": text, "bairro": None}])
    raw_df.write.parquet(str(tmp_path / "raw"))
    with pytest.raises(JobAbortedError, match=text):
        clean(spark, str(tmp_path / "raw"))


def test_missing_column_is_named_in_error(spark, tmp_path):
    raw_frame(spark, [{}]).drop("bairro").write.parquet(str(tmp_path / "raw"))
    with pytest.raises(JobAbortedError, match="bairro"):
        clean(spark, str(tmp_path / "raw"))


def test_cleans_pandas_snapshot_with_csv_header_names(spark, tmp_path):
    raw_df = raw_frame(spark, [{}, {"estado_sigla": None}])
    pdf = raw_df.toPandas().rename(
        columns={spec.raw: spec.header for spec in KNOWN_COLUMNS}
    )
    pdf.astype({"ano_ref": "int64", "semestre_ref": "int64"}).to_parquet(
        tmp_path / "raw.parquet"
    )
    report = clean(spark, str(tmp_path / "raw.parquet"))
    assert collect_sorted_rows(report.rows) == collect_sorted_rows(
        clean_snapshot_rows(cleaning.select_columns(raw_df))
    )


def test_prices_round_half_away_from_zero(spark):
    ties_df = spark.range(-200_000, 200_000).select(
        col("id").alias("mills"), ((col("id") * 10 + 5) / 10_000).alias("valor_venda")
    )
    other_cols = (
        "revenda",
        "cnpj",
        "regiao",
        "uf",
        "cidade",
        "produto",
        "data_coleta",
        "bandeira",
    )
    rounded_df = to_serving_rows(
        ties_df.withColumns(dict.fromkeys(other_cols, lit(""))), "mills"
    )
    expected = when(col("mills") >= 0, col("mills") + 1).otherwise(col("mills"))
    assert rounded_df.where(col("valor_venda") * 1000 == expected).count() == 400_000


@pytest.mark.parametrize(
    "name, change",
    [
        ("valor_venda", {"valor_de_venda": -9_999_999.9995}),
        ("valor_venda", {"valor_de_venda": float("inf")}),
        ("cnpj", {"cnpj_da_revenda": "1" * 15}),
        ("uf", {"estado_sigla": "SP "}),
        ("regiao", {"regiao_sigla": "SUL"}),
    ],
)
def test_rejects_row_exceeding_serving_schema_limits(spark, name, change):
    valid_row = {
        "valor_de_venda": 9_999_999.9994,
        "estado_sigla": "𝔸é",
        "cnpj_da_revenda": None,
    }
    clean_df = clean_snapshot_rows(raw_frame(spark, [valid_row, change]))
    assert column(to_serving_rows(clean_df), "valor_venda") == [Decimal("9999999.999")]
    with pytest.raises(JobAbortedError, match=name):
        conform_for_load(clean_df)


def test_quarantine_preserves_original_text(spark, tmp_path):
    lines = [
        {},
        {"valor_de_venda": "5.49"},
        {"data_da_coleta": "ontem"},
        {"bairro": "N/A"},
        {},
    ]
    feed_df = feed_frame(spark, lines)
    report = clean_with_quarantine(feed_df, str(tmp_path))
    assert report.n_lines == {
        "clean": 2,
        "bad_price": 1,
        "bad_date": 1,
        "incomplete": 1,
    }
    assert sorted(column(report.clean, "line_id")) == [1, 5]
    assert collect_sorted_rows(report.quarantine.drop("reason")) == collect_sorted_rows(
        feed_df.where("line_id IN (2, 3, 4)")
    )


missing_values_strategy = st.fixed_dictionaries(
    {
        "cnpj_da_revenda": st.none() | st.text("1./ é２", max_size=4),
        "bairro": st.sampled_from([None, "", " "]),
        "data_da_coleta": st.sampled_from([None, "1/2/2024", "30/2/2024"]),
        "valor_de_venda": st.none() | st.floats(),
    }
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(missing_values_strategy, max_size=30))
def test_row_counts_reconcile_and_cleaning_is_idempotent(spark, overrides):
    raw_df = raw_frame(spark, overrides)
    counts = profiling.count_removed(normalise_snapshot_rows(raw_df)).first()
    clean_df = clean_snapshot_rows(raw_df)
    assert counts.n_removed + clean_df.count() == len(overrides)
    assert collect_sorted_rows(
        cleaning.drop_incomplete(cleaning.keep_digits(clean_df, "cnpj"))
    ) == collect_sorted_rows(clean_df)
