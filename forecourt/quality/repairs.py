"""Suggested repairs for locations and tax ids, inferred from other rows in the snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    last,
    length,
    lpad,
    min_by,
    struct,
    when,
)

from forecourt.functions.text import normalize_text
from forecourt.operators.cleaning import (
    drop_incomplete,
    is_incomplete,
    keep_digits,
    rename_columns,
)
from forecourt.operators.joins import adaptive_join, repeat_rows
from forecourt.operators.observations import normalise_snapshot_rows, with_station
from forecourt.schema import TAX_ID_DIGITS
from forecourt.storage.scratch import materialize

_LOCATION_COLUMNS = ("uf", "bairro")
_STATION_DAY_KEY = ("cnpj", "data_coleta")


def fill_missing_locations(raw: DataFrame) -> DataFrame:
    """Return rows missing only a state or neighbourhood, forward-filled from the station's history.

    Uses the latest value reported on or before the row's date, breaking ties by the smallest value.
    ``recovered`` indicates whether the row is complete after filling.
    """
    columns = ["cnpj", "produto", "data_coleta", "valor_venda", *_LOCATION_COLUMNS]
    rows = with_station(drop_incomplete(normalise_snapshot_rows(raw), ["data_coleta"]))
    needs_fill = is_incomplete(rows, _LOCATION_COLUMNS) & ~is_incomplete(
        rows, ["produto", "valor_venda"]
    )

    # Aggregate to one row per station and day to bound each window partition by the number of days.
    station_window = Window.partitionBy("cnpj").orderBy("data_coleta")
    last_known = (
        rows.groupBy(*_STATION_DAY_KEY)
        .agg(
            *(F.min(name).alias(name) for name in _LOCATION_COLUMNS),
            bool_or(needs_fill).alias("needed"),
        )
        .select(
            *_STATION_DAY_KEY,
            "needed",
            *(
                last(name, True).over(station_window).alias(f"known_{name}")
                for name in _LOCATION_COLUMNS
            ),
        )
        .filter("needed")
    )
    filled = (
        adaptive_join(
            rows.filter(needs_fill).groupBy(columns).count(),
            last_known,
            _STATION_DAY_KEY,
        )
        .withColumns(
            {name: coalesce(name, f"known_{name}") for name in _LOCATION_COLUMNS}
        )
        .select(
            *columns,
            (~is_incomplete(rows, _LOCATION_COLUMNS)).alias("recovered"),
            "count",
        )
    )
    return repeat_rows(filled, "count")


def city_spellings(raw: DataFrame) -> DataFrame:
    """Map each city spelling to its most frequent variant, ignoring case, accents and spaces."""
    city_key = ["uf", "folded"]
    spellings = materialize(
        drop_incomplete(rename_columns(raw), ["uf", "cidade"])
        .groupBy("uf", "cidade")
        .agg(count("*").alias("n_rows"))
        .withColumn("folded", normalize_text(col("cidade"))),
        "spellings",
    ).frame
    canonical = spellings.groupBy(city_key).agg(
        min_by("cidade", struct(-col("n_rows"), "cidade")).alias("usual_spelling"),
        count("*").alias("n_spellings"),
    )
    return adaptive_join(spellings, canonical, city_key).drop("folded")


def irregular_tax_ids(raw: DataFrame) -> DataFrame:
    """Find non-empty tax ids that are not 14 digits long and so appear to be separate stations.

    If an id is only missing leading zeros and the full id also occurs in the snapshot,
    ``repaired_cnpj`` holds the full id.
    """
    tax_ids = (
        raw.groupBy(col("cnpj_da_revenda").alias("cnpj"))
        .count()
        .transform(keep_digits, "cnpj")
        .transform(with_station)
        .groupBy("cnpj")
        .agg(F.sum("count").alias("n_rows"))
    )
    n_digits = length("cnpj")
    padded_id = when(n_digits < TAX_ID_DIGITS, lpad("cnpj", TAX_ID_DIGITS, "0"))
    # At most 14 ids share a padded value, so window partitions stay small.
    padded_id_window = Window.partitionBy(coalesce(padded_id, "cnpj"))
    has_full_id = bool_or(n_digits == TAX_ID_DIGITS).over(padded_id_window)
    repaired = tax_ids.withColumn("repaired_cnpj", when(has_full_id, padded_id))
    return repaired.filter(n_digits != TAX_ID_DIGITS)
