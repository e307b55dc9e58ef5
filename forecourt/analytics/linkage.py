"""Record linkage for tax ids that may refer to the same station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from forecourt.operators.cleaning import keep_digits, rename_columns
from forecourt.operators.components import connected_components
from forecourt.operators.joins import adaptive_join, skew_join, add_column_suffix
from forecourt.operators.observations import latest
from forecourt.operators.similarity import find_similar_pairs
from forecourt.schema import TAX_ID_DIGITS
from forecourt.storage.scratch import materialize

_CITY_KEY = ("uf", "cidade")


def similar_names(served: DataFrame) -> DataFrame:
    """Find same-city tax id pairs whose latest uppercased names are within edit distance 2."""
    stations = materialize(
        served.filter(
            col("cidade").isNotNull() & (col("cnpj") != "") & (col("revenda") != "")
        )
        .groupBy("cnpj")
        .agg(latest(struct(*_CITY_KEY, "revenda")).alias("latest"))
        .select("cnpj", "latest.*")
        .select(
            *_CITY_KEY,
            upper("revenda").alias("text"),
            struct("cnpj", "revenda").alias("one"),
        ),
        "stations",
    ).frame

    # Deduplicate names so each is compared once, however many branches share it.
    names = stations.groupBy(*_CITY_KEY, "text").agg(
        F.min("one.cnpj").alias("text_id"), count("*").alias("n_stations")
    )
    exact_matches = names.filter(col("n_stations") > 1).select(
        *_CITY_KEY, "text", "text", lit(0)
    )
    pairs = materialize(
        find_similar_pairs(names, _CITY_KEY).union(exact_matches), "name-pairs"
    ).frame
    for suffix in ("_a", "_b"):
        pairs = skew_join(
            pairs,
            add_column_suffix(stations, suffix, _CITY_KEY),
            [*_CITY_KEY, f"text{suffix}"],
        )

    station_a = least("one_a", "one_b")
    station_b = greatest("one_a", "one_b")
    return pairs.filter((col("n_edits") > 0) | (col("one_a") < col("one_b"))).select(
        station_a["cnpj"].alias("cnpj_a"),
        station_b["cnpj"].alias("cnpj_b"),
        *_CITY_KEY,
        station_a["revenda"].alias("revenda_a"),
        station_b["revenda"].alias("revenda_b"),
        "n_edits",
    )


def lineages(raw: DataFrame) -> DataFrame:
    """Assign each full-length tax id a lineage: its connected component over shared addresses.

    A lineage is identified by its smallest tax id. Addresses require a street and a house number.
    """
    street, house_number = (
        upper(trim(name)).alias(name) for name in ("nome_da_rua", "numero_rua")
    )
    has_address = (
        col("uf").isNotNull()
        & col("cidade").isNotNull()
        & (street != "")
        & house_number.rlike("[0-9]")
    )
    station_addresses = materialize(
        rename_columns(raw)
        .select("cnpj", *_CITY_KEY, "nome_da_rua", "numero_rua")
        .distinct()
        .transform(keep_digits, "cnpj")
        .filter(length("cnpj") == TAX_ID_DIGITS)
        .select(
            "cnpj",
            when(has_address, struct(*_CITY_KEY, street, house_number)).alias(
                "address"
            ),
        )
        .distinct(),
        "sightings",
    ).frame

    # Link each id to the smallest id at its address to connect them without generating all pairs.
    valid_addresses = station_addresses.filter(col("address").isNotNull())
    hubs = valid_addresses.groupBy("address").agg(
        F.min("cnpj").alias("hub"), count("*").alias("n_ids")
    )
    edges = adaptive_join(valid_addresses, hubs.filter(col("n_ids") > 1), ["address"])
    non_root_members = connected_components(edges, "cnpj", "hub").toDF(
        "cnpj", "lineage"
    )

    members = (
        station_addresses.select("cnpj")
        .distinct()
        .join(non_root_members, "cnpj", "left")
        .withColumn("lineage", coalesce("lineage", "cnpj"))
    )
    members_with_counts = adaptive_join(
        members, non_root_members.groupBy("lineage").count(), ["lineage"], "left"
    )
    return members_with_counts.select(
        "cnpj", "lineage", (zeroifnull("count") + 1).alias("n_members")
    )
