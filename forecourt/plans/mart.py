"""A star schema for reporting tools, loaded incrementally from the serving table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from forecourt.operators.joins import adaptive_join
from forecourt.storage.scratch import MaterializedFrame, materialize
from forecourt.storage.store import Changes, TableStore

log = logging.getLogger(__name__)

FACTS = "facts"

# The natural key columns that identify a member of each dimension.
DIMENSIONS = {
    "station": ("cnpj", "revenda", "bandeira"),
    "place": ("regiao", "uf", "cidade"),
    "product": ("produto",),
}


@dataclass(frozen=True)
class MartReport:
    """The number of facts, and of members per dimension, inserted by a load."""

    n_facts: int
    n_members: dict[str, int]


def load_mart(
    serving_df: DataFrame, path: str, load_no: int | None = None
) -> MartReport:
    """Insert a fact for each serving row whose id is not in the mart, plus new dimension members.

    Each member is stored once, with an immutable surrogate key and the ``load_no`` that inserted
    it, which defaults to the next load number. Member matching is null-safe. Facts and members are
    committed atomically, and a load with no new rows is a no-op.
    """
    store = TableStore(serving_df.sparkSession, path)
    if store.has(FACTS):
        new_facts = materialize(
            serving_df.join(store.read(FACTS), "id", "left_anti"), "new-facts"
        )
        if not new_facts.n_rows:
            return MartReport(0, dict.fromkeys(DIMENSIONS, 0))
        serving_df = new_facts.frame

    facts_df, n_members = serving_df, {}
    with store.commit(load_no=load_no or store.notes.get("load_no", 0) + 1) as changes:
        for dimension, columns in DIMENSIONS.items():
            key_lookup, n_members[dimension] = _insert_dimension_members(
                changes, dimension, serving_df
            )
            facts_df = adaptive_join(
                facts_df.withColumn("member", struct(*columns)), key_lookup, ["member"]
            )
        year = F.year("data_coleta").alias("year")
        key_cols = (f"{dimension}_key" for dimension in DIMENSIONS)
        facts_df = facts_df.select("id", *key_cols, "data_coleta", "valor_venda", year)
        report = MartReport(changes.append(FACTS, facts_df, ["year"]), n_members)
    log.info("Added %d facts and these members: %s", report.n_facts, report.n_members)
    return report


def _insert_dimension_members(
    changes: Changes, dimension: str, serving_df: DataFrame
) -> tuple[MaterializedFrame, int]:
    """Insert new members; return this load's ``member``-to-key lookup and the number inserted."""
    key_col = f"{dimension}_key"
    max_key_property = f"highest_{dimension}_key"
    member = struct(*DIMENSIONS[dimension]).alias("member")
    members_df = serving_df.select(member).distinct()
    if dimension in changes.tables:
        members_df = members_df.join(
            changes.read(dimension).select(member, key_col), "member", "left"
        )
    else:
        members_df = members_df.withColumn(key_col, lit(None).cast("bigint"))
    max_key = changes.notes.get(max_key_property, 0)
    new_key = monotonically_increasing_id() + max_key + 1
    members_df = members_df.withColumn(key_col, coalesce(key_col, new_key))
    # Materialize to pin the new surrogate keys before the fact and dimension tables use them.
    key_lookup = materialize(members_df, "members", highest=F.max(key_col))
    changes.notes[max_key_property] = max(max_key, key_lookup.figures["highest"] or 0)
    load_no = lit(changes.notes["load_no"]).alias(f"{dimension}_load")
    new_members_df = key_lookup.frame.filter(col(key_col) > max_key).select(
        key_col, "member.*", load_no
    )
    return key_lookup, changes.append(dimension, new_members_df)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Return the fact table joined to its three dimensions."""
    store = TableStore(spark, path)
    facts_df = store.read(FACTS).drop("year")
    for dimension in DIMENSIONS:
        facts_df = adaptive_join(facts_df, store.read(dimension), [f"{dimension}_key"])
    return facts_df
