"""The serving table: a generated ``id`` plus the nine serving columns, with atomic writes."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    monotonically_increasing_id,
)

from forecourt.functions.dates import period_number_of_day
from forecourt.operators.joins import adaptive_join
from forecourt.schema import SERVING_COLUMNS, SERVING_SCHEMA
from forecourt.session import empty_frame
from forecourt.storage.scratch import materialize
from forecourt.storage.store import (
    ROWS_TABLE,
    Changes,
    TableStore,
    repartition_for_write,
)

_HALF_YEAR_COLUMN = "half_year"

_ORIGINS, _ISSUES = "origins", "issues"
_LINEAGE_SCHEMAS = {
    _ORIGINS: "id bigint, archive_id bigint, year int",
    _ISSUES: "archive_id bigint, reissue_id bigint, published_at timestamp",
}


class ServingTable(Protocol):
    """Target table interface for the load jobs. Input rows must be in the serving format."""

    def ensure(self, initial_df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, seeding it with ``initial_df`` and its ids."""

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        """Read all rows, or only those dated in ``years`` by pushing the filter down."""

    def append(self, df: DataFrame) -> int:
        """Insert rows with newly generated ids and return the number inserted."""

    def merge(self, new_rows: DataFrame, corrected: DataFrame) -> tuple[int, int]:
        """Insert ``new_rows``, apply price updates, and return the (inserted, updated) counts.

        ``corrected`` contains the ``id``, ``data_coleta`` and new ``valor_venda`` of existing rows.
        """

    def retain(self, df: DataFrame) -> int:
        """Delete all rows that are not in ``df`` and return the number deleted."""


class ParquetServingTable:
    """A serving table on shared storage, for data volumes too large for a single database.

    The table is partitioned by half-year, and corrections rewrite only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def ensure(self, initial_df: DataFrame | None = None) -> None:
        if self._store.has(ROWS_TABLE):
            return
        if initial_df is None:
            initial_df = empty_frame(self._store.spark, SERVING_SCHEMA)
        with self._store.commit(highest_id=0) as changes:
            _insert(changes, _repartition_by_half_year(initial_df))

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        df = self._store.read()
        if years is not None:
            df = df.filter(floor(col(_HALF_YEAR_COLUMN) / 2).isin(*years))
        return df.drop(_HALF_YEAR_COLUMN)

    def append(self, df: DataFrame) -> int:
        with self._store.commit() as changes:
            return _insert(changes, _repartition_by_half_year(self._with_new_ids(df)))

    def merge(self, new_rows: DataFrame, corrected: DataFrame) -> tuple[int, int]:
        corrections = materialize(
            corrected,
            "corrections",
            touched=collect_set(period_number_of_day("data_coleta")),
        )
        with self._store.commit() as changes:
            if affected_partitions := corrections.figures["touched"]:
                prices_df = corrections.frame.select(
                    "id", col("valor_venda").alias("new_price")
                )
                updated_df = (
                    self._store.read()
                    .filter(col(_HALF_YEAR_COLUMN).isin(affected_partitions))
                    .join(prices_df, "id", "left")
                    .withColumn("valor_venda", coalesce("new_price", "valor_venda"))
                )
                changes.replace_partitions(
                    ROWS_TABLE,
                    _to_storage_rows(updated_df),
                    _HALF_YEAR_COLUMN,
                    affected_partitions,
                )
            n_inserted = _insert(changes, self._with_new_ids(new_rows))
        return n_inserted, corrections.n_rows

    def retain(self, df: DataFrame) -> int:
        n_before = self.read().count()
        with self._store.commit() as changes:
            return n_before - changes.replace(
                ROWS_TABLE, _to_storage_rows(df), [_HALF_YEAR_COLUMN]
            )

    @property
    def highest_id(self) -> int:
        """The high-water mark of stored ids. New ids are always greater."""
        return self._store.notes["highest_id"]

    def _with_new_ids(self, df: DataFrame) -> DataFrame:
        """Assign new ids. They have gaps, since consecutive ids would require an extra pass."""
        return df.withColumn(
            "id", monotonically_increasing_id() + (self.highest_id + 1)
        )


class LineageServingTable(ParquetServingTable):
    """A Parquet serving table that tracks each row's source archive and its current version."""

    def issues(self) -> DataFrame:
        """Return ``archive_id``, ``reissue_id`` and ``published_at`` for each stored archive."""
        return self._trace(_ISSUES)

    def traced(self, archive_ids_df: DataFrame | None = None) -> DataFrame:
        """Return rows loaded from archives with their ``archive_id``, optionally filtered by it."""
        origins_df, years = self._trace(_ORIGINS), None
        if archive_ids_df is not None:
            matched_df = adaptive_join(
                origins_df, archive_ids_df, ["archive_id"], "left_semi"
            )
            materialized = materialize(matched_df, "origins", years=collect_set("year"))
            origins_df = materialized.frame
            years = materialized.figures["years"]
        return origins_df.join(self.read(years), "id").select(
            "id", "archive_id", *SERVING_COLUMNS
        )

    def exchange(
        self, new_rows: DataFrame, deletes_df: DataFrame, versions_df: DataFrame
    ) -> int:
        """Apply inserts, deletes and archive version upserts in a single commit.

        ``new_rows`` must include ``archive_id``. Only half-year partitions containing deleted rows
        are rewritten. Returns the number of rows inserted.
        """
        # Materialize so that the rows and origins tables get the same generated ids.
        inserts_df = materialize(self._with_new_ids(new_rows), "inserted").frame
        affected_partitions = deletes_df.agg(
            collect_set(period_number_of_day("data_coleta"))
        ).first()[0]
        unchanged_df = self.issues().join(versions_df, "archive_id", "left_anti")
        with self._store.commit() as changes:
            if affected_partitions:
                affected_df = self._store.read().filter(
                    col(_HALF_YEAR_COLUMN).isin(affected_partitions)
                )
                remaining_df = affected_df.join(deletes_df, "id", "left_anti")
                changes.replace_partitions(
                    ROWS_TABLE,
                    _to_storage_rows(remaining_df),
                    _HALF_YEAR_COLUMN,
                    affected_partitions,
                )
            year = F.year("data_coleta").alias("year")
            changes.append(_ORIGINS, inserts_df.select("id", "archive_id", year))
            changes.replace(
                _ISSUES,
                unchanged_df.unionByName(versions_df.select(unchanged_df.columns)),
            )
            return _insert(changes, inserts_df)

    def _trace(self, table: str) -> DataFrame:
        if self._store.has(table):
            return self._store.read(table)
        return empty_frame(self._store.spark, _LINEAGE_SCHEMAS[table])


def _insert(changes: Changes, df: DataFrame) -> int:
    observation = Observation()
    df = _to_storage_rows(df).observe(observation, F.max("id").alias("highest"))
    n_rows = changes.append(ROWS_TABLE, df, [_HALF_YEAR_COLUMN])
    changes.notes["highest_id"] = max(
        changes.notes["highest_id"], observation.get["highest"] or 0
    )
    return n_rows


def _repartition_by_half_year(df: DataFrame) -> DataFrame:
    return repartition_for_write(_to_storage_rows(df), [_HALF_YEAR_COLUMN])


def _to_storage_rows(df: DataFrame) -> DataFrame:
    half_year = period_number_of_day("data_coleta").alias(_HALF_YEAR_COLUMN)
    return df.select("id", *SERVING_COLUMNS, half_year)
