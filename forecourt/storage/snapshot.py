"""The raw snapshot: all source columns of every loaded archive, partitioned by period.

Records and a ledger of their source archives are updated in the same commit, so an archive is
either present in both or in neither. Loading a new version of an archive does not rewrite other
archives: the old version is marked as superseded and filtered out on read until ``compact`` runs.

Columns outside the known schema are stored as strings and cast on read. This lets their types be
inferred in the same pass as the write, and lets a later archive widen a type without a rewrite.
"""

import re
import unicodedata
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from itertools import chain, count
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from forecourt.errors import JobAbortedError
from forecourt.functions.numbers import decimal_comma
from forecourt.operators.cleaning import (
    sample_malformed_value,
    parse_decimal_comma,
    rename_columns,
    raise_if_malformed,
    union_periods,
)
from forecourt.operators.inference import (
    InferredType,
    infer_column_type,
    cast_from_text,
)
from forecourt.operators.joins import adaptive_join
from forecourt.schema import (
    KNOWN_RAW_NAMES,
    PERIOD_COLUMNS,
    RAW_COLUMNS,
    HEADER_TO_RAW_NAME,
)
from forecourt.session import empty_frame
from forecourt.sources.archives import METADATA_COLUMNS, ArchiveScan, is_loaded
from forecourt.storage.scratch import FIELD_BYTES, MaterializedFrame
from forecourt.storage.store import Changes, TableStore, repartition_for_write

_RECORDS = "records"
_LEDGER = "ledger"
_FAILURES = "failures"
_SUPERSEDED = "superseded"

# Identify the archive version a record came from; load_no is the commit that wrote it.
_LINEAGE_COLUMNS = ("archive_id", "load_no")

_LEDGER_SCHEMA = (
    "archive_id bigint, reissue_id bigint, ano_ref int, semestre_ref int, file_name string, "
    "published_at timestamp, n_rows bigint, load_no int, loaded_in_run int"
)


@dataclass(frozen=True)
class ExtraColumn:
    """A source column that is not one of the twelve known columns."""

    header: str
    name: str
    kind: int = InferredType.EMPTY.value

    @property
    def data_type(self) -> str:
        return InferredType(self.kind).data_type


def further_columns(
    headers: Iterable[str], existing: Iterable[ExtraColumn] = ()
) -> list[ExtraColumn]:
    """Return ``existing`` followed by an extra column for each new, unrecognized header.

    Headers are normalized to unique snake_case names such as ``nome_da_rua``.
    """
    columns_by_header = {column.header: column for column in existing}
    used_names = {
        *RAW_COLUMNS,
        *_LINEAGE_COLUMNS,
        "record_no",
        "write",
        *(c.name for c in columns_by_header.values()),
    }
    for header in headers:
        if header not in HEADER_TO_RAW_NAME and header not in columns_by_header:
            ascii_header = (
                unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
            )
            base_name = (
                "_".join(re.findall("[a-z0-9]+", ascii_header.lower())) or "unnamed"
            )
            candidates = chain([base_name], (f"{base_name}_{n}" for n in count(2)))
            name = next(
                candidate for candidate in candidates if candidate not in used_names
            )
            used_names.add(name)
            columns_by_header[header] = ExtraColumn(header, name)
    return list(columns_by_header.values())


def build_header_mapping(extra_columns: Iterable[ExtraColumn]) -> dict[str, str]:
    """Map each source header to its snapshot column name."""
    return HEADER_TO_RAW_NAME | {column.header: column.name for column in extra_columns}


class Snapshot:
    """A raw snapshot backed by a ``TableStore``, which may be empty."""

    def __init__(self, store: TableStore):
        self.store = store

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Snapshot":
        return cls(TableStore(spark, path))

    def exists(self) -> bool:
        return self.store.has(_RECORDS)

    @property
    def n_columns(self) -> int:
        """The number of source columns across the ingested archives, plus the period columns."""
        return len(RAW_COLUMNS) + len(self._further())

    def records(self) -> DataFrame:
        """Return the stored records with their raw column names and source ``archive_id``."""
        if not self.store.has(_LEDGER):
            return self.store.read(_RECORDS)
        return _cast_extra_columns(self._live_records(), self._further())

    def first_records(self, scan: ArchiveScan, n: int = 5) -> DataFrame:
        """Return the first ``n`` records of a stored scan, cast to the snapshot's types.

        Records are ordered by period, archive and position within the archive.
        """
        preview_df = scan.first_records(
            build_header_mapping(_filter_columns_with_records(self._further(), scan)), n
        )
        parsed_df = parse_decimal_comma(preview_df, ["valor_de_venda"], strict=False)
        return _cast_extra_columns(parsed_df, self._further()).drop("archive_id")

    def ledger(self) -> DataFrame:
        """Return one row per stored archive with its metadata, ``n_rows`` and ``loaded_in_run``."""
        if not self.store.has(_LEDGER):
            return empty_frame(self.store.spark, _LEDGER_SCHEMA)
        return self._in_force(self.store.read(_LEDGER))

    def failures(self) -> DataFrame:
        """Return the archives skipped by previous loads, with their ``status`` and ``detail``."""
        return self.store.read(_FAILURES)

    def not_loaded(self, manifest_df: DataFrame) -> DataFrame:
        """Return manifest archives with no stored version. Only ids are joined to the ledger."""
        if not self.store.has(_LEDGER):
            return manifest_df
        pending_df = manifest_df.select("archive_id").join(
            self.ledger(), "archive_id", "left_anti"
        )
        return adaptive_join(manifest_df, pending_df, ["archive_id"], "left_semi")

    def next_run(self) -> int:
        return self.store.notes.get("run_no", 0) + 1

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the snapshot with any DataFrame that has the period columns."""
        with self.store.commit() as changes:
            _reset_metadata(changes)
            changes.append(
                _RECORDS, repartition_for_write(df, PERIOD_COLUMNS), PERIOD_COLUMNS
            )

    def replace(self, scan: ArchiveScan) -> int:
        """Overwrite the snapshot with the scanned archives and return their row count."""
        with self.store.commit() as changes:
            _reset_metadata(changes)
            return self.stage(changes, scan, self.next_run())

    def add(self, scan: ArchiveScan, run_no: int) -> int:
        """Append archives that have not been loaded yet and return their row count."""
        with self.store.commit() as changes:
            return self.stage(changes, scan, run_no)

    def supersede(self, scan: ArchiveScan) -> int:
        """Load the scanned archives, superseding earlier versions, and return their row count."""
        with self.store.commit() as changes:
            outdated_df = self.ledger().join(scan.status, "archive_id", "left_semi")
            n_outdated = changes.append(
                _SUPERSEDED, outdated_df.select(*_LINEAGE_COLUMNS)
            )
            changes.notes["n_superseded"] = (
                changes.notes.get("n_superseded", 0) + n_outdated
            )
            return self.stage(changes, scan, self.next_run())

    def compact(self) -> None:
        """Rewrite the current records into evenly sized files so that reads need no anti join."""
        with self.store.commit(n_superseded=0) as changes:
            changes.replace(
                _RECORDS,
                self._live_records().hint("rebalance", *PERIOD_COLUMNS),
                PERIOD_COLUMNS,
            )
            if self.store.has(_LEDGER):
                changes.replace(_LEDGER, self.ledger())
                changes.replace(_FAILURES, self.failures())
            changes.drop(_SUPERSEDED)

    def stage(
        self,
        changes: Changes,
        scan: ArchiveScan,
        run_no: int,
        strict_prices: bool = True,
    ) -> int:
        """Append the scanned archives within an open commit and return their row count.

        A malformed price aborts the run if ``strict_prices`` is set, and becomes null otherwise.
        """
        if _RECORDS in changes.tables and _LEDGER not in changes.tables:
            raise JobAbortedError(
                "The snapshot does not say which archives it holds; ingest it anew"
            )
        extra_columns = further_columns(
            scan.header_names, _parse_extra_columns(changes.notes)
        )
        load_no_col = lit(self.store.commit_no + 1).alias("load_no")
        run_no_col = lit(run_no)
        loaded_df = scan.status.filter(is_loaded())
        failed_df = scan.status.filter(~is_loaded())
        changes.append(
            _LEDGER,
            loaded_df.select(
                *METADATA_COLUMNS,
                "n_rows",
                load_no_col,
                run_no_col.alias("loaded_in_run"),
            ),
        )
        changes.append(
            _FAILURES,
            failed_df.select(
                *METADATA_COLUMNS, "status", "detail", run_no_col.alias("failed_in_run")
            ),
        )

        present_columns = _filter_columns_with_records(extra_columns, scan)
        observation = Observation()
        raw_df = scan.records(build_header_mapping(present_columns)).observe(
            observation,
            sample_malformed_value(col("valor_de_venda"), decimal_comma).alias(
                "valor_de_venda"
            ),
            *(
                infer_column_type(col(c.name)).alias(c.name)
                for c in present_columns
                if c.kind != InferredType.TEXT
            ),
        )
        parsed_df = parse_decimal_comma(raw_df, ["valor_de_venda"], strict=False)
        n_rows = changes.append(
            _RECORDS,
            parsed_df.drop("record_no").select("*", load_no_col),
            PERIOD_COLUMNS,
        )
        metrics = observation.get
        if strict_prices:
            raise_if_malformed("valor_de_venda", metrics["valor_de_venda"])
        widened_columns = (
            replace(c, kind=max(c.kind, metrics.get(c.name, c.kind)))
            for c in extra_columns
        )
        changes.notes.update(
            run_no=run_no, further_columns=list(map(asdict, widened_columns))
        )
        return n_rows

    def _further(self) -> list[ExtraColumn]:
        return _parse_extra_columns(self.store.notes)

    def _live_records(self) -> DataFrame:
        return self._in_force(union_periods(self.store.read_by_schema(_RECORDS)))

    def _in_force(self, df: DataFrame) -> DataFrame:
        n_superseded = self.store.notes.get("n_superseded", 0)
        if not n_superseded:
            return df
        n_bytes = n_superseded * len(_LINEAGE_COLUMNS) * FIELD_BYTES
        superseded = MaterializedFrame(
            self.store.read(_SUPERSEDED), n_superseded, n_bytes
        )
        return adaptive_join(df, superseded, _LINEAGE_COLUMNS, "left_anti").select(
            df.columns
        )


def _parse_extra_columns(metadata: dict[str, Any]) -> list[ExtraColumn]:
    return [ExtraColumn(**column) for column in metadata.get("further_columns", ())]


def _filter_columns_with_records(
    extra_columns: list[ExtraColumn], scan: ArchiveScan
) -> list[ExtraColumn]:
    return [column for column in extra_columns if scan.header_names.get(column.header)]


def _reset_metadata(changes: Changes) -> None:
    for table in (_RECORDS, _LEDGER, _FAILURES, _SUPERSEDED):
        changes.drop(table)
    changes.notes.update(further_columns=[], n_superseded=0)


def _cast_extra_columns(df: DataFrame, extra_columns: list[ExtraColumn]) -> DataFrame:
    """Cast extra columns to their inferred types, filling missing columns with nulls."""
    existing_names = set(df.columns)
    cast_exprs = (
        (
            cast_from_text(col(column.name), column.data_type).alias(column.name)
            if column.name in existing_names
            else expr(f"CAST(NULL AS {column.data_type}) AS `{column.name}`")
        )
        for column in extra_columns
    )
    return df.select(*KNOWN_RAW_NAMES, *cast_exprs, "archive_id", *PERIOD_COLUMNS)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Overwrite the snapshot with ``df``. A failed write leaves the existing snapshot unchanged."""
    Snapshot.at(df.sparkSession, path).overwrite(df)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot's source and period columns, using the raw column names.

    Also reads plain Parquet written by other tools, which may use the CSV headers as column names.
    """
    snapshot = Snapshot.at(spark, path)
    if snapshot.exists():
        df = snapshot.records().drop("archive_id")
    elif snapshot.store.folder.exists() and not snapshot.store.unused_folders():
        df = spark.read.parquet(str(path))
    else:
        raise FileNotFoundError(f"No ingest into {path} has finished")
    return rename_columns(df, HEADER_TO_RAW_NAME)
