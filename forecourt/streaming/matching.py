"""Streaming jobs that match a line to others from the same station visit, or to its predecessor.

A line may be stored long after it was received and must still be matched. Spark's stream-stream
joins and timeouts bound their state by dropping such late data. These jobs instead persist lines in
a table partitioned by arrival time, and each micro-batch reads only the relevant partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import MICROS_PER_DAY, utc_day
from forecourt.functions.numbers import compare_multiples
from forecourt.operators.joins import adaptive_join, skew_join, add_column_suffix
from forecourt.operators.observations import get_valid_price_lines, with_station
from forecourt.operators.ordering import with_lag_columns
from forecourt.schema import ETHANOL, GASOLINE, SERIES_KEY
from forecourt.storage.scratch import MaterializedFrame, materialize
from forecourt.storage.store import ROWS_TABLE, Changes, TableStore
from forecourt.streaming.sinks import TOMBSTONE_COLUMN, commit_batches, upsert_rows

_LINES_TABLE = "lines"
_PARTITION_COLUMN = "part"

# Each batch's latest line per series and partition, for predecessor lookups from later partitions.
_LATEST_LINES_TABLE = "closing_lines"

_ARRIVAL_ORDER = ("received_at", "line_id")


def parity_pairs(
    feed: DataFrame, path: str, every: str | None = None, days_per_partition: int = 28
) -> StreamingQuery:
    """Append every ethanol-gasoline line pair for the same station and day, with its price ratio.

    The two lines must have been received at most 24 hours apart, in either order.
    """
    lines_df = (
        with_station(
            get_valid_price_lines(feed).filter(col("produto").isin(ETHANOL, GASOLINE))
        )
        .select(*SERIES_KEY, *_ARRIVAL_ORDER, "data_coleta", "valor_venda")
        .withColumn(_PARTITION_COLUMN, _part(days_per_partition))
    )

    def append_pairs(batch_df: DataFrame, store: TableStore, changes: Changes) -> None:
        new_lines = materialize(batch_df, "lines", parts=collect_set(_PARTITION_COLUMN))
        candidates_df = new_lines.frame.withColumn("is_new", lit(True))
        if store.has(_LINES_TABLE):
            partitions = {
                part + offset
                for part in new_lines.figures["parts"]
                for offset in (-1, 0, 1)
            }
            stored_df = store.read(_LINES_TABLE).filter(
                col(_PARTITION_COLUMN).isin(sorted(partitions))
            )
            visits_df = new_lines.frame.select("cnpj", "data_coleta").distinct()
            stored_df = adaptive_join(
                stored_df, visits_df, visits_df.columns, "left_semi"
            )
            candidates_df = candidates_df.unionByName(
                stored_df.withColumn("is_new", lit(False))
            )
            candidates_df = materialize(candidates_df, "candidates").frame
        changes.append(ROWS_TABLE, _find_new_pairs(candidates_df))
        changes.append(_LINES_TABLE, new_lines.frame, [_PARTITION_COLUMN])

    return commit_batches(lines_df, path, append_pairs, every)


def _find_new_pairs(lines_df: DataFrame) -> DataFrame:
    """Return pairs with at least one new line, joining only the same or adjacent arrival days."""
    join_keys = ["cnpj", "data_coleta", "day", "is_new"]
    arrival_day = unix_date(utc_day("received_at"))
    gasoline_df = lines_df.filter(col("produto") == GASOLINE).withColumn(
        "day", arrival_day
    )
    # Explode each ethanol line into every (day, is_new) key a matching gasoline line could have.
    match_is_new = when(col("is_new"), lit([True, False])).otherwise(lit([True]))
    ethanol_df = (
        lines_df.filter(col("produto") == ETHANOL)
        .withColumn("day", explode(sequence(arrival_day - 1, arrival_day + 1)))
        .withColumn("is_new", explode(match_is_new))
    )
    gap_micros = F.abs(unix_micros("received_at_e") - unix_micros("received_at_g"))
    return (
        skew_join(
            add_column_suffix(ethanol_df, "_e", join_keys),
            add_column_suffix(gasoline_df, "_g", join_keys),
            join_keys,
        )
        .filter(gap_micros <= MICROS_PER_DAY)
        .select(
            col("line_id_e").alias("ethanol_line_id"),
            col("line_id_g").alias("gasoline_line_id"),
            "cnpj",
            "data_coleta",
            (col("valor_venda_e") / col("valor_venda_g")).alias("price_ratio"),
        )
    )


def price_jumps(
    feed: DataFrame, path: str, every: str | None = None, days_per_partition: int = 28
) -> StreamingQuery:
    """Maintain alerts for prices that differ by over 10% from the series' previously received one.

    An out-of-order line can create or retract its successor's alert, so each batch evaluates its
    own lines and their immediate successors. A series' full history is read only from the partition
    of its earliest new line onward.
    """
    lines_df = (
        with_station(get_valid_price_lines(feed))
        .select(
            *SERIES_KEY,
            *_ARRIVAL_ORDER,
            "valor_venda",
            col("original.valor_de_venda").alias("text"),
        )
        .withColumn(_PARTITION_COLUMN, _part(days_per_partition))
    )

    def upsert_alerts(batch_df: DataFrame, store: TableStore, changes: Changes) -> None:
        new_lines = materialize(
            batch_df.withColumn("is_new", lit(True)),
            "lines",
            since=F.min(_PARTITION_COLUMN),
        )
        history = new_lines
        if store.has(_LINES_TABLE) and new_lines.n_rows:
            history = _read_adjacent_lines(store, new_lines).unionByName(
                new_lines.frame
            )
        lag_columns = ("line_id", "valor_venda", "text", "is_new")
        lag_aliases = {name: f"previous_{name}" for name in lag_columns}
        upsert_rows(
            changes,
            _compute_alert_updates(
                with_lag_columns(history, SERIES_KEY, _ARRIVAL_ORDER, lag_aliases)
            ),
            ["line_id"],
        )
        changes.append(
            _LATEST_LINES_TABLE, _get_latest_lines(new_lines.frame), [_PARTITION_COLUMN]
        )
        changes.append(
            _LINES_TABLE, new_lines.frame.drop("is_new"), [_PARTITION_COLUMN]
        )

    return commit_batches(lines_df, path, upsert_alerts, every)


def _read_adjacent_lines(store: TableStore, new_lines: MaterializedFrame) -> DataFrame:
    """Read a superset of the stored predecessors and successors of the new lines."""
    partition = col(_PARTITION_COLUMN)
    start_partition = col("since")
    recent_df = store.read(_LINES_TABLE).filter(partition >= new_lines.figures["since"])
    stored_df = recent_df.withColumn("closes", lit(False)).unionByName(
        store.read(_LATEST_LINES_TABLE).withColumn("closes", lit(True))
    )
    return (
        adaptive_join(
            stored_df,
            new_lines.frame.groupBy(*SERIES_KEY).agg(F.min(partition).alias("since")),
            SERIES_KEY,
        )
        .filter(col("closes") == (partition < start_partition))
        .select(*recent_df.columns, lit(False).alias("is_new"))
    )


def _compute_alert_updates(lines_df: DataFrame) -> DataFrame:
    """Return alerts for new lines, and an alert or tombstone for their stored successors."""
    price = col("text")
    previous_price = col("previous_text")
    is_new = col("is_new")
    is_spike = compare_multiples(10, price, 11, previous_price) > 0
    is_drop = compare_multiples(10, price, 9, previous_price) < 0
    return lines_df.filter(
        when(is_new, is_spike | is_drop).otherwise(col("previous_is_new"))
    ).select(
        *("line_id", *SERIES_KEY, "received_at", "valor_venda", "previous_line_id"),
        col("previous_valor_venda").alias("previous_price"),
        (~(is_spike | is_drop)).alias(TOMBSTONE_COLUMN),
    )


def _get_latest_lines(lines_df: DataFrame) -> DataFrame:
    latest = F.max(struct(*_ARRIVAL_ORDER, "valor_venda", "text")).alias("last")
    return (
        lines_df.groupBy(*SERIES_KEY, _PARTITION_COLUMN)
        .agg(latest)
        .select(*SERIES_KEY, "last.*", _PARTITION_COLUMN)
    )


def _part(days_per_partition: int) -> Column:
    return floor(unix_date(utc_day("received_at")) / days_per_partition).cast("int")
