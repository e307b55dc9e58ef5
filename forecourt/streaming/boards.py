"""Streaming aggregations that maintain summary tables. Late lines update their aggregate row.

State grows with the number of weeks, days and stations, not lines, so no watermark is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import utc_day, week_start
from forecourt.operators.observations import (
    BAD_DATE,
    BAD_PRICE,
    CLEAN,
    INCOMPLETE,
    get_valid_price_lines,
    parse_feed_lines,
    with_station,
)
from forecourt.schema import SERIES_KEY
from forecourt.streaming.sinks import (
    start_upsert_stream,
    use_rocksdb_state,
    limit_state_partitions,
)

# Weekly prices count a line as late if it arrives at least this many days after its week's Monday.
_WEEK_WATERMARK_DAYS = 14

# Feed health counts a line as late if it arrives more than this many days after collection.
_USUAL_DELAY_DAYS = 7


def weekly_prices(
    feed: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the price count, mean, range and late count per state, product and week."""
    keys = ["uf", "produto", "week_start"]
    is_late = datediff(utc_day("received_at"), "week_start") >= _WEEK_WATERMARK_DAYS
    weekly_df = (
        get_valid_price_lines(feed)
        .withColumn("week_start", week_start("data_coleta"))
        .groupBy(keys)
        .agg(
            count("*").alias("n_prices"),
            avg("valor_venda").alias("mean_price"),
            F.min("valor_venda").alias("min_price"),
            F.max("valor_venda").alias("max_price"),
            count_if(is_late).alias("n_late"),
        )
    )
    with limit_state_partitions(feed.sparkSession):
        return start_upsert_stream(weekly_df, path, keys, every)


def feed_health(feed: DataFrame, path: str, every: str | None = None) -> StreamingQuery:
    """Maintain line counts by outcome and delay metrics for clean lines, per UTC arrival day."""
    outcome = col("outcome")
    delay_days = when(outcome == CLEAN, datediff("received_day", "data_coleta"))
    daily_df = (
        parse_feed_lines(feed)
        .withColumn("received_day", utc_day("received_at"))
        .groupBy("received_day")
        .agg(
            count("*").alias("n_lines"),
            count_if(outcome.isin(BAD_DATE, BAD_PRICE)).alias("n_malformed"),
            count_if(outcome == INCOMPLETE).alias("n_incomplete"),
            count_if(outcome == CLEAN).alias("n_clean"),
            count_if(delay_days > _USUAL_DELAY_DAYS).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    with limit_state_partitions(feed.sparkSession):
        return start_upsert_stream(daily_df, path, ["received_day"], every)


def latest_prices(
    feed: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest price per station and product, by collection date and then arrival.

    A correction for the latest date replaces the price; a late line for an earlier date does not.
    """
    payload = struct(
        "line_id", "uf", "cidade", "bandeira", "data_coleta", "valor_venda"
    )
    latest_df = (
        with_station(get_valid_price_lines(feed))
        .groupBy(*SERIES_KEY)
        .agg(
            max_by(payload, struct("data_coleta", "received_at", "line_id")).alias(
                "line"
            )
        )
        .select(*SERIES_KEY, "line.*")
    )
    with use_rocksdb_state(feed.sparkSession):
        return start_upsert_stream(latest_df, path, SERIES_KEY, every)
