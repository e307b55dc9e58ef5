"""Analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import (
    competition,
    coordination,
    linkage,
    sketches,
    stations,
    summaries,
    trends,
)
from forecourt.sources.tables import read_table
from forecourt.storage.scratch import scratch_path
from forecourt.storage.store import publish


def weekly_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of weekly price statistics per city and product."""
    summary = summaries.weekly_city_prices(read_table(spark, data_dir, "raw_prices"))
    return publish(summary, scratch_path(spark, "weekly-city-prices"))


def monthly_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly prices per product to state, region and country level."""
    return summaries.monthly_rollup(read_table(spark, data_dir, "raw_prices"))


def state_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price percentiles per state, product and month."""
    return summaries.state_percentiles(read_table(spark, data_dir, "raw_prices"))


def resale_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the markup over the purchase price per state, product and year."""
    return summaries.resale_margins(read_table(spark, data_dir, "raw_prices"))


def monthly_price_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year price ratios per state and product."""
    return trends.monthly_inflation(read_table(spark, data_dir, "served_prices"))


def moving_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 28-day moving average prices per city and product."""
    return trends.moving_averages(read_table(spark, data_dir, "served_prices"))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per product, controlling for changes in the station sample."""
    return trends.chained_index(read_table(spark, data_dir, "served_prices"))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct station counts per state."""
    return sketches.station_counts(read_table(spark, data_dir, "raw_prices"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate national price quantiles per product and year."""
    return sketches.price_quantiles(read_table(spark, data_dir, "raw_prices"))


def approx_common_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent prices per product and year."""
    return sketches.frequent_prices(read_table(spark, data_dir, "served_prices"))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of all stations with their latest name, location and brand."""
    directory = stations.directory(read_table(spark, data_dir, "raw_prices"))
    return publish(directory, scratch_path(spark, "station-directory"))


def station_brand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's brand history as validity intervals."""
    return stations.brand_history(read_table(spark, data_dir, "served_prices"))


def station_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's constant-price intervals, with their durations and price changes."""
    return stations.price_spells(read_table(spark, data_dir, "served_prices"))


def weekly_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly price series per station and product, forward-filling short gaps."""
    return stations.weekly_panel(read_table(spark, data_dir, "served_prices"))


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turnover of surveyed stations per state between consecutive half-years."""
    return stations.turnover(read_table(spark, data_dir, "raw_prices"))


def ethanol_gasoline_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost-effectiveness of ethanol and gasoline per state and month."""
    return competition.ethanol_gasoline_price_ratio(
        read_table(spark, data_dir, "served_prices")
    )


def brand_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's price premium or discount relative to local competitors."""
    return competition.brand_premium(read_table(spark, data_dir, "served_prices"))


def cheapest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cheapest stations of every city, product and month."""
    return competition.cheapest_stations(read_table(spark, data_dir, "served_prices"))


def brand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand concentration by station share per city and year."""
    return competition.brand_concentration(read_table(spark, data_dir, "served_prices"))


def matching_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbouring stations with equal prices on at least 80% of shared observations."""
    return coordination.matching_price_pairs(read_table(spark, data_dir, "raw_prices"))


def similar_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-city tax ids with similar names, which may indicate typos or re-registrations."""
    return linkage.similar_names(read_table(spark, data_dir, "served_prices"))


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax ids by shared addresses to track stations across ownership changes and moves."""
    return linkage.lineages(read_table(spark, data_dir, "raw_prices"))
