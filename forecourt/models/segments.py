"""Segment stations by price level and variability relative to their state."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
)

from forecourt.functions.dates import month_start
from forecourt.functions.numbers import ratio
from forecourt.operators.joins import adaptive_join
from forecourt.operators.observations import filter_station_prices
from forecourt.operators.quantiles import exact_quantiles
from forecourt.storage.scratch import materialize

_FEATURES = ("price_level", "price_spread")

# Maximum k-means runs. A new seed is tried while over half the variance remains unexplained.
_MAX_STARTS = 5


def segment_stations(
    served_df: DataFrame, n_segments: int = 4, min_rows: int = 20
) -> DataFrame:
    """Assign a k-means ``segment`` to each station with at least ``min_rows`` prices.

    Prices are divided by the median of their state, product and month. ``price_level`` is their
    median and ``price_spread`` the ratio of upper to lower quartile. Segment 0 is the cheapest.
    """
    stations = materialize(
        _build_station_features(served_df, min_rows),
        "profiles",
        **{name: struct(avg(name), stddev_pop(name)) for name in _FEATURES},
    )
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in stations.figures.items()
        if stddev
    ]
    if not scaled_features:
        return stations.frame.withColumn("segment", lit(0))

    train_df = stations.frame.select(
        array_to_vector(array(scaled_features)).alias("features")
    )
    total_sum_squares = stations.n_rows * len(scaled_features)
    runs = []
    for seed in range(_MAX_STARTS):
        model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01).fit(train_df)
        runs.append(
            (
                model.summary.trainingCost,
                sorted(c.tolist() for c in model.clusterCenters()),
            )
        )
        if model.summary.trainingCost <= total_sum_squares / 2:
            break
    cluster = _nearest_centroid(scaled_features, centres=min(runs)[1])

    cluster_levels = stations.frame.groupBy(cluster).agg(avg("price_level")).collect()
    clusters_by_price = [
        cluster_id
        for cluster_id, _ in sorted(cluster_levels, key=lambda row: (row[1], row[0]))
    ]
    segment = array_position(lit(clusters_by_price), cluster) - 1
    return stations.frame.withColumn("segment", segment.cast("int"))


def _build_station_features(served_df: DataFrame, min_rows: int) -> DataFrame:
    market_keys = ["uf", "produto", "month"]
    prices = filter_station_prices(served_df).withColumn(
        "month", month_start("data_coleta")
    )
    medians = exact_quantiles(prices, market_keys, "valor_venda", {"median": 0.5})
    relative_prices = adaptive_join(prices, medians, market_keys).withColumn(
        "relative", ratio(col("valor_venda"), col("median"))
    )
    quartiles = {"lower": 0.25, "price_level": 0.5, "upper": 0.75}
    return (
        exact_quantiles(relative_prices, ["cnpj"], "relative", quartiles)
        .filter(col("n_values") >= min_rows)
        .select(
            "cnpj", "price_level", (col("upper") / col("lower")).alias("price_spread")
        )
    )


def _nearest_centroid(point: list[Column], centres: list[list[float]]) -> Column:
    squared_distances = array(
        [sum(F.pow(x - c, 2) for x, c in zip(point, centre)) for centre in centres]
    )
    return array_position(squared_distances, array_min(squared_distances))
