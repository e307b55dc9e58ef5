"""Estimate each station's price level, controlling for the months in which it was surveyed.

This is least squares with station and month fixed effects. A station's effect is the mean of its
values minus their month effects, so station effects can be eliminated locally. That leaves one
equation per month, solved with a matrix-free conjugate gradient method. The solver's vectors on
the driver have one entry per month, so their size is bounded by the date range.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    log,
    size,
    sort_array,
    struct,
)

from forecourt.functions.dates import month_number
from forecourt.operators.observations import filter_station_prices
from forecourt.operators.quantiles import exact_quantiles
from forecourt.schema import GASOLINE
from forecourt.session import broadcast_bytes
from forecourt.storage.scratch import materialize

# The solver has converged when every month's mean residual is within this tolerance.
_TOLERANCE = 1e-12


def price_levels(served_df: DataFrame, product: str = GASOLINE) -> DataFrame:
    """Return ``n_months`` and ``price_level`` per station, where the average station's level is 1.

    A station's monthly value is the log of its median price. Levels are only comparable among
    stations connected through shared months; each connected component has a geometric mean of 1.
    """
    prices = filter_station_prices(served_df).filter(col("produto") == product)
    prices = prices.withColumn("month", month_number("data_coleta"))
    monthly_medians = exact_quantiles(
        prices, ["cnpj", "month"], "valor_venda", {"median": 0.5}
    )
    stations = materialize(
        monthly_medians.groupBy("cnpj")
        .agg(
            collect_list(struct("month", log("median").alias("value"))).alias("cells"),
            avg(log("median")).alias("mean"),
        )
        .select("cnpj", "mean", "cells.month", "cells.value"),
        "stations",
    ).frame

    month_totals = _month_totals(stations)
    matvec = _build_linear_operator(stations, month_totals["month"].to_numpy())
    effects = {
        "month": month_totals["month"],
        "effect": _solve_month_effects(matvec, month_totals),
    }

    month_effects = served_df.sparkSession.createDataFrame(pa.table(effects))
    return (
        stations.select("cnpj", "mean", explode("month").alias("month"))
        .join(broadcast(month_effects), "month")
        .groupBy("cnpj")
        .agg(
            count("*").alias("n_months"),
            exp(avg(col("mean") - col("effect"))).alias("price_level"),
        )
    )


def _month_totals(stations: DataFrame) -> pa.Table:
    """Return each month's station count, station-demeaned sum, total weight and weighted mean.

    Values are weighted by the inverse of their station's month count, so stations count equally.
    """
    weight, value = col("weight"), col("value")
    return (
        stations.withColumn("weight", 1 / size("month"))
        .select("mean", "weight", inline(arrays_zip("month", "value")))
        .groupBy("month")
        .agg(
            count("*").alias("n_cells"),
            F.sum(value - col("mean")).alias("excess"),
            F.sum(weight).alias("weight"),
            (F.sum(weight * value) / F.sum(weight)).alias("mean"),
        )
        .toArrow()
        .sort_by("month")
    )


def _build_linear_operator(
    stations: DataFrame, months: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the matrix-vector product that maps month effects to each month's implied ``excess``.

    It depends only on the station count for each pattern of surveyed months. If the patterns are
    too large to collect to the driver, every call scans them on the cluster.
    """
    patterns = materialize(
        stations.groupBy(sort_array("month").alias("month")).count(), "surveys"
    )

    def batch_matvec(batch: pa.RecordBatch, effects: np.ndarray) -> np.ndarray:
        pattern_idx = batch["month"].value_parent_indices().to_numpy()
        month_idx = np.searchsorted(months, batch["month"].flatten().to_numpy())
        mean_effects = np.bincount(pattern_idx, effects[month_idx]) / np.bincount(
            pattern_idx
        )
        n_stations = batch["count"].to_numpy()[pattern_idx]
        return np.bincount(
            month_idx,
            n_stations * (effects[month_idx] - mean_effects[pattern_idx]),
            len(months),
        )

    if patterns.n_bytes <= broadcast_bytes(stations.sparkSession):
        local_batches = patterns.frame.toArrow().combine_chunks().to_batches()
        return lambda effects: sum(
            batch_matvec(batch, effects) for batch in local_batches
        )

    def distributed_matvec(effects: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (batch_matvec(batch, effects) for batch in batches),
                np.zeros(len(months)),
            )
            yield pa.record_batch({"month": months, "excess": total})

        partial_sums = patterns.frame.mapInArrow(
            sum_partition, "month int, excess double"
        )
        return (
            partial_sums.groupBy("month")
            .sum("excess")
            .toArrow()
            .sort_by("month")[1]
            .to_numpy()
        )

    return distributed_matvec


def _solve_month_effects(
    matvec: Callable[[np.ndarray], np.ndarray], month_totals: pa.Table
) -> np.ndarray:
    """Solve for month effects such that station effects average zero per connected component.

    The initial weighted means satisfy this constraint. Preconditioning with the weights preserves
    it at every conjugate gradient step, so the components never have to be computed.
    """
    n_stations, excess, weight, effects = (
        column.to_numpy() for column in month_totals.columns[1:]
    )
    residual = excess - matvec(effects)
    direction, prev_norm = np.zeros(len(effects)), 1.0
    while (np.abs(residual) > _TOLERANCE * n_stations).any():
        norm = residual @ (residual / weight)
        direction = residual / weight + norm / prev_norm * direction
        excess_change = matvec(direction)
        step = norm / (direction @ excess_change)
        effects = effects + step * direction
        residual = residual - step * excess_change
        prev_norm = norm
    return effects
