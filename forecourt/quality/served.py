"""Data quality checks for the serving table: coverage gaps, price outliers and audit sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    date_sub,
    lead,
    lit,
    shiftright,
    xxhash64,
)

from forecourt.functions.dates import month_start, week_start, weeks_between
from forecourt.operators.joins import adaptive_join
from forecourt.operators.ordering import running_count
from forecourt.operators.quantiles import histogram, histogram_quantiles
from forecourt.storage.scratch import materialize

# Each stratum's row hashes are counted in 2**8 equal-width buckets.
_HASH_BUCKET_BITS = 8


def coverage_gaps(served: DataFrame) -> DataFrame:
    """Return each range of consecutive missing weeks between a city's observed weeks."""
    city_key = ["uf", "cidade"]
    return (
        served.filter(col("cidade").isNotNull())
        .select(*city_key, week_start("data_coleta").alias("week"))
        .distinct()
        .withColumn(
            "next_week", lead("week").over(Window.partitionBy(city_key).orderBy("week"))
        )
        .select(
            *city_key,
            date_add("week", 7).alias("first_week"),
            date_sub("next_week", 7).alias("last_week"),
            (weeks_between("week", "next_week") - 1).alias("n_weeks"),
        )
        .filter(col("n_weeks") > 0)
    )


def price_outliers(
    served: DataFrame, mad_threshold: int = 6, min_rows: int = 10
) -> DataFrame:
    """Return rows whose price is an outlier for their state, product and month.

    An outlier differs from the median by more than ``mad_threshold`` times the median absolute
    deviation (MAD) and by more than 10%, in exact decimals. Groups smaller than ``min_rows`` are
    skipped. Both medians are computed from counts of distinct prices to avoid sorting the rows.
    """
    group_key = ["uf", "produto", "month"]
    median_spec = {"median_price": 0.5}
    rows = served.withColumn("month", month_start("data_coleta"))
    price_counts = materialize(histogram(rows, group_key, "valor_venda"), "prices")
    medians = histogram_quantiles(price_counts, group_key, "valor_venda", median_spec)

    abs_deviation = F.abs(col("valor_venda") - col("median_price"))
    deviation_counts = (
        adaptive_join(
            price_counts.frame, medians.filter(col("n_values") >= min_rows), group_key
        )
        .groupBy(*group_key, *median_spec, abs_deviation.alias("distance"))
        .agg(F.sum("n").alias("n"))
    )
    group_stats = histogram_quantiles(
        deviation_counts,
        [*group_key, *median_spec],
        "distance",
        {"median_deviation": 0.5},
    )
    return (
        adaptive_join(rows, group_stats, group_key)
        .filter(abs_deviation > col("median_deviation") * mad_threshold)
        .filter(abs_deviation * 10 > col("median_price"))
        .select(
            *("id", "uf", "produto", "data_coleta", "valor_venda"),
            col("median_price").cast("double"),
            col("median_deviation").cast("double"),
        )
    )


def audit_sample(served: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Randomly sample exactly one in ``one_in`` rows per state and product, rounded up.

    The rows with the lowest id hashes are selected, so the sample depends only on the rows and the
    seed. Counting rows per hash bucket first gives each stratum's cutoff, so little more than the
    sample itself is shuffled.
    """
    stratum_key = ["uf", "produto"]
    columns = ["n_stratum", "id", "cnpj", "data_coleta", "valor_venda"]
    hashed = served.withColumn("ticket", xxhash64(lit(seed), "id")).withColumn(
        "ticket_range", shiftright("ticket", 64 - _HASH_BUCKET_BITS)
    )
    sample_size = ceil(col("n_stratum") / one_in)
    stratum_window = Window.partitionBy(stratum_key)
    cutoffs = (
        hashed.groupBy(*stratum_key, "ticket_range")
        .count()
        .withColumn(
            "n_through", F.sum("count").over(stratum_window.orderBy("ticket_range"))
        )
        .withColumn("n_stratum", F.sum("count").over(stratum_window))
        .filter(col("n_through") >= sample_size)
        .groupBy(*stratum_key, "n_stratum")
        .agg(F.min("ticket_range").alias("last_range"))
    )
    candidates = adaptive_join(hashed, cutoffs, stratum_key).filter(
        col("ticket_range") <= col("last_range")
    )
    sampled = (
        running_count(
            candidates.select(*stratum_key, *columns, "ticket"),
            stratum_key,
            ["ticket", "id"],
        )
        .filter(col("n_through") <= sample_size)
        .select(*stratum_key, *columns)
    )
    numbered = running_count(sampled, stratum_key, ["id"])
    return numbered.select(*stratum_key, col("n_through").alias("draw_no"), *columns)
