"""Data quality checks for the raw snapshot: rows that cleaning drops and errors it misses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.dates import month_start, period_number, period_number_of_day
from forecourt.operators.cleaning import is_incomplete
from forecourt.operators.joins import adaptive_join
from forecourt.operators.observations import (
    clean_snapshot_rows,
    normalise_snapshot_rows,
    with_station,
)
from forecourt.plans.load import compare_row_counts
from forecourt.schema import OBSERVATION_KEY, PERIOD_COLUMNS, REQUIRED_COLUMNS
from forecourt.session import sorting_tasks
from forecourt.storage.scratch import materialize


def cleaning_loss(raw: DataFrame) -> DataFrame:
    """Count dropped and retained rows per period, plus a grand total row with a null period.

    ``n_only_bairro`` counts rows dropped only for a missing neighbourhood, a column never loaded.
    """
    rows = normalise_snapshot_rows(raw)
    is_removed = is_incomplete(rows)
    has_other_missing = is_incomplete(
        rows, [name for name in REQUIRED_COLUMNS if name != "bairro"]
    )
    counts = {
        "n_rows": F.count("*"),
        "n_removed": count_if(is_removed),
        "n_kept": count_if(~is_removed),
        "n_only_bairro": count_if(is_removed & ~has_other_missing),
    }
    aggregated = rows.groupingSets([PERIOD_COLUMNS, ()], *PERIOD_COLUMNS).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    # Spark emits no grand total for empty input, so always union in a zero total.
    zero_total = raw.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("n_rows")
    )
    return (
        aggregated.unionByName(zero_total, allowMissingColumns=True)
        .groupBy(*PERIOD_COLUMNS)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts))
    )


def category_violations(
    raw: DataFrame, states: DataFrame, products: DataFrame
) -> DataFrame:
    """Count clean rows per unknown state, region or product, and per mismatched region or unit."""
    regions = states.select("regiao", lit(True).alias("region_known")).distinct()
    joined = (
        clean_snapshot_rows(raw)
        .groupBy("uf", "regiao", "produto", "unidade_medida")
        .count()
        .join(states.select("uf", col("regiao").alias("listed_region")), "uf", "left")
        .join(regions, "regiao", "left")
        .join(
            products.withColumnRenamed("unidade_medida", "listed_unit"),
            "produto",
            "left",
        )
    )
    region = col("regiao")
    expected_region = col("listed_region")
    unit = col("unidade_medida")
    expected_unit = col("listed_unit")
    is_known_region = col("region_known").isNotNull()
    is_region_mismatch = is_known_region & (region != expected_region)

    def build_violation(
        name: str, condition: Column, column: str, expected: Column | None = None
    ) -> Column:
        violation = struct(
            lit(name).alias("violation"),
            col(column).alias("found_value"),
            lit(expected).cast("string").alias("expected_value"),
        )
        return when(condition, violation)

    violations = array(
        build_violation("unknown_state", expected_region.isNull(), "uf"),
        build_violation(
            "unknown_region", region.isNotNull() & ~is_known_region, "regiao"
        ),
        build_violation("wrong_region", is_region_mismatch, "regiao", expected_region),
        build_violation("unknown_product", expected_unit.isNull(), "produto"),
        build_violation(
            "wrong_unit", unit != expected_unit, "unidade_medida", expected_unit
        ),
    )
    return (
        joined.select(inline(array_compact(violations)), "count")
        .groupBy("violation", "found_value", "expected_value")
        .agg(F.sum("count").alias("n_rows"))
    )


def period_mismatch(raw: DataFrame) -> DataFrame:
    """Count rows by period and by the lag, in half-years, between collection and publication."""
    published_period = period_number(col("ano_ref"), col("semestre_ref"))
    period_total = F.sum("n_rows").over(Window.partitionBy(*PERIOD_COLUMNS))
    return (
        normalise_snapshot_rows(raw)
        .filter(col("data_coleta").isNotNull())
        .groupBy(
            *PERIOD_COLUMNS,
            (published_period - period_number_of_day("data_coleta")).alias(
                "halves_late"
            )
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min("data_coleta").alias("first_date"),
            F.max("data_coleta").alias("last_date"),
        )
        .withColumn("row_share", col("n_rows") / period_total)
    )


def repeated_observations(raw: DataFrame) -> DataFrame:
    """Find duplicates by station, product and day; multiple distinct prices indicate a conflict."""
    rows = with_station(clean_snapshot_rows(raw))
    # Two distinct counts triple the shuffled rows, so compute them only for the few duplicate keys.
    duplicate_keys = rows.groupBy(*OBSERVATION_KEY).count().filter(col("count") > 1)
    return (
        adaptive_join(rows, duplicate_keys, OBSERVATION_KEY, "left_semi")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("valor_venda").alias("n_prices"),
            F.min("valor_venda").alias("min_price"),
            F.max("valor_venda").alias("max_price"),
            count_distinct(*PERIOD_COLUMNS).alias("n_periods"),
        )
    )


def reconcile(raw: DataFrame, served: DataFrame) -> DataFrame:
    """Count matched and unmatched rows between snapshot and serving table, per state and month."""
    n_matched = F.sum(least("n_snapshot", "n_served"))
    report = (
        compare_row_counts(raw, served)
        .groupBy("uf", month_start("data_coleta").alias("month_start"))
        .agg(
            F.sum("n_snapshot").alias("n_snapshot"),
            F.sum("n_served").alias("n_served"),
            n_matched.alias("n_matched"),
            (F.sum("n_snapshot") - n_matched).alias("n_only_snapshot"),
            (F.sum("n_served") - n_matched).alias("n_only_served"),
        )
    )
    with sorting_tasks(raw.sparkSession, raw, served):
        return materialize(report, "reconciled").frame
