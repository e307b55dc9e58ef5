"""Screen for coordinated pricing: neighbouring stations whose prices are nearly always identical.

Comparing all station pairs on every day would be quadratic in neighbourhood size. Instead, stations
are joined only on equal prices, which excludes most pairs, and shared days are counted afterwards
for the few candidates with enough matches. This pruning produces no false negatives.

A quote shared by many stations is a *hot* join key. Stations with the same observations and hot
quotes form an equivalence class, and hot quotes are compared once per pair of classes.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from forecourt.operators.cleaning import rename_columns
from forecourt.operators.joins import adaptive_join, skew_join, add_column_suffix
from forecourt.operators.observations import get_valid_price_rows, with_station
from forecourt.operators.totals import plan_block_shuffle
from forecourt.session import rows_per_task, sorting_tasks
from forecourt.storage.scratch import materialize

_MARKET_KEY = ("uf", "cidade", "bairro", "produto")
_QUOTE_KEY = (*_MARKET_KEY, "data_coleta", "valor_venda")
_PAIR_KEY = ("cnpj_a", "cnpj_b")

# Above this many stations per quote, avoiding the self-join is worth the extra passes.
_CROWD = 100


def matching_price_pairs(
    raw: DataFrame, min_shared: int = 20, min_equal_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find station pairs with enough shared observations and equal prices on most of them.

    An observation is keyed by neighbourhood, product and day, and uses the station's lowest price.
    """
    min_equal = math.ceil(min_shared * min_equal_share)
    prices = with_station(get_valid_price_rows(raw).filter(col("cidade").isNotNull()))
    counted_quotes = _quotes_with_station_counts(prices, census=rename_columns(raw))
    with sorting_tasks(raw.sparkSession, raw):
        counted_quotes = materialize(counted_quotes, "quotes").frame
    quotes = counted_quotes.drop("n_stations")
    candidate_quotes = _filter_candidate_quotes(counted_quotes, by_more_than=1)
    hot_threshold = min(_CROWD, math.isqrt(rows_per_task(raw.sparkSession)))
    key_counts = (
        _filter_candidate_quotes(counted_quotes, by_more_than=hot_threshold)
        .groupBy(*_QUOTE_KEY)
        .count()
    )
    hot_keys = materialize(key_counts.filter(col("count") > hot_threshold), "crowded")
    n_shared = col("n_shared")
    n_equal = col("n_equal")
    meets_thresholds = (n_shared >= min_shared) & (
        n_equal * min_equal_share.denominator >= n_shared * min_equal_share.numerator
    )

    def filter_qualifying_pairs(pairs: DataFrame) -> DataFrame:
        return _with_shared_observation_counts(
            pairs.filter(n_equal >= min_equal), quotes
        ).filter(meets_thresholds)

    def verify_candidates(
        candidate_pairs: DataFrame, station_quotes: DataFrame
    ) -> DataFrame:
        """Replace the ``n_equal`` upper bound with exact match counts and keep qualifying pairs."""
        matches = _join_pair_rows(
            filter_qualifying_pairs(candidate_pairs).drop("n_equal"),
            station_quotes,
            _QUOTE_KEY,
        )
        return (
            matches.groupBy(*_PAIR_KEY, n_shared)
            .agg(*_match_aggregates())
            .filter(meets_thresholds)
        )

    if not hot_keys.n_rows:
        pairs = filter_qualifying_pairs(
            _matching_quote_pairs(candidate_quotes)
            .groupBy(*_PAIR_KEY)
            .agg(*_match_aggregates())
        )
        return pairs.select(*_PAIR_KEY, n_shared, n_equal, "first_equal", "last_equal")

    # A qualifying pair either qualifies on hot quotes alone, as does every pair from the same two
    # classes, or matches on at least one non-hot quote.
    flagged_quotes = adaptive_join(counted_quotes, hot_keys, _QUOTE_KEY, "left")
    stations = materialize(
        _assign_station_classes(flagged_quotes, min_shared), "stations"
    )
    flagged_quotes = materialize(
        adaptive_join(flagged_quotes, stations, ["cnpj"]), "marked"
    ).frame
    hot_quotes = flagged_quotes.filter(
        col("count").isNotNull() & col("speaks_for_class")
    )
    hot_quotes = hot_quotes.select(*_QUOTE_KEY, "cnpj", "count")
    representative_pairs = verify_candidates(
        _skew_aware_candidate_pairs(hot_quotes, min_equal), hot_quotes
    )
    non_hot_pairs = (
        _matching_quote_pairs(
            _filter_candidate_quotes(flagged_quotes, by_more_than=1).filter(
                col("count").isNull()
            )
        )
        .groupBy(*_PAIR_KEY)
        .agg((count("*") + F.max(least("n_crowded_a", "n_crowded_b"))).alias("n_equal"))
    )
    candidates = _expand_class_pairs(representative_pairs, stations.frame).unionByName(
        non_hot_pairs
    )
    return verify_candidates(
        candidates.groupBy(*_PAIR_KEY).agg(F.max(n_equal).alias("n_equal")),
        candidate_quotes,
    )


def _quotes_with_station_counts(prices: DataFrame, census: DataFrame) -> DataFrame:
    """Return each station's lowest price per observation, with the ``n_stations`` quoting it.

    Both are computed in one shuffle by market. A market too large for one task is partitioned by
    station and day instead, and its ``n_stations`` is null.
    """
    is_large_market, n_partitions = plan_block_shuffle(census, _MARKET_KEY)
    # Put the most selective columns first so that most sort comparisons short-circuit.
    dedup_keys = ("cnpj", "data_coleta", *_MARKET_KEY)
    quote_window = Window.partitionBy("valor_venda", "data_coleta", *_MARKET_KEY)
    small_market_quotes = (
        prices.filter(~is_large_market)
        .select(*_QUOTE_KEY, "cnpj")
        # Sorting by station greatly improves shuffle compression.
        .sortWithinPartitions("cnpj")
        .repartition(n_partitions, *_MARKET_KEY)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*dedup_keys).orderBy("valor_venda")),
        )
        .filter(col("place") == 1)
        .select(*_QUOTE_KEY, "cnpj", count("*").over(quote_window).alias("n_stations"))
    )
    large_market_quotes = (
        prices.filter(is_large_market)
        .groupBy(*dedup_keys)
        .agg(F.min("valor_venda").alias("valor_venda"))
    )
    return small_market_quotes.unionByName(
        large_market_quotes, allowMissingColumns=True
    )


def _filter_candidate_quotes(counted_quotes: DataFrame, by_more_than: int) -> DataFrame:
    """Keep quotes whose station count exceeds ``by_more_than`` or was not computed."""
    n_stations = col("n_stations")
    return counted_quotes.filter(
        n_stations.isNull() | (n_stations > by_more_than)
    ).drop("n_stations")


def _matching_quote_pairs(quotes: DataFrame) -> DataFrame:
    """Self-join to pair stations with the same quote. The input should exclude hot quotes."""
    pairs = add_column_suffix(quotes, "_a", _QUOTE_KEY).join(
        add_column_suffix(quotes, "_b", _QUOTE_KEY), list(_QUOTE_KEY)
    )
    return pairs.filter(col("cnpj_a") < col("cnpj_b"))


def _assign_station_classes(flagged_quotes: DataFrame, min_shared: int) -> DataFrame:
    """Return the ``class`` and hot quote count of each station with enough observations.

    Each class has up to two representatives, so that their pair covers all within-class pairs.
    """
    hot_price = when(col("count").isNotNull(), col("valor_venda"))
    hashes = (
        xxhash64(lit(seed), *_MARKET_KEY, "data_coleta", hot_price) for seed in (1, 2)
    )
    stations = materialize(
        flagged_quotes.groupBy("cnpj")
        .agg(
            array(*map(bit_xor, hashes)).alias("class"),
            count("count").alias("n_crowded"),
            count("*").alias("n_occasions"),
        )
        .filter(col("n_occasions") >= min_shared),
        "profiles",
    ).frame
    representatives = stations.groupBy("class").agg(
        array(F.min("cnpj"), F.max("cnpj")).alias("ends")
    )
    is_representative = array_contains("ends", col("cnpj")).alias("speaks_for_class")
    return adaptive_join(stations, representatives, ["class"]).select(
        "cnpj", "class", "n_crowded", is_representative
    )


def _expand_class_pairs(
    representative_pairs: DataFrame, stations: DataFrame
) -> DataFrame:
    """Expand representative pairs to all station pairs of the same classes, keeping ``n_equal``."""
    a, b = (
        add_column_suffix(stations.select("cnpj", "class"), suffix, ())
        for suffix in ("_a", "_b")
    )
    class_pairs = (
        representative_pairs.join(a, "cnpj_a")
        .join(b, "cnpj_b")
        .select(
            least("class_a", "class_b").alias("class_a"),
            greatest("class_a", "class_b").alias("class_b"),
            "n_equal",
        )
    )
    class_pairs = materialize(class_pairs.distinct(), "class-pairs").frame
    return (
        skew_join(skew_join(class_pairs, a, ["class_a"]), b, ["class_b"])
        .filter(col("cnpj_a") != col("cnpj_b"))
        .select(
            least(*_PAIR_KEY).alias("cnpj_a"),
            greatest(*_PAIR_KEY).alias("cnpj_b"),
            "n_equal",
        )
    )


def _match_aggregates() -> list[Column]:
    return [
        count("*").alias("n_equal"),
        F.min("data_coleta").alias("first_equal"),
        F.max("data_coleta").alias("last_equal"),
    ]


def _skew_aware_candidate_pairs(quotes: DataFrame, min_equal: int) -> DataFrame:
    """Generate candidate pairs from hot quotes, with an upper bound on ``n_equal``.

    Prefix filtering drops up to ``min_equal - 1`` of each station's most frequent quotes. A pair
    with ``min_equal`` matches still joins on a remaining quote: all stations rank quotes in the
    same order, so the pair loses no more matches than one of its stations has dropped.
    """
    frequency_window = Window.partitionBy("cnpj").orderBy(desc("count"), *_QUOTE_KEY)
    ranked = quotes.withColumn("place", row_number().over(frequency_window))
    prefix_quotes = materialize(ranked.filter(col("place") >= min_equal), "kept").frame
    return (
        skew_join(
            add_column_suffix(prefix_quotes, "_a", _QUOTE_KEY),
            add_column_suffix(prefix_quotes, "_b", _QUOTE_KEY),
            _QUOTE_KEY,
        )
        .filter(col("cnpj_a") < col("cnpj_b"))
        .groupBy(*_PAIR_KEY)
        .agg((count("*") + (min_equal - 1)).alias("n_equal"))
    )


def _with_shared_observation_counts(pairs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``n_shared`` by intersecting the two stations' observation dates as 64-day bitmasks."""
    date_bucket = shiftright(unix_date("data_coleta"), 6).alias("span")
    day_bit = expr("shiftleft(1L, unix_date(data_coleta) & 63)")
    day_masks = quotes.groupBy("cnpj", *_MARKET_KEY, date_bucket).agg(
        bit_or(day_bit).alias("days")
    )
    n_shared = F.sum(bit_count(col("days_a").bitwiseAND(col("days_b"))))
    paired_masks = _join_pair_rows(pairs, day_masks, (*_MARKET_KEY, "span"))
    return paired_masks.groupBy(pairs.columns).agg(n_shared.alias("n_shared"))


def _join_pair_rows(
    pairs: DataFrame, station_rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each pair to the rows of its two stations that match on ``join_keys``."""
    pairs = materialize(pairs, "pairs").frame
    pairs_with_a = skew_join(
        pairs, add_column_suffix(station_rows, "_a", join_keys), ["cnpj_a"]
    )
    return pairs_with_a.join(
        add_column_suffix(station_rows, "_b", join_keys), ["cnpj_b", *join_keys]
    )
