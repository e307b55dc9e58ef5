"""Test the operators that split hot keys against plain Spark or Python on skewed data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id, when

from forecourt.operators.components import connected_components
from forecourt.operators.joins import adaptive_join, skew_join, repeat_rows
from forecourt.operators.ordering import running_count, with_lag_columns
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.similarity import find_similar_pairs
from forecourt.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF, overriding
from tests.helpers import assert_same_rows, column, frame


def make_skewed_df(spark, n_rows: int, value_col: str):
    """Build a DataFrame where half of the rows have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id") % 23)
    return spark.range(n_rows).select(key.alias("key"), col("id").alias(value_col))


def max_partition_fraction(df) -> float:
    sizes = Counter(column(df.select(spark_partition_id().alias("task")), "task"))
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_adaptive_join_matches_plain_join(spark, at_any_scale, how):
    left = make_skewed_df(spark, 200, "a")
    right = make_skewed_df(spark, 20, "b").withColumn("key", col("key").cast("int"))
    assert_same_rows(
        adaptive_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_adaptive_join_keeps_hot_key_duplicates_distributed(spark, how):
    df = make_skewed_df(spark, 400, "a").repartition(8, "a").drop("a")
    lookup_df = spark.range(1, 1000).select(
        col("id").alias("key"), (col("id") * 2).alias("b")
    )
    partial_broadcast_conf = {ROWS_PER_TASK_CONF: "7", BROADCAST_BYTES_CONF: "2000"}
    with overriding(
        spark, partial_broadcast_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = adaptive_join(df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert (
            how == "inner" or max_partition_fraction(joined_df.filter("key = 0")) < 0.3
        )


def test_skew_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    joined_df = skew_join(
        make_skewed_df(spark, 200, "a"), make_skewed_df(spark, 100, "b"), ["key"]
    )
    assert max_partition_fraction(joined_df) < 0.2


def test_repeat_rows_spreads_output_across_partitions(spark, as_if_huge):
    counts = [("hot", 1000), (None, 9), ("none", 0), ("owed", -2)]
    repeated_df = repeat_rows(spark.createDataFrame(counts, ["x", "n"]), "n")
    assert Counter(column(repeated_df, "x")) == {"hot": 1000, None: 9}
    assert max_partition_fraction(repeated_df) < 0.3


def test_running_count_and_lag_match_window_functions(spark, at_any_scale):
    df = make_skewed_df(spark, 300, "n").withColumn("at", F.hash("n"))
    window = Window.partitionBy("key")
    ordered_window = window.orderBy("at")
    counts_df = running_count(df, ["key"], ["at"], weight="n")
    assert_same_rows(
        counts_df,
        df.select("*", F.sum("n").over(ordered_window), F.sum("n").over(window)),
    )
    lagged_df = with_lag_columns(df, ["key"], ["at"], {"n": "previous_n"})
    assert_same_rows(lagged_df, df.select("*", lag("n").over(ordered_window)))


def test_quantiles_match_numpy(spark, at_any_scale):
    rng = random.Random(2)
    groups = {
        "distinct": [rng.gauss(0, 1) for _ in range(200)],
        "tied": [float(rng.randrange(4)) for _ in range(31)],
        "pair": [1.0, 2.0],
        None: [7.0],
    }
    rows = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "greatest": 1.0}
    result_df = exact_quantiles(
        frame(spark, rows, "key string, x double"), ["key"], "x", quantiles
    )
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 164), 64)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 50))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7), (8, None)]
    expected = [(node, 100) for node in range(101, 164)] + [
        (node, 10) for node in range(11, 51)
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(result_df, expected + [(2, 1), (3, 1)])


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_find_similar_pairs_matches_brute_force(spark):
    rng, alphabet = random.Random(4), "AB𝔸\n"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=n)) for n in (1, 6, 63, 65, 67, 120)
    ] + ["A" * 90]
    texts = sorted(
        {apply_random_edits(base_text) for base_text in base_texts for _ in range(14)}
    )
    rows = [{"city": 1, "text": text, "text_id": n} for n, text in enumerate(texts)]
    rows.append({"city": 2, "text": texts[1], "text_id": -1})
    candidates = [
        (a, b) for a, b in combinations(texts, 2) if abs(len(a) - len(b)) <= 2
    ]
    expected = [(1, a, b, n) for a, b in candidates if (n := edit_distance(a, b)) <= 2]
    assert len(expected) > 100
    result_df = find_similar_pairs(
        frame(spark, rows, "city int, text string, text_id int"), ["city"]
    )
    assert_same_rows(result_df, expected)
