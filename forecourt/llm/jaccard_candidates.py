"""Generate similarity join candidates and partition them into tiles of bounded size.

Texts that share a signature band (an LSH bucket) are candidates. Each text has one primary bucket
(``home``), initially its largest, so near-duplicates span few primary buckets however many bands
they share. Primary buckets are split into blocks, and a *tile* is a pair of blocks. Every candidate
pair belongs to exactly one tile.

A large cluster of near-duplicates would still produce a quadratic number of tiles, so its texts are
compared with a central text, the *pivot*. Those very close to the pivot form the *core*. They are
guaranteed to be linked to each other, so their links are counted without pairwise comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from forecourt.llm.batches import batch_udf
from forecourt.llm.shingles import SimilarityConfig, shingle_sets
from forecourt.operators.joins import adaptive_join
from forecourt.session import empty_frame
from forecourt.storage.scratch import materialize

# A block holds about 1 MiB of text. A minimum size per text also bounds its number of pairs.
_BLOCK_BYTES = 1 << 20
_MIN_TEXT_BYTES = 2 << 10

# Searching for a core only pays off in buckets with more texts than this.
_CROWD = 100


def candidate_tiles(
    items: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate tiles, and the links within cores in ``resolve_classes`` input format.

    Tiles have columns ``low_block``, ``high_block``, ``item`` and ``side`` (0 if the item is from
    the low block, otherwise 1).
    """
    candidates = _assign_primary_buckets(items, config)
    pivots = _assign_pivots(candidates, items, texts, config)
    pivot_bucket = when(col("pivot").isNotNull(), xxhash64("pivot", "in_core"))
    reassigned = candidates.join(pivots, "item", "left").withColumn(
        "home", coalesce(pivot_bucket, "home")
    )

    cores = pivots.filter("in_core")
    with_sizes = adaptive_join(
        cores, cores.groupBy("pivot").agg(F.sum("copies").alias("n_rows")), ["pivot"]
    )
    return _assign_tiles(reassigned), with_sizes.selectExpr(
        "item", "n_rows - copies AS n_linked", "pivot AS peer"
    )


def with_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` column to materialized ``rows`` by joining on ``key``."""
    keys = rows.select("key").distinct()
    matched_texts = adaptive_join(
        texts.select("key", "text"), keys, ["key"], "left_semi"
    )
    return rows.join(matched_texts.dropDuplicates(["key"]), "key")


def _assign_primary_buckets(items: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each candidate's shared ``buckets``, with the largest as its primary bucket (``home``).

    ``home_size`` is the size of that bucket, and ``centrality`` is the total size of ``buckets``.
    """
    band_bytes = 2 * config.band_width
    bands = [
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(config.n_hashes // config.band_width)
    ]
    weight = greatest("n_bytes", lit(_MIN_TEXT_BYTES)).alias("weight")
    banded = items.select("item", weight, explode(array(*bands)).alias("bucket"))
    shared_buckets = banded.groupBy("bucket").count().filter(col("count") > 1)
    candidates = (
        adaptive_join(banded, shared_buckets, ["bucket"])
        .groupBy("item", "weight")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.max(struct("count", "bucket"))["bucket"].alias("home"),
            F.max("count").alias("home_size"),
            F.sum("count").alias("centrality"),
        )
    )
    return materialize(candidates, "homes").frame


def _assign_pivots(
    candidates: DataFrame, items: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each hot-bucket text a ``pivot`` (its buckets' most central text) and ``in_core`` flag."""
    hot_candidates = candidates.filter(col("home_size") > _CROWD)
    if hot_candidates.isEmpty():
        schema = "item bigint, copies bigint, pivot bigint, in_core boolean"
        return empty_frame(candidates.sparkSession, schema)
    members = hot_candidates.select(
        "item", "centrality", explode("buckets").alias("bucket")
    )
    bucket_pivots = members.groupBy("bucket").agg(
        F.max(struct("centrality", "item")).alias("central")
    )
    pivots = (
        adaptive_join(members, bucket_pivots, ["bucket"])
        .groupBy("item")
        .agg(F.max("central")["item"].alias("pivot"))
        .join(items.select("item", "key", "copies"), "item")
    )
    hot_texts = materialize(
        with_text(materialize(pivots, "pivots").frame, texts), "crowd"
    ).frame
    pivot_texts = hot_texts.selectExpr("item AS pivot", "text AS pivot_text").join(
        hot_texts.select("pivot").distinct(), "pivot"
    )
    in_core_udf = batch_udf(
        lambda text, pivot: _is_in_core(text, pivot, config), "boolean"
    )
    flagged = adaptive_join(hot_texts, pivot_texts, ["pivot"]).select(
        "item", "copies", "pivot", in_core_udf("text", "pivot_text").alias("in_core")
    )
    return materialize(flagged, "cores").frame


def _is_in_core(
    texts: pa.Array, pivots: pa.Array, config: SimilarityConfig
) -> pa.Array:
    """Check whether each text differs from its pivot by less than half of what threshold t allows.

    If two texts are missing m and m' of the pivot's n shingles and have e and e' extra ones, their
    intersection is at least n - m - m' and their union at most n + e + e'. They are therefore
    guaranteed to be linked when (m + t e) + (m' + t e') < (1 - t) n.
    """
    t = config.threshold
    encoded_pivots = pivots.dictionary_encode()
    pivot_shingles = shingle_sets(encoded_pivots.dictionary, config)
    in_core = []
    for shingles, index in zip(
        shingle_sets(texts, config), encoded_pivots.indices.to_pylist()
    ):
        n = len(pivot_shingles[index])
        n_common = len(np.intersect1d(shingles, pivot_shingles[index], True))
        in_core.append(
            2 * (n - n_common + t * (len(shingles) - n_common)) < (1 - t) * n
        )
    return pa.array(in_core)


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate once per block of every primary bucket it shares an LSH bucket with."""
    block_counts = candidates.groupBy("home").agg(
        ceil(F.sum("weight") / _BLOCK_BYTES).alias("n_blocks")
    )
    primary = struct("home", "n_blocks").alias("own")
    bucket = explode("buckets").alias("bucket")
    members = adaptive_join(candidates, block_counts, ["home"]).select(
        "item", "in_core", primary, bucket
    )
    primaries_by_bucket = members.groupBy("bucket").agg(
        sort_array(collect_set("own")).alias("others")
    )
    block = xxhash64("own.home", pmod(xxhash64("item"), "own.n_blocks"))
    other_block = xxhash64("other.home", "part")
    return (
        adaptive_join(members, primaries_by_bucket, ["bucket"])
        .groupBy("item", "in_core", "own")
        .agg(array_distinct(flatten(collect_set("others"))).alias("others"))
        .withColumn("other", explode("others"))
        .filter("in_core IS NOT TRUE OR other.home != own.home")
        .withColumn("part", explode(sequence(lit(0), col("other.n_blocks") - 1)))
        .select(
            least(block, other_block).alias("low_block"),
            greatest(block, other_block).alias("high_block"),
            (block > other_block).cast("tinyint").alias("side"),
            "item",
        )
    )
