"""Find all pairs of texts within a small edit distance, without a cross join.

Each text is assigned signatures such that any two similar texts are guaranteed to share one. Only
these candidate pairs are compared, always on their full text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_extract_all,
    row_number,
    sequence,
    xxhash64,
)

from forecourt.operators.joins import adaptive_join, skew_join, add_column_suffix
from forecourt.session import task_count
from forecourt.storage.scratch import MaterializedFrame, materialize

# The number of deletion variants is quadratic in text length, so longer texts use n-grams.
_MAX_SHORT_TEXT_LENGTH = 64
_NGRAM_SIZE = 8
_MAX_EDIT_DISTANCE = 2


def find_similar_pairs(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find pairs of distinct texts in the same group that are at most two code point edits apart.

    ``texts_df`` must have the ``keys``, a ``text`` unique within its group, and a unique ``text_id``.
    Returns one row per pair, with the ``keys``, ``text_a``, ``text_b`` and ``n_edits``.
    """
    materialized = materialize(texts_df, "texts", longest=F.max(length("text")))
    repartitioned_df = materialized.frame.repartition(
        task_count(texts_df.sparkSession), "text_id"
    )
    # The length ranges overlap so that similar texts share at least one signature method.
    short_texts_df = repartitioned_df.filter(
        length("text") <= _MAX_SHORT_TEXT_LENGTH + _MAX_EDIT_DISTANCE
    )
    signatures_df = _deletion_signatures(short_texts_df, keys)
    if (materialized.figures["longest"] or 0) > _MAX_SHORT_TEXT_LENGTH:
        long_texts_df = repartitioned_df.filter(length("text") > _MAX_SHORT_TEXT_LENGTH)
        signatures_df = signatures_df.unionByName(
            _rare_ngram_signatures(long_texts_df, keys)
        )

    # Nearly all signatures are unique to one text, so recomputing is cheaper than materializing all.
    join_keys = ["signature"]
    is_shared = (F.min("text_id") < F.max("text_id")).alias("is_shared")
    shared_df = signatures_df.groupBy(join_keys).agg(is_shared).filter("is_shared")
    signatures_df = materialize(
        adaptive_join(signatures_df, shared_df, join_keys, "left_semi").distinct(),
        "shared",
    ).frame
    pairs_df = (
        skew_join(
            add_column_suffix(signatures_df, "_a", join_keys),
            add_column_suffix(signatures_df, "_b", join_keys),
            join_keys,
        )
        .filter(col("text_id_a") < col("text_id_b"))
        .select("text_id_a", "text_id_b")
        .distinct()
    )

    def build_join_side(suffix: str) -> MaterializedFrame:
        return MaterializedFrame(
            add_column_suffix(materialized.frame, suffix, keys),
            materialized.n_rows,
            materialized.n_bytes,
        )

    pairs_df = adaptive_join(
        adaptive_join(pairs_df, build_join_side("_a"), ["text_id_a"]),
        build_join_side("_b"),
        ["text_id_b", *keys],
    )
    n_edits = levenshtein("text_a", "text_b", _MAX_EDIT_DISTANCE).alias("n_edits")
    return pairs_df.select(*keys, "text_a", "text_b", n_edits).filter(
        col("n_edits") >= 0
    )


def _deletion_signatures(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash every variant of a text with up to two deletions. Similar texts share such a variant."""
    variants_df = texts_df.withColumn("place", lit(1))
    for _ in range(_MAX_EDIT_DISTANCE):
        # Deletion positions are non-decreasing, and the position past the end is a no-op.
        positions = sequence("place", length("text") + 1)
        variants_df = variants_df.withColumn("place", explode(positions)).withColumn(
            "text", overlay("text", lit(""), "place", 1)
        )
    return variants_df.select("text_id", xxhash64(*keys, "text").alias("signature"))


def _rare_ngram_signatures(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each text's rarest n-grams, keeping one more than two edits can alter.

    This is prefix filtering: the rarest n-gram shared by two similar texts is a signature of both,
    while frequent n-grams are used only for texts without enough rarer ones.
    """
    all_ngrams = regexp_extract_all("text", lit(f"(?s)(?=(.{{{_NGRAM_SIZE}}}))."), 1)
    ngrams_df = texts_df.withColumn("gram", explode(array_distinct(all_ngrams))).select(
        "text_id", xxhash64(*keys, "gram").alias("signature")
    )
    frequency_window = Window.partitionBy("text_id").orderBy("count", "signature")
    return (
        adaptive_join(ngrams_df, ngrams_df.groupBy("signature").count(), ["signature"])
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= _MAX_EDIT_DISTANCE * _NGRAM_SIZE + 1)
        .select("text_id", "signature")
    )
