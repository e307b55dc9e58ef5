"""Mix sources to target weights with weighted fair queueing, using only native Spark operations.

Each source is a queue of shuffled documents, repeated once per allowed epoch. A document's virtual
finish time is the cumulative queue size, including that document, divided by the source's target.
All queues are range-sorted together by finish time and truncated at the budget. Any contiguous
range of the mix therefore matches the target proportions to within one document per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.llm.columns import pack_columns, unpack_columns
from forecourt.operators.joins import adaptive_join
from forecourt.operators.ordering import running_count
from forecourt.storage.scratch import MaterializedFrame, materialize


@dataclass(frozen=True)
class SourceMix:
    """The materialized input rows, per-source targets, and samples selected within the budget."""

    _rows: DataFrame
    _targets: MaterializedFrame
    _draws: DataFrame

    def documents(self) -> DataFrame:
        """Return one row per sampled occurrence, in mix order, with ``epoch`` and ``position``.

        ``position`` is the cumulative size of all preceding samples.
        """
        sampled_docs = adaptive_join(self._rows, self._draws, ["row_id"]).orderBy(
            "position"
        )
        return unpack_columns(
            sampled_docs, epoch=col("epoch"), position=col("position")
        )

    def tally(self) -> DataFrame:
        """Return each input row once, with ``size``, ``source_size``, ``target`` and ``taken``.

        ``taken`` is the row's size multiplied by the number of times it was sampled.
        """
        rows_with_counts = adaptive_join(
            self._rows, self._draws.groupBy("row_id").count(), ["row_id"], "left"
        )
        return unpack_columns(
            adaptive_join(rows_with_counts, self._targets, ["queue"]),
            size=col("size"),
            source_size=col("source_size"),
            target=col("target"),
            taken=col("size") * coalesce("count", lit(0)),
        )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> SourceMix:
    """Sample whole documents by source weight, up to ``budget_share`` times the total size.

    ``weights`` has the columns ``source`` and ``weight``. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed to the other sources by weight. Sources
    without a positive weight and documents with a null or zero size are never sampled.

    Null is treated as a separate source. Rows with null or duplicate ids, and duplicate rows, count
    as separate documents. Finish time ties are broken by source, so the mix is deterministic for a
    given input and seed. A document larger than its source's remaining target is still scheduled
    by its finish time. Empty input produces an empty mix.
    """
    packed = pack_columns(
        docs,
        queue=_source_sort_key(),
        size=greatest(size.cast("bigint"), lit(0)),
        shuffle=xxhash64(lit(seed), "doc_id"),
        row_id=monotonically_increasing_id(),
    )
    materialized = materialize(packed, "mix-rows", total=F.sum("size"))
    rows = materialized.frame
    budget = budget_share * (materialized.figures["total"] or 0)
    targets = _targets(rows, weights, budget, max_epochs)

    eligible = rows.drop("row").filter(col("size") > 0)
    queued = running_count(
        eligible, ["queue"], ["shuffle", "size", "row_id"], "size", sliced=True
    )
    cumulative_size = col("epoch") * col("source_size") + col("n_through")
    scheduled = (
        adaptive_join(queued, targets, ["queue"])
        .filter(col("target") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .select(
            "row_id",
            "queue",
            "epoch",
            "size",
            (cumulative_size / col("target")).alias("finish"),
        )
    )
    merged = running_count(
        scheduled, [], ["finish", "queue", "row_id"], "size", sliced=True
    )
    samples = merged.filter(col("n_through") <= budget).select(
        "row_id", "epoch", (col("n_through") - col("size")).alias("position")
    )
    return SourceMix(rows, targets, samples)


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, returning ``source`` and ``weight`` columns.

    Sources are ordered by code point, with nulls last.
    """
    ranked = running_count(
        docs.select(_source_sort_key().alias("queue")).distinct(), [], ["queue"]
    )
    weight_idx = ((col("n_through") - 1) % len(weights)).cast("int")
    return ranked.select(
        "queue.source", lit(list(map(float, weights)))[weight_idx].alias("weight")
    )


def _source_sort_key() -> Column:
    """Return a non-null key for ``source`` that sorts null sources last."""
    return struct(
        col("source").isNull().alias("is_null"), col("source").alias("source")
    )


def _targets(
    rows: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> MaterializedFrame:
    """Compute each source's size and its water-filling target, ``min(cap, weight * level)``.

    Sources saturate in order of ``cap / weight``. Capping any prefix of that order and distributing
    the remaining budget gives a lower bound on the shared level, and the highest bound is exact.
    """
    source_weights = weights.groupBy(_source_sort_key().alias("queue")).agg(
        F.max("weight").alias("weight")
    )
    weight, cap = col("weight"), col("cap")
    sources = (
        rows.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "queue", "left")
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "cap", when(weight > 0, col("source_size") * max_epochs).otherwise(0)
        )
        .withColumn("full_at", try_divide(cap, weight))
    )
    sort_keys = ["full_at", "queue"]
    running_total = col("n_through")
    sources = running_count(sources, [], sort_keys, "cap").select(
        *sources.columns, (budget - running_total + cap).alias("left_to_share")
    )
    level = try_divide("left_to_share", col("n_total") - running_total + weight)
    source_levels = materialize(
        running_count(sources, [], sort_keys, "weight"), "levels", level=F.max(level)
    )
    target = least(cap.cast("double"), weight * (source_levels.figures["level"] or 0.0))
    targets = source_levels.frame.select("queue", "source_size", target.alias("target"))
    return materialize(targets, "targets")
