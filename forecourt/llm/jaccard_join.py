"""Self-join texts on the Jaccard similarity of their word shingles, with Bayesian pruning.

1. Compute a MinHash signature per distinct text. Texts that share a band are candidates.
2. Partition the candidates into tiles of bounded size (see ``jaccard_candidates``). Pairs are never
   materialized as rows.
3. Within each tile, compare signatures a few values at a time and prune a pair as soon as its
   posterior probability of reaching the threshold falls below the tolerance (Satuluri and
   Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
4. Fetch text only for the remaining pairs and verify them on the full shingle sets. Each tile emits
   a link count and one representative peer per text.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from forecourt.llm.arrays import flat_bytes
from forecourt.llm.batches import batch_udf, map_batches, rebatch_by_group
from forecourt.llm.classes import (
    distinct_items,
    assign_classes,
    local_connected_components,
    deduplicate_by_class,
    resolve_classes,
)
from forecourt.llm.columns import WORD_PATTERN, fingerprint, text_or_empty
from forecourt.llm.jaccard_candidates import candidate_tiles, with_text
from forecourt.llm.shingles import (
    HASHES_PER_STEP,
    SimilarityConfig,
    overlap_matrix,
    shingle_sets,
    minhash_signatures,
)
from forecourt.session import task_count
from forecourt.storage.scratch import materialize_and_clean_up, materialize

_TILE_KEY = ["low_block", "high_block"]


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_links``, ``class_id`` and ``kept``.

    ``n_links`` counts the other rows with similarity at or above the threshold. ``class_id`` is the
    lowest ``doc_id`` in the connected component, and ``kept`` is true if the row has that id.

    Identical texts, including duplicate rows, are linked. A text shorter than the shingle size is
    treated as one shingle. A text that is null or has no words is never linked. Texts are never
    truncated. A class's id is null only if all its ids are null. Empty input gives an empty result.
    """
    classes = materialize_and_clean_up(
        docs.sparkSession, "classes", lambda: _cluster_documents(docs, config)
    )
    return assign_classes(
        docs, fingerprint(text_or_empty()), classes, "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per ``jaccard_join`` class, keeping one with the lowest id."""
    classes = materialize_and_clean_up(
        docs.sparkSession, "classes", lambda: _cluster_documents(docs, config)
    )
    return deduplicate_by_class(docs, fingerprint(text_or_empty()), classes, "doc_id")


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(col("doc_id").alias("id"), text_or_empty().alias("text"))
    texts = texts.withColumn("key", fingerprint(col("text")))
    minhash_udf = batch_udf(
        lambda batch: minhash_signatures(batch, config), "binary", 512 << 10
    )
    items = distinct_items(
        texts.filter(col("text").rlike(WORD_PATTERN)).select(
            "key",
            "id",
            octet_length("text").alias("n_bytes"),
            minhash_udf("text").alias("signature"),
        )
    ).frame

    tiles, core_links = candidate_tiles(items, texts, config)
    candidates = tiles.join(items.drop("id", "n_bytes"), "item")
    pruned = map_batches(
        _partition_by_tile(candidates),
        lambda batches: _prune_candidates(batches, config),
        candidates.schema.toDDL(),
    )
    remaining_candidates = materialize(pruned, "survivors").frame
    verified_links = map_batches(
        _partition_by_tile(with_text(remaining_candidates, texts)),
        lambda batches: _verify_candidates(batches, config),
        "item bigint, n_linked bigint, peer bigint",
    )
    return resolve_classes(items, verified_links.unionByName(core_links))


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(task_count(df.sparkSession), *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, config: SimilarityConfig
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice and tile-relative pair indices of each tile with unpruned pairs."""
    signatures = (
        flat_bytes(batch["signature"])[0].view(np.uint16).reshape(len(batch), -1)
    )
    low, high, side = (batch[name].to_numpy() for name in (*_TILE_KEY, "side"))
    for start, end in pairwise(bounds):
        tile = slice(start, end)
        order = np.arange(end - start) if low[start] == high[start] else side[tile]
        a, b = np.nonzero(order[:, None] < order)
        matches = np.zeros(len(a), np.int16)
        for n_compared, min_matches in config.matches_needed.items():
            hashes = signatures[
                tile, n_compared - HASHES_PER_STEP : n_compared
            ].T.copy()
            is_equal = hashes.take(a, axis=1) == hashes.take(b, axis=1)
            matches += is_equal.sum(axis=0, dtype=np.int16)
            keep_mask = matches >= min_matches
            a = a[keep_mask]
            b = b[keep_mask]
            matches = matches[keep_mask]
            if not len(a):
                break
        else:
            yield tile, a, b


def _prune_candidates(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[list]:
    for batch, bounds in rebatch_by_group(batches, _TILE_KEY):
        keep_mask = np.zeros(len(batch), bool)
        for tile, a, b in _iter_candidate_pairs(batch, bounds, config):
            keep_mask[tile][a] = keep_mask[tile][b] = True
        yield batch.filter(keep_mask).columns


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[tuple]:
    for batch, bounds in rebatch_by_group(batches, _TILE_KEY):
        shingles = shingle_sets(batch["text"], config)
        item = batch["item"].to_numpy()
        copies = batch["copies"].to_numpy()
        n_linked = np.zeros_like(copies)
        peer = item.copy()
        for tile, a, b in _iter_candidate_pairs(batch, bounds, config):
            overlaps = overlap_matrix(shingles[tile])
            n_common = overlaps[a, b]
            is_link = (
                n_common / (overlaps[a, a] + overlaps[b, b] - n_common)
                >= config.threshold
            )
            a, b = a[is_link], b[is_link]
            np.add.at(n_linked[tile], a, copies[tile][b])
            np.add.at(n_linked[tile], b, copies[tile][a])
            peer[tile] = item[tile][local_connected_components(len(overlaps), a, b)]
        has_links = n_linked > 0
        yield item[has_links], n_linked[has_links], peer[has_links]
