import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from forecourt.llm import jaccard_candidates
from forecourt.llm.embedding_dedup import link_embeddings, required_passes
from forecourt.llm.jaccard_join import drop_near_duplicates, jaccard_join
from forecourt.llm.shingles import SimilarityConfig, minhash_signatures
from forecourt.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF, overriding
from tests.helpers import frame, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_jaccard_links_and_clusters_match_brute_force(spark):
    base_text = generate_text(1, 200)
    chain_words = generate_text(2, 300).split()
    short_text = generate_text(3, 9)
    texts = [
        *(apply_word_edits(base_text, seed % 5, seed) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(
            f"{generate_text(4, 60)} {generate_text(seed, 25)}"
            for seed in range(10, 40)
        ),
        # Sharing four of five shingles is exactly at the threshold; sharing three is below it.
        *(
            short_text,
            short_text.rsplit(" ", 1)[0],
            short_text.split(" ", 2)[2],
            short_text.upper(),
        ),
        *("two words", "two\n words ", "words two"),
    ]
    rows = [
        *enumerate(random.Random(0).sample(texts, len(texts))),
        *make_edge_case_rows(20_000),
    ]
    rows.append((3000, apply_word_edits(generate_text(900, 20_000), 100, 0)))
    shingle_sets = [brute_force.shingles(text) for _, text in rows]
    expected = brute_force.classes(
        [row[0] for row in rows],
        lambda i, j: brute_force.jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8,
    )
    # Use small block and task sizes to exercise the code paths for large groups.
    with (
        patch.multiple(jaccard_candidates, _BLOCK_BYTES=16 << 10, _CROWD=5),
        overriding(spark, {ROWS_PER_TASK_CONF: "200", BROADCAST_BYTES_CONF: "4000"}),
    ):
        actual = jaccard_join(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_links, r.class_id) for r in actual) == Counter(
        expected
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)
    assert_preserves_input_columns(actual, "kept")


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark):
    # Comparing all 450 million pairs in this cluster would take too long.
    text_col = concat_ws(" ", lit(generate_text(1, 60)), "id").alias("text")
    joined_df = jaccard_join(
        spark.range(30_000).select(col("id").alias("doc_id"), text_col)
    )
    assert collect_sorted_rows(joined_df.groupBy("class_id", "n_links").count()) == [
        (0, 29_999, 30_000)
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (1, text),
        (1, text),
        (1, apply_word_edits(text, 1, 0)),
        (1, other_text),
        (2, text),
        (None, other_text),
    ]
    rows += [(None, "no id"), (None, "no id"), (5, ""), (6, "")]
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == {
        1: 2,
        None: 1,
        5: 1,
        6: 1,
    }
    assert other_text in [row.text for row in deduplicated_rows]


def test_pruning_thresholds_match_posterior_probability():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches: int, n_hashes: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_hashes - n_matches)
        return density[grid >= config.threshold].sum() / density.sum()

    for n_hashes, min_matches in config.matches_needed.items():
        assert (
            compute_posterior(min_matches - 1, n_hashes)
            < config.tolerance
            <= compute_posterior(min_matches, n_hashes)
        )


def test_minhash_estimates_have_mean_and_std_of_independent_hashes():
    texts = [generate_text(seed, 104) for seed in range(500)]
    truncated_texts = [text.rsplit(" ", 20)[0] for text in texts]
    signatures, truncated_signatures = (
        np.frombuffer(
            b"".join(
                minhash_signatures(pa.array(batch), SimilarityConfig()).to_pylist()
            ),
            "u2",
        )
        for batch in (texts, truncated_texts)
    )
    estimates = (
        (signatures == truncated_signatures).reshape(len(texts), -1).mean(axis=1)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.15)


def embeddings(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_conflicting_columns(
        frame(spark, records, "vec_id bigint, embedding array<float>")
    )


def test_embedding_link_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr("forecourt.llm.embedding_dedup._SHUFFLE_BYTES", 16 << 20)
    sample_normal = np.random.default_rng(0).standard_normal
    centres = sample_normal((1_500, 32))
    # At this noise level, cosine similarities between centres and copies straddle the threshold.
    vectors = np.vstack(
        [centres, centres + 0.31 * sample_normal(centres.shape)]
    ).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    linked_df = link_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), window=16
    )
    vec_ids, n_links, component_ids = np.array(
        sorted(
            collect_sorted_rows(linked_df.select("vec_id", "n_links", "component_id"))
        )
    ).T
    assert 1_000 < expected.sum() < 2_800
    assert (n_links <= expected).all() and n_links.sum() >= 0.99 * expected.sum()
    assert (component_ids == np.where(n_links, vec_ids % 1_500, vec_ids)).all()


def test_handles_edge_case_vectors_and_cluster_larger_than_window(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [1.0, None, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        *[
            (7, [1.0, 0.0]),
            (7, [1.0, 0.0]),
            (None, [3e38, 0.0]),
            (5, [1.0, 0.3]),
            (3, [1.0, 0.65]),
        ],
        *[(1, [1.0, 0.0, 0.0]), (2, [-1.0, 0.0])],
        *((1000 + n, [1.0, 1.0, 1.0, 1 + n / 1e5]) for n in range(300)),
    ]
    actual = link_embeddings(embeddings(spark, rows), window=4).collect()
    edge_case_results = [
        (r.vec_id, r.n_links, r.component_id) for r in actual if (r.vec_id or 0) < 1000
    ]
    assert Counter(edge_case_results) == Counter(
        [(7, 3, 3), (7, 3, 3), (None, 3, 3), (5, 4, 3), (3, 1, 3)]
        + [(vec_id, 0, vec_id) for vec_id in (1, 2, *range(100, 112))]
    )
    assert sum(row.component_id == 1000 for row in actual) == 300
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    assert_preserves_input_columns(actual, "kept")


def test_counts_links_in_clusters_much_larger_than_window(spark):
    sample_normal = np.random.default_rng(1).standard_normal
    centre_a, centre_b, centre_c = sample_normal((3, 32))
    tight_clusters = np.vstack(
        [
            centre_a + 0.05 * sample_normal((900, 32)),
            7 * (centre_b + 0.05 * sample_normal((300, 32))),
        ]
    )
    # Many pairs in this cluster are below the threshold, so it must not be treated as a core.
    loose_cluster = centre_c + 0.2 * sample_normal((200, 32))
    vectors = np.vstack(
        [tight_clusters, tight_clusters[:50], sample_normal((500, 32)), loose_cluster]
    ).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    with overriding(spark, {ROWS_PER_TASK_CONF: "400", BROADCAST_BYTES_CONF: "4000"}):
        linked_df = link_embeddings(
            embeddings(spark, enumerate(vectors.tolist())), window=16
        )
        actual = sorted(
            collect_sorted_rows(linked_df.select("vec_id", "n_links", "component_id"))
        )
    _, n_links, component_ids = np.array(actual).T
    assert n_links[:-200].tolist() == expected[:-200].tolist()
    assert component_ids[:1_250].tolist() == [0] * 900 + [900] * 300 + [0] * 50
    assert expected[-200:].min() < 150 and (n_links[-200:] <= expected[-200:]).all()


def assert_embedding_links_equal_brute_force(
    spark, vectors: np.ndarray, **options
) -> None:
    vectors = vectors.astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    expected = brute_force.classes(
        list(range(len(vectors))), lambda i, j: adjacency[i][j]
    )
    linked_df = link_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), **options
    )
    assert sorted(
        collect_sorted_rows(linked_df.select("vec_id", "n_links", "component_id"))
    ) == sorted(expected)


def test_finds_all_links_in_loose_clusters(spark):
    sample_normal = np.random.default_rng(2).standard_normal
    centre_a, centre_b = np.sign(sample_normal((2, 64)))
    # Most pairs in the first cluster are linked. Most vectors in the second have at most one link.
    vectors = np.vstack(
        [
            centre_a + 0.2 * sample_normal((600, 64)),
            centre_b + 0.33 * sample_normal((900, 64)),
        ]
    )
    assert_embedding_links_equal_brute_force(spark, vectors, window=8)


def test_finds_all_links_in_multi_block_groups(spark, monkeypatch):
    monkeypatch.setattr("forecourt.llm.embedding_cores._BLOCK_ROWS", 50)
    monkeypatch.setattr("forecourt.llm.embedding_dedup._SHUFFLE_BYTES", 2 << 20)
    rng = np.random.default_rng(3)
    # Tiles near the cluster's centre are provably fully linked, while tiles between the arc's
    # middle and ends are pruned.
    cluster = 1 + rng.uniform(0.02, 0.4, (500, 1)) * rng.standard_normal((500, 16))
    angles = np.linspace(0, 2.5, 400)
    arc = np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)])
    vectors = np.vstack([cluster, cluster[:60], arc, rng.standard_normal((50, 16))])
    with overriding(spark, {ROWS_PER_TASK_CONF: "400", BROADCAST_BYTES_CONF: "4000"}):
        assert_embedding_links_equal_brute_force(spark, vectors, window=8)


def test_required_passes_increase_with_vector_count():
    assert (
        required_passes(0, 0.95, 128)
        < required_passes(10**6, 0.95, 128)
        < required_passes(10**10, 0.95, 128)
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    assert link_embeddings(embeddings(spark, [])).isEmpty()
