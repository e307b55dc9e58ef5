import math
import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.context_mixing import (
    ContextModel,
    Mixer,
    fit_context_model,
    score_texts,
)
from forecourt.llm.unigram import fit_unigram_model, score_unigrams
from forecourt.session import BROADCAST_BYTES_CONF, overriding
from tests.helpers import assert_same_rows, column, collect_sorted_rows
from tests.llm.brute_force import unigram_scores, words
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)


def sentences(seed: int) -> str:
    return " ".join(
        generate_text(n, 6) for n in random.Random(seed).choices(range(50), k=10)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*enumerate(map(sentences, range(80))), *make_edge_case_rows(500)]
    return fit_context_model(documents(spark, rows))


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1 << 25])
def test_unigram_scores_match_brute_force(spark, broadcast_bytes):
    rows = [
        *((n, generate_text(n, 60, "aAbé")) for n in range(60)),
        *make_edge_case_rows(),
    ]
    train_rows = rows[30:-4]
    with overriding(spark, {BROADCAST_BYTES_CONF: str(broadcast_bytes)}):
        unigram_model = fit_unigram_model(documents(spark, train_rows))
        actual = score_unigrams(documents(spark, rows), unigram_model).collect()
    expected = unigram_scores(
        [text for _, text in train_rows], [text for _, text in rows]
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual],
        [(doc_id, *scores) for (doc_id, _), scores in zip(rows, expected)],
    )
    assert_preserves_input_columns(actual)


@pytest.mark.parametrize(
    "context", [b"\n\n\n\n\n", sentences(0)[:5].encode(), b"\xff\0new"]
)
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp(-model.nats(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_score_is_sum_of_byte_log_probabilities(spark, model):
    actual = score_texts(documents(spark, make_edge_case_rows()), model).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        stream = b"\n" * 5 + " ".join(words(row.text)).encode().lower() + b"\n"
        ngrams = np.array(
            [
                int.from_bytes(stream[offset : offset + 6])
                for offset in range(len(stream) - 5)
            ]
        )
        nats = model.nats(ngrams)
        assert row.score == pytest.approx(-nats.sum() / math.log(10))
        assert row.bits_per_byte == pytest.approx(nats.mean() / math.log(2))
    assert_preserves_input_columns(actual, "score")


def test_fluent_text_has_lowest_bits_per_byte_and_learned_mixing_beats_averaging(
    spark, model
):
    fluent_text = sentences(1000)
    docs_df = documents(
        spark,
        enumerate(
            [fluent_text, " ".join(fluent_text.split()[::-1]), generate_text(1000, 60)]
        ),
    )
    fluent_bpb, reversed_bpb, noise_bpb = column(
        score_texts(docs_df, model), "bits_per_byte"
    )
    assert 2 * fluent_bpb < reversed_bpb < noise_bpb

    weights = model.mixer.weights
    refinements = model.mixer.refinements
    uniform_model = ContextModel(
        model.log_odds, Mixer(0 * weights + 1 / len(weights), 0 * refinements)
    )
    assert (
        fluent_bpb
        < 0.7 * column(score_texts(docs_df, uniform_model), "bits_per_byte")[0]
    )


@pytest.mark.parametrize("broadcast_bytes", [3_000, 1 << 25])
def test_context_counts_have_no_key_collisions(
    spark, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "forecourt.llm.context_mixing._GRAMS_PER_PAGE", 1_000, raising=False
    )

    def iter_bits_with_contexts(text: str | None):
        stream = b"\n" * 5 + " ".join(words(text)).encode().lower() + b"\n"
        for offset in range(5, len(stream)):
            bits = f"{stream[offset]:08b}"
            for bit_index, bit in enumerate(bits):
                yield [
                    (stream[offset - order : offset], bits[:bit_index])
                    for order in range(6)
                ], bit

    train_texts = [
        *map(sentences, range(80)),
        *(text for _, text in make_edge_case_rows(500)),
    ]
    events = (event for text in train_texts for event in iter_bits_with_contexts(text))
    counts = Counter((context, bit) for contexts, bit in events for context in contexts)

    def compute_log_probability(contexts: list, bit: str) -> float:
        odds_against = [
            (counts[c, str(1 - int(bit))] + 0.4) / (counts[c, bit] + 0.4)
            for c in contexts
        ]
        return -math.log10(1 + math.prod(odds_against) ** (1 / 6))

    texts = [sentences(1000), sentences(1000), generate_text(1000, 200), None]
    expected = [
        sum(compute_log_probability(*event) for event in iter_bits_with_contexts(text))
        for text in texts
    ]
    uniform_mixer = Mixer(0 * model.mixer.weights + 1 / 6, 0 * model.mixer.refinements)
    with overriding(spark, {BROADCAST_BYTES_CONF: str(broadcast_bytes)}):
        docs_df = documents(spark, enumerate(texts))
        actual = score_texts(
            docs_df, ContextModel(model.log_odds, uniform_mixer)
        ).collect()
    assert {r.doc_id: r.score for r in actual} == pytest.approx(
        dict(enumerate(expected)), rel=1e-5
    )
    assert_preserves_input_columns(actual, "score")


def test_models_handle_empty_input(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "ab")])
    unigram_model = fit_unigram_model(empty_df)
    context_model = fit_context_model(empty_df)
    scored_df = score_unigrams(score_texts(single_doc_df, context_model), unigram_model)
    assert collect_sorted_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "bits_per_byte")
    ) == [(2, 0, 0, pytest.approx(8))]
    assert (
        score_unigrams(score_texts(empty_df, context_model), unigram_model).collect()
        == []
    )
