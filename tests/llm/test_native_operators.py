"""Tests for quality rules and source mixing, which run without Python UDFs."""

import random
from collections import Counter

import pytest

from forecourt.llm.columns import word_count
from forecourt.llm.mixing import cyclic_weights, mix_sources
from forecourt.llm.quality_rules import (
    MEASURES,
    RuleProfile,
    apply_rules,
    cascade_order,
    profile_rules,
)
from tests.helpers import column, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)


def compute_text_metrics(text: str | None) -> tuple:
    words = brute_force.words(text)
    lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_no_python_udfs(df, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "InArrow"))


def test_text_metrics_match_brute_force(spark, capsys):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "𝔸#\t", "\n", "\r\n"]
    rows = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(80)),
        *make_edge_case_rows(),
    ]
    rows.append((99, "la " * 20_000))
    result_df = apply_rules(documents(spark, rows), sample_rows=20)
    assert_no_python_udfs(result_df, capsys)
    actual = result_df.collect()
    metrics = [tuple(row[name] for name in MEASURES) for row in actual]
    assert metrics == [compute_text_metrics(text) for _, text in rows]
    assert not any(row.kept for row in actual if row.n_words < 10)
    assert_preserves_input_columns(actual, "kept")


@pytest.mark.parametrize("measures", [MEASURES, ("n_symbols",), ()])
def test_each_rule_rejects_matching_low_quality_text(spark, measures):
    clean_text = generate_text(1, 50)
    text_by_rule = {
        None: clean_text,
        "too_few_words": generate_text(1, 9),
        "repeated_phrases": f"{clean_text} {generate_text(1, 6)}",
        "odd_word_length": clean_text.replace(" ", "", 39),
        "many_symbols": clean_text.replace(" ", "# "),
        "repeated_lines": "\nMenu\n".join(generate_text(n, 10) for n in range(6)),
        "shouting": clean_text.upper(),
        "few_words_with_letters": " ".join(map(str, range(100, 150))),
    }
    result_df = apply_rules(
        documents(spark, enumerate(text_by_rule.values())), measures=measures
    )
    assert tuple(name for name in result_df.columns if name in MEASURES) == measures
    actual = [(row.rejected_by, row.kept) for row in result_df.collect()]
    assert actual == [(name, name is None) for name in text_by_rule]


def test_rules_are_ordered_by_rejection_rate_per_cost_and_short_circuit(
    spark, monkeypatch
):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d e")])
    (profile,) = profile_rules(docs_df, {"short": "n_words < 2"}, sample_rows=10)
    assert profile.rejected_share == 0.75 and profile.seconds > 0

    rule_stats = [("dear", 0.9, 10), ("idle", 0, 1), ("cheap", 0.2, 1)]
    profiles = [RuleProfile(*stats) for stats in rule_stats]
    assert cascade_order(profiles) == ["cheap", "dear", "idle"]
    monkeypatch.setattr(
        "forecourt.llm.quality_rules.profile_rules", lambda *_: profiles
    )
    rules = {
        "dear": "raise_error(text) IS NULL",
        "idle": "false",
        "cheap": "n_words > 0",
    }
    assert column(apply_rules(docs_df, rules), "rejected_by") == ["cheap"] * 4


def test_mix_follows_weighted_fair_queueing(spark, capsys):
    doc_counts = {"B": 2, "a": 300, "b": 40, "￮": 20, "𝔸": 60, None: 30}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    rows = [
        (n, generate_text(n, 5 + n % 20), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [(*row, None, None) for row in make_edge_case_rows(30)]
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, word_count(), cyclic_weights(docs_df, (5, 2, 1)))
    assert_no_python_udfs(mix.documents(), capsys)

    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.targets(
        source_sizes, dict(zip(doc_counts, (5, 2, 1) * 2)), source_sizes.total(), 3
    )
    assert targets["B"] == 3 * source_sizes["B"]
    doc_stats = mix.tally().collect()
    assert len(doc_stats) == len(rows)
    for row in doc_stats:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in {epochs * row.size for epochs in range(4)}
    assert_preserves_input_columns(doc_stats, "size")

    for row in mix.documents().collect():
        assert row.position == sampled_sizes.total()
        sampled_sizes[row.source] += len(brute_force.words(row.text))
        progress = sampled_sizes.total() / source_sizes.total()
        assert all(
            abs(sampled_sizes[source] - progress * targets[source]) < 60
            for source in targets
        )
    assert (
        source_sizes.total() - 30
        < sampled_sizes.total()
        == sum(row.taken for row in doc_stats)
        <= source_sizes.total()
    )

    repartitioned_mix = mix_sources(
        docs_df.repartition(5), word_count(), cyclic_weights(docs_df, (5, 2, 1))
    )
    expected = collect_sorted_rows((row.doc_id, row.taken) for row in doc_stats)
    assert (
        collect_sorted_rows(repartitioned_mix.tally().select("doc_id", "taken"))
        == expected
    )


def test_mix_caps_at_max_epochs_and_skips_unweighted_sources(spark):
    docs_df = documents(
        spark,
        [(1, generate_text(1, 60_000), None, "long"), (2, "some words", None, "other")],
    )
    weights_df = spark.sql("SELECT 'long' AS source, 0.5 AS weight")
    doc_stats_df = mix_sources(
        docs_df, word_count(), weights_df, budget_share=9, max_epochs=2
    ).tally()
    assert collect_sorted_rows(doc_stats_df.select("doc_id", "target", "taken")) == [
        (1, 120_000, 120_000),
        (2, 0, 0),
    ]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    mix = mix_sources(docs_df, word_count(), cyclic_weights(docs_df, (1,)))
    assert (
        apply_rules(docs_df).collect()
        == mix.tally().collect()
        == mix.documents().collect()
        == []
    )
