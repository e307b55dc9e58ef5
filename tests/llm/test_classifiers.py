"""Tests for the language and toxicity classifiers, using fictional languages, insults and groups."""

import random

import numpy as np
import pytest

from forecourt.llm.language_id import (
    LanguageModel,
    design_codewords,
    fit_language_model,
    identify_languages,
)
from forecourt.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import column, frame, collect_sorted_rows
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)

ALPHABETS = {
    "aa": "aeiknst",
    "bb": "aeoklmr",
    "cc": "eiuéprs",
    "dd": "αειοκλ",
    "rare": "ouwxyz",
}


def test_identifies_languages_of_unseen_and_edge_case_texts(spark):
    train_rows = [
        (n, generate_text(n, 80, ALPHABETS[lang]), lang)
        for n, lang in enumerate(ALPHABETS)
    ]
    train_rows += [
        (n, generate_text(n, 80, ALPHABETS["aa"]), "aa") for n in range(10, 200)
    ]
    model = fit_language_model(
        documents(spark, train_rows + make_edge_case_rows()), max_pieces=100
    )
    assert model.languages == list(ALPHABETS)

    languages = enumerate([*ALPHABETS] * 9)
    test_rows = [
        (n, generate_text(500 + n, 15, ALPHABETS[lang]), lang) for n, lang in languages
    ]
    predictions = identify_languages(
        documents(spark, test_rows + make_edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(test_rows + make_edge_case_rows())
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert row.lang in (None, row.lang_pred)
        assert (
            0 < row.score <= 1
            if has_letter
            else (row.score, row.ambiguous) == (0, True)
        )
    assert_preserves_input_columns(predictions, "score")


def test_mixed_language_text_is_ambiguous(spark):
    train_rows = [
        (n, generate_text(n, 2000, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["aa", "rare"])
    ]
    model = fit_language_model(documents(spark, train_rows))
    first_text, second_text = (
        generate_text(7, 200, ALPHABETS[lang]) for lang in model.languages
    )
    docs_df = documents(
        spark, enumerate([first_text, f"{first_text} {second_text}", second_text])
    )
    assert column(identify_languages(docs_df, model), "ambiguous") == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("n_languages", [4, 5, 12, 100])
def test_codewords_correct_single_bit_errors(n_languages):
    codewords = design_codewords(n_languages)
    model = LanguageModel([], codewords, np.ones_like(codewords), np.zeros(0))
    for flip_mask in 1 - 2 * np.eye(codewords.shape[1]):
        assert model.distances(codewords * flip_mask).argmin(axis=1).tolist() == list(
            range(n_languages)
        )


def test_language_model_handles_single_language_and_empty_input(spark):
    single_doc_df = documents(spark, [(1, "some text", "aa")])
    empty_df = documents(spark, [])
    for train_df, expected in [(single_doc_df, ("aa", 1.0)), (empty_df, ("und", 0.0))]:
        model = fit_language_model(train_df)
        assert collect_sorted_rows(
            identify_languages(single_doc_df, model).select("lang_pred", "score")
        ) == [expected]
        assert identify_languages(empty_df, model).collect() == []


def labels(spark, label_rows):
    records = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in label_rows]
    return frame(spark, records, "doc_id bigint, toxic int")


def test_toxicity_model_learns_pairwise_term_interactions(spark):
    # Each word is equally frequent in toxic and non-toxic texts, so no linear model beats chance.
    phrase_labels = {
        "filthy zorbs": 1,
        "rotten quaxes": 1,
        "filthy quaxes": 0,
        "rotten zorbs": 0,
    }
    rng = random.Random(0)
    filler = generate_text(0, 2_000).split()
    phrases = rng.choices(list(phrase_labels), k=900)
    rows = [
        *enumerate(" ".join([*rng.choices(filler, k=25), phrase]) for phrase in phrases)
    ]
    label_rows = [*enumerate(map(phrase_labels.get, phrases[:700]))]
    label_rows += [(None, 1), (1000, 0), (1001, None), (2000, 0)]
    docs_df = documents(spark, rows + make_edge_case_rows())
    predictions = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, label_rows * 2))
    ).collect()
    assert [row.predicted for row in predictions[700:900]] == [
        phrase_labels[phrase] for phrase in phrases[700:]
    ]
    assert len(predictions) == len(rows + make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    assert len({row.score for row in predictions if not row.text}) == 1
    assert_preserves_input_columns(predictions, "score")


def test_toxicity_model_handles_empty_input(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    docs_df = documents(spark, [(1, "any"), (2, None)])
    assert column(score_toxicity(docs_df, model), "score") == [0.5, 0.5]
    assert score_toxicity(documents(spark, []), model).collect() == []
