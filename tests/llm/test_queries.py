"""Tests for the queries on the provided datasets and for the pipeline on synthetic tables."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.catalog import equivalent_sql
from forecourt.llm import queries
from forecourt.storage.scratch import materialize
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    collect_sorted_rows,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def table(data_dir: str, name: str, *columns: str) -> list[list]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(columns[0])
    return [arrow_table[column].to_pylist() for column in columns]


def hash_bucket(doc_id: int, n_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_buckets


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query", [queries.repeated_substrings, queries.quality_verdicts]
)
def test_query_matches_equivalent_sql(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), small_data, equivalent_sql(query))


def test_jaccard_classes_match_brute_force(spark, small_data):
    doc_ids, texts = table(small_data, "documents", "doc_id", "text")
    shingle_sets = [*map(brute_force.shingles, texts)]
    expected = brute_force.classes(
        doc_ids,
        lambda i, j: brute_force.jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8,
    )
    result_df = queries.jaccard_classes(spark, small_data).select(
        "doc_id", "n_links", "class_id"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    true_labels = dict(zip(*table(medium_data, "documents", "doc_id", "lang")))
    predictions = queries.language_predictions(spark, medium_data).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: hash_bucket(n, 4) == 2 for n in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_toxicity_recall_and_specificity_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(zip(*table(data_dir, "labels", "doc_id", "toxic")))
    predictions = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == (hash_bucket(row.doc_id, 3) == 1) for row in predictions)
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]
    )


def test_language_model_scores(spark, small_data):
    doc_ids, texts = table(small_data, "documents", "doc_id", "text")
    train_texts = [
        text for doc_id, text in zip(doc_ids, texts) if hash_bucket(doc_id, 7) != 2
    ]
    n_train_tokens = sum(len(brute_force.words(text)) + 1 for text in train_texts)
    scores = brute_force.unigram_scores(train_texts, texts)
    expected = [
        (doc_id, hash_bucket(doc_id, 7) == 2, n_tokens, n_known, n_train_tokens, score)
        for doc_id, (n_tokens, n_known, score) in zip(doc_ids, scores)
    ]
    actual = queries.language_model_scores(spark, small_data).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.7


def test_token_digests(spark, small_data):
    doc_ids, texts = table(small_data, "documents", "doc_id", "text")
    encoded = map(brute_force.byte_encoding().encode_ordinary, texts)
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, small_data)
    ) == collect_sorted_rows(
        (
            doc_id,
            len(tokens),
            sha256(pack_token_ids(tokens)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, tokens in zip(doc_ids, texts, encoded)
    )
    records = [[*tokens, 2] for tokens in brute_force.reference_token_ids(texts)]
    assert collect_sorted_rows(
        queries.token_record_digests(spark, small_data)
    ) == collect_sorted_rows(
        (doc_id, start, len(tokens), zlib.crc32(pack_token_ids(tokens)))
        for doc_id, start, tokens in zip(
            doc_ids, accumulate(map(len, records), initial=0), records
        )
    )


def write_tables(
    spark, output_dir, rows: list[tuple], toxicity_labels: dict[int, int]
) -> str:
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    label_rows = [
        {"doc_id": doc_id, "toxic": label} for doc_id, label in toxicity_labels.items()
    ]
    frame(spark, label_rows, "doc_id bigint, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    passage = generate_text(500, 60)
    texts = {
        n: generate_text(n, 80) + " you vile grobnak" * (n % 4 == 0) for n in range(120)
    }
    texts |= {
        200: texts[1],
        201: texts[2] + " more",
        202: f"{generate_text(202, 80)}<{passage}>",
    }
    texts |= {203: f"é{passage}{generate_text(203, 80)}"}
    rows = [
        (n, text, "en", f"source {n % 3}") for n, text in texts.items()
    ] + make_edge_case_rows(3_000)
    data_dir = write_tables(
        spark, tmp_path, rows, {n: int(n % 4 == 0) for n in range(100)}
    )

    docs_df = documents(spark, rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_df = materialize(stage(spark, docs_df, data_dir), name).frame
        assert stage_df.dtypes == frame(spark, [], SCHEMA).dtypes or name == "byte_bpe"
        docs_df = with_conflicting_columns(stage_df)
        stage_outputs.append(stage_df.collect())
    non_toxic_counts, deduplicated_counts, _, mixed_counts, _ = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )
    assert set(texts) - set(non_toxic_counts) == set(range(0, 120, 4))
    assert set(non_toxic_counts - deduplicated_counts) == {
        200,
        201,
        2000,
        None,
        2**63 - 1,
    }
    (trimmed_row,) = set(stage_outputs[2]) - set(stage_outputs[1])
    assert (trimmed_row.doc_id, trimmed_row.text, trimmed_row.n_chars) == (
        203,
        f"é{generate_text(203, 80)}",
        len(trimmed_row.text),
    )
    assert set(stage_outputs[3]) < set(stage_outputs[2])
    # The first source's target is 5/13 of all words, which takes between one and two epochs.
    assert {
        mixed_counts[row.doc_id] for row in stage_outputs[2] if row.source == "source 0"
    } == {1, 2}
    assert {
        mixed_counts[row.doc_id] for row in stage_outputs[2] if row.source == "source 2"
    } == {0, 1}
    assert all(row.is_lossless for row in stage_outputs[4])
    encoding = brute_force.byte_encoding()
    assert Counter(
        (row.doc_id, encoding.decode(row.token_ids)) for row in stage_outputs[4]
    ) == Counter((row.doc_id, row.text) for row in stage_outputs[3])


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], {})).collect()
        == []
    )
