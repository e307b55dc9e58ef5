import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import repeat_candidates
from forecourt.llm.burrows_wheeler import lcp_array, prefix_classes, suffix_array
from forecourt.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpus import (
    assert_preserves_input_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    symbols=st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30),
    n_periods=st.integers(1, 4),
    length=st.integers(1, 60),
)
def test_suffix_array_lcp_and_prefix_classes_match_brute_force(
    symbols, n_periods, length
):
    block = np.array(symbols * n_periods, np.uint8)
    windows = [
        (block.tobytes() * (length + 1))[offset : offset + length]
        for offset in range(len(block))
    ]
    suffixes = suffix_array(block, length)
    sorted_windows = [windows[offset] for offset in suffixes]
    assert sorted_windows == sorted(windows)
    expected = [
        0,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(sorted_windows, sorted_windows[1:])
        ),
    ]
    assert lcp_array(block[suffixes - 1], length).tolist() == expected
    assert prefix_classes(block, length).tolist() == [
        *map(sorted(set(windows)).index, windows)
    ]


def assert_equals_brute_force(spark, rows, min_length, **options):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, [*map(tuple, r.removed)], bytes(r.kept_bytes)) for r in result_rows
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        remove_repeated_substrings(rows, min_length)
    )
    assert_preserves_input_columns(result_rows)


def test_matches_brute_force_on_repeated_passages_and_edge_cases(spark):
    passage = generate_text(1, 100)
    long_text = generate_text(900, 60_000)
    texts = [
        f"{passage} {passage}",
        f"1{passage[:50]}1",
        f"2{passage[:49]}2{passage[100:150]}{passage[300:350]}",
        # These two would form a duplicate substring if matches crossed document boundaries.
        "3" * 30 + passage[200:230],
        passage[230:260] + "4" * 30,
        long_text[1000:200_000],
        "a" * 100_000,
        "b" + "a" * 70_000,
    ]
    assert_equals_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 50)


def test_matches_brute_force_with_skewed_anchors_and_split_groups(spark, monkeypatch):
    monkeypatch.setattr(repeat_candidates, "_SAMPLE_SHARE", 0.5)
    rng = random.Random(0)
    shared_text = generate_text(1, 8)
    rows = [
        (
            rng.randrange(250),
            f"{generate_text(n, 12, 'abé')}{shared_text[: rng.randrange(80)]}{n}",
        )
        for n in range(300)
    ]
    assert_equals_brute_force(spark, rows + rows[:1] * 150, 11, block_bytes=600)


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, the leading characters share their last byte and the trailing ones their first.
    rows = [(1, "é" + "x" * 50 + "à"), (2, "ĩ" + "x" * 50 + "á")]
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, rows), whole_characters=True
    )
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id = 2").select("kept_bytes")
    ) == [("ĩá".encode(),)]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
