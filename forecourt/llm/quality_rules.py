"""Quality filtering with a short-circuiting rule cascade, using only native Spark expressions.

Each rule is profiled on a sample for runtime and rejection rate. Rules then run in descending order
of rejections per second. Evaluation stops at the first rule that rejects a document, skipping later
rules and the measures only they need. The sample affects rule order, but never whether a document
is kept.
"""

import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.columns import (
    WORD_PATTERN,
    pack_columns,
    text_or_empty,
    unpack_columns,
    extract_words,
)
from forecourt.storage.scratch import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is a SQL rejection predicate over ``text``, the ``words`` array and the measures.
BASE_RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
}
DEFAULT_RULES = {
    **BASE_RULES,
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "many_symbols": "4 * n_symbols > n_words",
    "repeated_lines": r"n_dup_lines > 1 AND 10 * n_dup_lines > 3 * regexp_count(text, r'\S[^\n]*')",
    "shouting": r"2 * regexp_count(text, r'\p{Lu}{2,}') > n_words",
    "few_words_with_letters": r"2 * regexp_count(text, r'\p{L}\S*') < n_words",
}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW_SIZE = 5

# Timings below this threshold are measurement noise.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and runtime on the sample."""

    name: str
    rejected_share: float
    seconds: float


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = DEFAULT_RULES,
    sample_rows: int = 1_000,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add the requested ``measures``, ``kept``, and ``rejected_by`` (the first rejecting rule).

    Words are delimited by ASCII whitespace. The available measures are:

    - ``n_words``: the number of words.
    - ``word_chars``: the number of code points in words.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by five-word windows that occur repeatedly.

    Rules may reference any measure. One not listed in ``measures`` counts towards the cost of the
    rules that use it, and is computed only for rows that reach those rules.

    Null text is treated as empty, so its measures are zero. Each text is measured independently and
    in full, so ids, other columns and duplicate rows have no effect. A predicate that evaluates to
    null does not reject. If several rules match, ``rejected_by`` depends on the profiled order, but
    ``kept`` does not. Empty input produces an empty result.
    """
    evaluated = _compute_measures(docs, measures).withColumn(
        "rejected_by", lit(None).cast("string")
    )
    not_rejected = col("rejected_by").isNull()
    for name in cascade_order(profile_rules(docs, rules, sample_rows, measures)):
        rejected_by = coalesce("rejected_by", when(expr(rules[name]), name))
        evaluated = _add_measures(
            evaluated, _referenced_measures(rules[name]), not_rejected
        )
        evaluated = evaluated.withColumn("rejected_by", rejected_by)
    return unpack_columns(
        evaluated,
        **{name: col(name) for name in measures},
        kept=not_rejected,
        rejected_by=col("rejected_by"),
    )


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, str],
    sample_rows: int,
    measures: Sequence[str] = MEASURES,
) -> list[RuleProfile]:
    """Profile each rule independently on about ``sample_rows`` documents.

    The given ``measures`` are precomputed and excluded from the timings.
    """
    sampled_docs = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    sample = materialize(
        _compute_measures(sampled_docs, measures).drop("row"), "rule-sample"
    )

    def profile_condition(condition: str) -> tuple[float, float]:
        with_measures = _add_measures(
            sample.frame.coalesce(1), _referenced_measures(condition), lit(True)
        )
        start = time.perf_counter()
        n_rejected = with_measures.agg(count_if(expr(condition))).first()[0]
        return n_rejected / max(sample.n_rows, 1), time.perf_counter() - start

    overhead = min(profile_condition("false")[1] for _ in range(2))
    results = {name: profile_condition(condition) for name, condition in rules.items()}
    return [
        RuleProfile(name, rejection_rate, max(seconds - overhead, _MIN_SECONDS))
        for name, (rejection_rate, seconds) in results.items()
    ]


def cascade_order(profiles: list[RuleProfile]) -> list[str]:
    """Return rule names by descending rejections per second (optimal for independent rules)."""
    ranked = sorted(
        profiles, key=lambda rule: (-rule.rejected_share / rule.seconds, rule.seconds)
    )
    return [rule.name for rule in ranked]


def _referenced_measures(condition: str) -> list[str]:
    return [
        name for name in MEASURES if re.search(rf"\b{name}\b", condition, re.IGNORECASE)
    ]


def _compute_measures(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    # A single-row generator is evaluated once, whereas a plain column may be inlined in each rule.
    words = explode(array(extract_words(col("text"))))
    tokenized = pack_columns(docs, text=text_or_empty()).withColumn("words", words)
    return _add_measures(tokenized, names, lit(True))


def _add_measures(
    tokenized: DataFrame, names: Sequence[str], is_needed: Column
) -> DataFrame:
    """Add any of the named measures that are missing, leaving them null unless ``is_needed``."""
    missing = [name for name in names if name not in tokenized.columns]
    if not missing:
        return tokenized
    text, words = col("text"), col("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measure_exprs = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _evaluate_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    measure_cols = (
        when(is_needed, measure_exprs[name]).cast("bigint").alias(name)
        for name in missing
    )
    return tokenized.select("*", inline(array(struct(*measure_cols))))


def _count_words_in_repeated_windows(words: Column) -> Column:
    n_windows = size(words) - (_REPEAT_WINDOW_SIZE - 1)
    starts = sequence(lit(0), n_windows - 1)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_SIZE)]

    def build_phrase_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(start)).alias("phrase"), start.alias("start")
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["phrase"].isin(
                *(get(sorted_windows, i + offset)["phrase"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(lit(_REPEAT_WINDOW_SIZE), pos - get(positions, i - 1)),
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    # Distinct hashes imply distinct windows, so most texts can skip the sort.
    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    repeated_starts = _evaluate_once(
        sort_array(transform(starts, build_phrase_struct)), find_repeated_starts
    )
    all_distinct = (n_windows < 2) | (size(array_distinct(hashes)) == n_windows)
    return when(all_distinct, 0).otherwise(
        _evaluate_once(repeated_starts, count_covered_words)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]
