"""Brute-force reference implementations of the corpus operators."""

import base64
import math
import re
from collections import Counter
from collections.abc import Callable, Sequence

import tiktoken
from tokenizers import Tokenizer

from forecourt.llm.byte_bpe import SPLIT_PATTERN
from forecourt.llm.inputs import (
    BYTE_VOCABULARY_FILE,
    WORD_TOKENIZER_FILE,
    tokenizer_file,
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = [word.lower() for word in words(text)]
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard(a: set, b: set) -> float:
    n_common = len(a & b)
    return n_common / (len(a) + len(b) - n_common) if n_common else 0.0


def classes(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's ID, its degree, and the minimum ID in its connected component."""
    neighbours = [
        {j for j in range(len(ids)) if j != i and has_edge(i, j)}
        for i in range(len(ids))
    ]
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited = {start}
            while frontier := set().union(*(neighbours[i] for i in visited)) - visited:
                visited |= frontier
            non_null_ids = (ids[i] for i in visited if ids[i] is not None)
            component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [(ids[i], len(neighbours[i]), component_ids[i]) for i in range(len(ids))]


def remove_repeated_substrings(docs: Sequence[tuple], length: int) -> list[tuple]:
    """Return the ID, removed spans and remaining bytes for each (ID, text) row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(content) - length + 1):
            first_doc_ids.setdefault(content[offset : offset + length], doc_id)
    results = []
    for doc_id, content in encoded_docs:
        removal_mask = bytearray(len(content))
        for offset in range(len(content) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[content[offset : offset + length]] < doc_id
            ):
                removal_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    b for b, is_removed in zip(content, removal_mask) if not is_removed
                ),
            )
        )
    return results


def unigram_scores(
    training_texts: Sequence[str | None], texts: Sequence[str | None]
) -> list[tuple]:
    """Return token count, in-vocabulary count and add-one smoothed log10 probability per text."""

    def tokenize(text: str | None) -> list:
        return [*(word.encode().lower() for word in words(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    counts_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for freqs in counts_per_text
    ]


def targets(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: float(max_epochs * sizes[source]) for source in over_cap}
    return capped


def byte_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, tokenizer_file(BYTE_VOCABULARY_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(
    texts: Sequence[str | None], file_name: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(file_name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
