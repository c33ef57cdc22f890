"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

# (secret type, regex, capture group holding the secret, minimum secret length)
BASE_SECRET_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def build_ngrams(words: list[str], ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def find_duplicate_positions(
    words: list[str], ngram_size: int, counts: Counter
) -> set[int]:
    """Return the positions of words covered by n-grams that occur at least twice in ``counts``."""
    duplicate_starts = [
        start
        for start, ngram in enumerate(build_ngrams(words, ngram_size))
        if counts[ngram] > 1
    ]
    return {
        start + offset for start in duplicate_starts for offset in range(ngram_size)
    }


def remove_duplicate_spans(texts: list[str | None], ngram_size: int) -> list[list[str]]:
    documents = [split_words(text) for text in texts]
    counts = Counter(
        ngram for words in documents for ngram in build_ngrams(words, ngram_size)
    )
    duplicates_by_doc = [
        find_duplicate_positions(words, ngram_size, counts) for words in documents
    ]
    return [
        [word for i, word in enumerate(words) if i not in duplicates]
        for words, duplicates in zip(documents, duplicates_by_doc)
    ]


def text_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(
        find_duplicate_positions(words, 8, Counter(build_ngrams(words, 8)))
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return set(build_ngrams(words, min(shingle_size, len(words)))) if words else set()


def find_component_ids(ids: list[int | None], edges) -> list[int | None]:
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def find_jaccard_edges(sets: list[set]) -> list[tuple[int, int]]:
    def is_similar(left: set, right: set) -> bool:
        is_candidate = (
            left
            and right
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        )
        return is_candidate and 5 * (overlap := len(left & right)) >= 4 * (
            len(left) + len(right) - overlap
        )

    return [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if is_similar(sets[left], sets[right])
    ]


def find_cosine_edges(rows: list[tuple], threshold: float) -> list[tuple[int, int]]:
    """Return index pairs of (id, vector, label) rows that share a label and meet the cosine similarity threshold."""
    indices_by_group, edges = defaultdict(list), []
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            indices_by_group[label, len(vector)].append(i)
    for indices in map(np.array, indices_by_group.values()):
        vectors = np.array([rows[i][1] for i in indices], np.float32).astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        edges += indices[
            np.argwhere(
                np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1)
            )
        ].tolist()
    return edges


def find_base_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (secret_type, *match.span(0 if whole_matches else group))
        for secret_type, pattern, group, min_length in BASE_SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
