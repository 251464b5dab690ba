"""Brute-force reference implementations of the operators."""

import hashlib
import os
import re
import struct
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_ids(texts: list) -> list[list[int]]:
    encodings = load_reference_tokenizer().encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def ids_digest(ids: list[int]) -> str:
    return sha256(struct.pack(f"<{len(ids)}I", *ids))


def quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeated = {
        start + offset
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def deduplicate_word_windows(texts: list, width: int) -> list[list[str]]:
    """Return each text's words, dropping those in any window seen earlier in input order."""
    seen, results = set(), []
    for text in texts:
        tokens, removed = tuple(words(text)), set()
        for start, window in enumerate(sliding_windows(tokens, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results.append([word for i, word in enumerate(tokens) if i not in removed])
    return results


def remove_duplicate_substrings(texts: list, length: int) -> list[tuple[bytes, list]]:
    """Drop all copies of repeated substrings. Return (remaining bytes, removed spans) per text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        substring for data in encoded for substring in sliding_windows(data, length)
    )
    results = []
    for data in encoded:
        mask = bytearray(b"." * len(data))
        for start, substring in enumerate(sliding_windows(data, length)):
            if counts[substring] > 1:
                mask[start : start + length] = b"x" * length
        remaining = b"".join(
            data[slice(*match.span())] for match in re.finditer(rb"\.+", mask)
        )
        results.append(
            (remaining, [match.span() for match in re.finditer(rb"x+", mask)])
        )
    return results


def shingles(text: str | None, width: int) -> set:
    tokens = tuple(words((text or "").encode().lower().decode()))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def jaccard_groups(texts: dict, similarity: str, width: int) -> dict:
    """Map each ID to its shingle count and the smallest ID in its near-duplicate group."""
    sets = {key: shingles(text, width) for key, text in texts.items()}
    threshold = Fraction(similarity)
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if not x.isdisjoint(y) and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    return {
        key: (len(sets[key]), root)
        for key, root in connected_components(sets, edges).items()
    }


def least_edits(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance
