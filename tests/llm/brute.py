"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
import struct
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from watchtally.llm.jobs import default_tokenizer_path

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER_CASE))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicates(
    texts: dict[int, str], shingle_size: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets.items() if shingles], 2
    )
    roots = find_components(
        shingle_sets,
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if 100 * len(x & y) >= min_jaccard_pct * len(x | y)
        ),
    )
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def find_repeats(
    texts: Sequence[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's byte spans covered by repeated windows, and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        remaining = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", repeat_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", repeat_mask)], remaining)
        )
    return results


def base_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(trigrams)
            if trigram_counts[window] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    has_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        has_failed,
    )


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@cache
def id_bytes(text: str | None, end_id: int) -> bytes:
    token_ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
