"""Brute-force, single-machine reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def get_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
        if words
    }


def find_jaccard_pairs(
    texts: dict[int, str | None], shingle_size: int, min_percent: int
) -> dict[tuple[int, int], int]:
    """Return the shingle overlap of each (higher ID, lower ID) pair that meets the Jaccard threshold."""
    sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()}
    return {
        (high, low): overlap
        for low, high in combinations(sorted(sets), 2)
        if 100 * min(len(sets[low]), len(sets[high]))
        >= min_percent * max(len(sets[low]), len(sets[high]))
        and (overlap := len(sets[low] & sets[high]))
        and 100 * overlap >= min_percent * (len(sets[low]) + len(sets[high]) - overlap)
    }


def components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def repeated_spans(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + length]
        for data in encoded.values()
        for pos in range(len(data) - length + 1)
    )
    spans = defaultdict(list)
    for doc_id, data in encoded.items():
        repeated_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                repeated_mask[pos : pos + length] = b"\1" * length
        for is_repeated, run in groupby(range(len(data)), repeated_mask.__getitem__):
            if is_repeated:
                positions = list(run)
                spans[doc_id].append((positions[0], positions[-1] + 1))
    return dict(spans)


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def compute_capped_targets(
    sizes: list[int], weights: list[float], max_epochs: float
) -> list[float]:
    targets, unassigned = {}, set(range(len(sizes)))
    while unassigned:
        size_per_weight = (sum(sizes) - sum(targets.values())) / sum(
            weights[i] for i in unassigned
        )
        capped = {
            i
            for i in unassigned
            if size_per_weight * weights[i] > max_epochs * sizes[i]
        }
        targets |= {i: max_epochs * sizes[i] for i in capped} or {
            i: size_per_weight * weights[i] for i in unassigned
        }
        unassigned -= set(targets)
    return [targets[i] for i in range(len(sizes))]
