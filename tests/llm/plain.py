"""Brute-force Python reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.corpus import words

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def text_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def normalise_line(line: str) -> str:
    return re.sub("[0-9]+", "0", " ".join(words(line)).lower())


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def all_pairs_components(fingerprints, max_distance: int) -> dict:
    return connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def source_sizes(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    return {
        name: sizes[name]
        for name in sorted(sizes, key=lambda name: (name is None, name))
    }


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        over_cap = {
            name for name in uncapped_weights if shares[name] > max_epochs * sizes[name]
        }
        if not over_cap:
            return {name: (capped | shares).get(name, 0) for name in sizes}
        capped |= {name: max_epochs * sizes[name] for name in over_cap}


def brute_force_neighbours(rows, queries, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        scores = [
            (float(np.cumsum(np.multiply(query, vector))[-1]), vec_id)
            for vec_id, vector in rows
        ]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


def remove_repeated_spans(rows, window_size: int) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        t[i : i + window_size]
        for _, t in texts
        for i in range(len(t) - window_size + 1)
    )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\x01" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def find_secrets_by_pattern(text: str | None) -> tuple:
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))
