"""Synthetic test texts and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", " ", "Größe 😀 ÉTÉ\x00"]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu va wi xo yü zu".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for replacement in random_words(rng, n_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def cluster_by_similarity(
    sets_by_key: Mapping[Hashable, set], threshold: float
) -> dict:
    """Cluster sets by all-pairs Jaccard similarity, mapping each key to the smallest key in its connected component."""
    edges = (
        (left_key, right_key)
        for (left_key, left_set), (right_key, right_set) in combinations(
            sets_by_key.items(), 2
        )
        if (n_shared := len(left_set & right_set))
        and n_shared / (len(left_set) + len(right_set) - n_shared) >= threshold
    )
    return find_connected_components(sets_by_key, edges)
