"""Synthetic text generators and naive reference implementations shared across tests."""

import random
from collections.abc import Hashable, Iterable

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(generate_words(random.Random(seed), word_count))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components
