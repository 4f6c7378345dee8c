"""Brute-force reference implementations shared by several tests."""

from collections.abc import Iterable
from itertools import combinations

from xxhash import xxh64_intdigest

from tests.llm.samples import split_lowercase_words


def min_node_by_component(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    roots = min_node_by_component(range(len(ids)), edges)
    min_id_by_root = {}
    for index, row_id in enumerate(ids):
        if row_id is not None:
            min_id_by_root[roots[index]] = min(
                min_id_by_root.get(roots[index], row_id), row_id
            )
    return [min_id_by_root.get(roots[index]) for index in range(len(ids))]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_words]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
