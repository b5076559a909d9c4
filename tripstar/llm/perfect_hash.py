"""Minimal perfect hashing of 64-bit keys.

Every key is an edge between three vertices of a random graph.  Peeling the
graph (removing, again and again, edges with a vertex of their own) gives each
key one vertex for itself, and two bits a vertex are enough to tell which of the
three it is.  The rank of that vertex among the owned ones is the key's slot, so
n keys fill the slots 0 to n-1 without gaps.  All steps work on whole arrays.
"""

from __future__ import annotations

import numpy as np

FREE = 3  # the mark of a vertex that no key owns; it counts as 0 in a sum


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed unsigned 64-bit hash of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) & (2**64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _edges(keys: np.ndarray, third: int, seed: int) -> np.ndarray:
    """Each key's three vertices, one in each third of the graph."""
    return np.stack([(mix(keys, 3 * seed + i) % np.uint64(third)).astype(np.int64) + i * third for i in range(3)])


def build(keys: np.ndarray) -> tuple[int, np.ndarray]:
    """The seed and the marks of a perfect hash over distinct keys."""
    third = max(2, int(len(keys) * 1.25 / 3) + 2)
    for seed in range(1000):
        edges = _edges(keys, third, seed)
        left, rounds = np.arange(len(keys)), []
        while len(left):
            degree = np.bincount(edges[:, left].ravel(), minlength=3 * third)
            alone = degree[edges[:, left]] == 1
            gone = alone.any(axis=0)
            if not gone.any():
                break
            rounds.append((left[gone], alone[:, gone].argmax(axis=0)))
            left = left[~gone]
        if len(left):
            continue  # a core that can't be peeled; another seed gives another graph
        marks = np.full(3 * third, FREE, np.uint8)
        for edge, which in reversed(rounds):
            own = edges[which, edge]
            marks[own] = 0
            marks[own] = (which - (marks[edges[:, edge]] % 3).sum(axis=0, dtype=np.int64)) % 3
        return seed, marks
    raise ValueError("keys are not distinct")


def slots(keys: np.ndarray, seed: int, marks: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that was not built in gets any slot."""
    edges = _edges(keys, len(marks) // 3, seed)
    which = (marks[edges] % 3).sum(axis=0, dtype=np.int64) % 3
    rank = np.cumsum(marks != FREE) - 1
    return np.maximum(rank[edges[which, np.arange(len(keys))]], 0)
