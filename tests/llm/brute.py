"""Plain versions of the corpus operators, for small inputs."""

from __future__ import annotations

import itertools
from collections import Counter

DOCS = "doc_id long, text string, content string, row int"


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def covered(items, length, counts):
    gone = [False] * len(items)
    for i in range(len(items) - length + 1):
        if counts[tuple(items[i:i + length])] > 1:
            gone[i:i + length] = [True] * length
    return gone


def without_repeats(texts, length):
    """Per sequence, which items a window covers that starts at least twice."""
    counts = Counter(tuple(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    return [covered(t, length, counts) for t in texts]


def lower(word: bytes) -> bytes:
    return bytes(b + 32 if 65 <= b <= 90 else b for b in word)


def shingle_components(rows, size=5, percent=80):
    """``(doc_id, set size, component)`` by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        words = [lower(w) for w in (text or "").encode().split()]
        sets.append(frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset())
    label = {}
    for (doc, _), s in zip(rows, sets):
        label[s] = min(doc, label.get(s, doc))
    links = [(a, b) for a, b in itertools.combinations([s for s in label if s], 2) if 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return [(doc, len(s), label[s] if s else doc) for (doc, _), s in zip(rows, sets)]
