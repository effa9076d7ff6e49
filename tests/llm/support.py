"""Plain restatements of what the corpus operators return, for small tables."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

from tests.support import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table_rows(name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Rows of one test table."""
    table = pq.read_table(f"{data_dir(scale)}/{name}.parquet", columns=list(columns))
    return list(zip(*(table.column(c).to_pylist() for c in columns), strict=True))


def least_reachable(ids: list, links: list[tuple]) -> dict:
    """For each id, the smallest id that links lead to."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def removed_words(documents: list[tuple], size: int) -> dict[int, tuple[int, int, str]]:
    """Words, removed words and what is left, for each document (distinct ids)."""
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(t or "") for i, t in documents}
    for i, own in words.items():
        for at in range(len(own) - size + 1):
            window = tuple(own[at : at + size])
            first[window] = min(i, first.get(window, i))
    out = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - size + 1):
            if first[tuple(own[at : at + size])] < i:
                gone[at : at + size] = [True] * size
        out[i] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g))
    return out


def shingle_set(text: str | None) -> frozenset:
    """Distinct five-word shingles, with A-Z lower-cased."""
    own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    if not own:
        return frozenset()
    return frozenset(tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1)))


def similar_documents(documents: list[tuple]) -> dict[int, tuple[int, int]]:
    """Shingles and component of each document (distinct ids), from all pairs that share a shingle."""
    sets = {i: shingle_set(t) for i, t in documents}
    holders = defaultdict(list)
    for i, own in sets.items():
        for shingle in own:
            holders[shingle].append(i)
    common: dict[tuple, int] = defaultdict(int)
    for own in holders.values():
        for n, a in enumerate(own):
            for b in own[n + 1 :]:
                common[a, b] += 1
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    parts = least_reachable(list(sets), links)
    return {i: (len(sets[i]), parts[i]) for i in sets}
