"""Passages that repeat themselves: maximal periodic runs of words, found by suffix trees.

A run is a stretch of words that are each equal to the word one period before, and that no neighbour
extends. In the order of a run's words or in the reverse order, one of its periods is the longest
Lyndon word at the place where it begins, and that word ends at the next smaller suffix. So every
place gives two candidates. How far a candidate's period holds to the right and to the left is a
longest common extension: the depth of the lowest common ancestor of two leaves, in the suffix tree
of the words or of their reversal. Ukkonen's algorithm builds the trees, and a table over an Euler tour
gives any such depth in constant time.

Words that repeat nothing nearby cannot belong to a run. The trees are built over the other stretches,
each of which holds all of any run that it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches
from rollbook.llm.words import mix, text_groups

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_tree(codes: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's suffix tree of a list whose last code occurs once.

    Returns the children (keyed by node * width + first code), where each node's edge begins and ends
    in the list, and the width. Node 0 is the root.
    """
    size, width = len(codes), max(codes) + 1
    children: dict[int, int] = {}
    begins, ends, links = [0], [0], [0]
    node = edge = length = waiting = 0
    for i, code in enumerate(codes):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + codes[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begins)
                begins.append(i)
                ends.append(size)
                links.append(0)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                begin = begins[child]
                span = ends[child] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                middle = begin + length
                if codes[middle] == code:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                inner = children[key] = len(begins)
                begins += (begin, i)
                ends += (middle, size)
                links += (0, 0)
                children[inner * width + code] = inner + 1
                begins[child] = middle
                children[inner * width + codes[middle]] = child
                if unlinked:
                    links[unlinked] = inner
                unlinked = inner
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return children, begins, ends, width


class CommonExtensions:
    """How many words two suffixes share from their beginning, in constant time for each pair.

    `rank` is each suffix's place among all in ascending order. The last code must occur once.
    """

    def __init__(self, codes: list[int]):
        size = len(codes)
        children, begins, ends, width = suffix_tree(codes)
        parent, code = np.divmod(np.fromiter(children, np.int64, len(children)), width)
        order = np.lexsort((-code, parent))  # a stack takes the last child first
        nodes = np.fromiter(children.values(), np.int64, len(children))
        first = np.searchsorted(parent[order], np.arange(len(begins) + 1)).tolist()
        parents = np.zeros(len(begins), np.int64)
        parents[nodes] = parent
        depths = (np.array(ends) - begins).tolist()
        kids, parents = nodes[order].tolist(), parents.tolist()
        # The Euler tour, kept as its leaves and the depth of the shallowest node between each two.
        suffixes, shallow, stack = [], [], kids[first[0] : first[1]]
        after_leaf = False
        while stack:
            node = stack.pop()
            above = depths[parents[node]]
            depths[node] += above
            if after_leaf:
                shallow.append(above)
            after_leaf = first[node] == first[node + 1]
            if after_leaf:
                suffixes.append(size - depths[node])
            else:
                stack += kids[first[node] : first[node + 1]]
        self.rank = np.empty(size, np.int64)
        self.rank[suffixes] = np.arange(size)
        self.least = [np.array(shallow, np.int32)]  # of each 1, 2, 4 ... neighbours
        while 2 ** len(self.least) < size:
            last, step = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The shared length for each pair of two different suffixes."""
        low, high = np.sort([self.rank[one], self.rank[other]], axis=0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for i in np.unique(level):
            at = np.flatnonzero(level == i)
            out[at] = np.minimum(self.least[i][low[at]], self.least[i][high[at] - 2**i])
        return out


def next_beyond(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the next one with a smaller rank and the next one with a greater rank (or the end)."""
    size = len(rank)
    values = rank.tolist()
    smaller, greater = [size] * size, [size] * size
    falling, rising = [], []
    for i, value in enumerate(values):
        while falling and values[falling[-1]] > value:
            smaller[falling.pop()] = i
        falling.append(i)
        while rising and values[rising[-1]] < value:
            greater[rising.pop()] = i
        rising.append(i)
    return np.array(smaller), np.array(greater)


def runs_of(codes: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All maximal runs in a list of positive codes, as rows of start, length and smallest period.

    A run has at least `least_words` words and `least_periods` (two or more) periods.
    """
    size = len(codes)
    forward = CommonExtensions([*codes.tolist(), 0])
    start = np.tile(np.arange(size), 2)
    period = np.concatenate([beyond[:size] for beyond in next_beyond(forward.rank)]) - start
    inside = start + period < size
    start, period = start[inside], period[inside]
    right = forward(start, start + period)
    del forward  # before the other tree takes as much memory
    # The leftmost root of a run has all its periods but one on its right.
    long = right >= np.maximum((least_periods - 2) * period + 1, least_words - 2 * period + 1)
    start, period, right = start[long], period[long], right[long]
    if not len(start):
        return np.zeros((0, 3), np.int64)
    backward = CommonExtensions([*codes[::-1].tolist(), 0])
    left = backward(size - start, size - start - period)
    found = np.stack([start - left, left + period + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least_words, least_periods * period)], axis=0)


def repetitive_stretches(codes: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """Bounds of the stretches that may hold runs; a run lies within one of them.

    Beyond its first period, each three words of a run have stood at most one period before. So for
    periods of up to 1, 2, 4 ... words, stretches are sought where this holds long enough.
    """
    if least_words < 5 and least_periods < 4:  # a run may end before it has such a triple
        return np.array([[0, len(codes)]])
    if len(codes) < 3:
        return np.zeros((0, 2), np.int64)
    values = mix(codes.astype(np.uint64))
    triples = values[:-2] * np.uint64(3) + values[1:-1] * np.uint64(5) + values[2:] * np.uint64(7)
    order = np.argsort(triples, kind="stable")
    distance = np.full(len(triples), len(codes))
    same = triples[order[1:]] == triples[order[:-1]]
    distance[order[1:][same]] = (order[1:] - order[:-1])[same]
    found, longest = [], 1
    while longest * least_periods // 2 < len(codes):
        shortest = longest // 2 + 1
        needed = max(least_words - 2 - longest, (least_periods - 1) * shortest - 2, 1)
        near = np.flatnonzero(np.diff(np.concatenate([[False], distance <= longest, [False]])))
        begin, end = near[::2], near[1::2]
        held = end - begin >= needed
        found.append(np.stack([np.maximum(begin[held] - longest, 0), end[held] + 2], axis=1))
        longest *= 2
    bounds = np.concatenate(found)
    bounds = bounds[np.argsort(bounds[:, 0])]
    if not len(bounds):
        return bounds
    reach = np.maximum.accumulate(bounds[:, 1])
    new = np.concatenate([[True], bounds[1:, 0] >= reach[:-1]])
    return np.stack([bounds[new, 0], reach[np.concatenate([new[1:], [True]])]], axis=1)


def _find(least_words: int, least_periods: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            texts = [(text or "").encode().split() for text in group.column("text").to_pylist()]
            known: dict[bytes | int, int] = {}
            codes = []
            for i, words in enumerate(texts):
                codes += [known.setdefault(word, len(known) + 1) for word in words]
                codes.append(known.setdefault(i, len(known) + 1))  # occurs once, so no run crosses it
            codes = np.array(codes, np.int64)
            first = np.cumsum([0, *(len(words) + 1 for words in texts)])
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for begin, end in repetitive_stretches(codes, least_words, least_periods).tolist():
                own = np.unique(codes[begin:end], return_inverse=True)[1] + 1
                for start, length, period in runs_of(own, least_words, least_periods).tolist():
                    text = int(np.searchsorted(first, begin + start, "right")) - 1
                    runs[text].append((begin + start - int(first[text]), length, period))
            kept = []
            for words, found in zip(texts, runs, strict=True):
                found.sort()
                if found:
                    gone = np.zeros(len(words), bool)
                    for start, length, period in found:
                        gone[start + period : start + length] = True
                    words = [words[i] for i in np.flatnonzero(~gone)]
                kept.append(b" ".join(words))
            rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [group.column("id"), pa.array([len(words) for words in texts], pa.int64()),
                 pa.array(rows, pa.list_(RUN_TYPE)), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "text"],
            )

    return find


def find_periodic_runs(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS,
) -> DataFrame:
    """`id`, `n_words`, `runs` and collapsed `text` of every row's whole text.

    Words are divided by white space (ASCII) and numbered from 0. `runs` has each maximal run of at
    least `least_words` words and `least_periods` periods, by start and then period. The collapsed text
    has only the first period of each run, and one space between words. A null or empty text has no
    words, no runs and an empty text. Rows with the same id are searched each on its own.
    """
    if least_periods < 2:
        raise ValueError("a run has two periods or more")
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(
        _find(least_words, least_periods),
        "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string",
    )
