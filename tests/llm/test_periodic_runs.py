"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from rollbook.llm.periodic_runs import find_periodic_runs, repetitive_stretches, runs_of
from tests.llm.support import WORD, table_rows


def plain_runs(words: list, least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """All maximal runs, by start and period."""
    found = set()
    for period in range(1, len(words) // least_periods + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start = at - period
            if end - start >= max(least_words, least_periods * period) and not any(
                    words[start + q : end] == words[start : end - q] for q in range(1, period)):
                found.add((start, end - start, period))
            at = end + 1
    return sorted(found)


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("least", [(6, 4), (5, 2), (1, 2), (9, 3)])
def test_all_runs_are_found_in_lists_of_few_words(least):
    draw = random.Random(11)
    for _ in range(600):
        size, kinds, period = draw.randint(1, 70), draw.randint(1, 4), draw.randint(1, 12)
        words = [draw.randint(1, kinds) for _ in range(size)]
        if draw.random() < 0.6:
            words = (words[:period] * size)[:size]
            words[draw.randrange(size)] = 1
        expected = plain_runs(words, *least)
        assert list(map(tuple, runs_of(np.array(words), *least).tolist())) == expected
        stretches = repetitive_stretches(np.array(words), *least).tolist()
        assert all(any(a <= start and start + length <= b for a, b in stretches) for start, length, _ in expected)


def test_whole_texts(spark):
    passage = " ".join(f"w{i}" for i in range(700))
    rows = {
        -10: None, -1: "", -2: " \t\n", -3: "a a a a a", -4: "a a a\ta\x0ba  a", -5: "no run here at all",
        -6: "x " + "y z " * 9 + "z z z z z z q", -7: f"start {passage} {passage} {passage} {passage} w0 end",
        -8: "é " * 6 + "\xa0 " * 7 + "a\x1ca b b b b b b", -9: "one two three " * 40_000,
    } | dict(table_rows("documents", "doc_id", "text")[:30])
    frame = spark.createDataFrame([(text, i, 5) for i, text in rows.items()] * 2, "text string, doc_id long, runs int")
    got = find_periodic_runs(frame).collect()
    assert len(got) == 2 * len(rows)
    for r in got:
        words = WORD.findall(rows[r["id"]] or "")
        runs = [tuple(run) for run in r["runs"]]
        assert runs == ([(0, 120_000, 3)] if r["id"] == -9 else plain_runs(words)), r["id"]
        assert (r["n_words"], r["text"]) == (len(words), collapsed(words, runs))
    assert find_periodic_runs(frame.limit(0)).collect() == []
