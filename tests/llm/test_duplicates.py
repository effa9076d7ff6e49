"""Repeated passages and near duplicates against brute force, on odd rows and a whole table."""

import hashlib

import pytest

from rollbook.llm import queries
from rollbook.llm.near_duplicates import near_duplicates
from rollbook.llm.repeats import remove_repeated_passages
from tests.llm.support import WORD, removed_words, similar_documents, table_rows

DOCUMENTS = "text string, doc_id long, id string, window string"


def documents_frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(text, i, "x", "y") for i, text in rows], DOCUMENTS)


def counted(begin, end):
    return " ".join(f"w{i}" for i in range(begin, end))


def test_repeated_passages_match_brute_force_on_odd_rows(spark):
    rows = [
        (1, counted(0, 30)), (2, "x " + counted(5, 20) + "\ty"), (3, None), (4, ""), (5, "  \n "),
        (6, counted(0, 10) + " " + counted(20, 30)),  # pieced together from two places
        (7, "a " * 40), (8, "a " * 25 + "b"), (9, counted(0, 30)), (10, "é " * 9 + counted(12, 22)),
        (11, counted(0, 4000) + " " + counted(0, 30)),
    ]
    expected = removed_words(rows, 8)
    got = remove_repeated_passages(documents_frame(spark, rows), window_words=8).collect()
    assert {r["id"]: (r["n_words"], r["n_removed"], " ".join(WORD.findall(r["text"] or ""))) for r in got} == expected
    by_id = {r["id"]: r for r in got}
    assert by_id[3]["text"] is None
    assert by_id[1]["text"] == rows[0][1]
    assert [tuple(f) for f in by_id[2]["factors"]] == [(1, 15, 1, 5)]


def test_repeated_passages_keep_rows_without_or_with_equal_ids(spark):
    rows = [(None, counted(0, 20)), (1, counted(0, 20)), (1, counted(0, 20)), (2, counted(0, 20))]
    got = remove_repeated_passages(documents_frame(spark, rows), window_words=8).collect()
    assert sorted((r["id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 20)]


def test_repeated_passages_match_brute_force_on_the_table(spark, sf001):
    expected = {
        i: (n, gone, hashlib.sha256(kept.encode()).hexdigest())
        for i, (n, gone, kept) in removed_words(table_rows("documents", "doc_id", "text"), 50).items()
    }
    assert sum(gone > 0 for _, gone, _ in expected.values()) > 10
    got = queries.repeated_passages(spark, sf001).collect()
    assert {r[0]: tuple(r[1:4]) for r in got} == expected


def test_near_duplicates_match_brute_force_on_the_table(spark, sf001):
    expected = similar_documents(table_rows("documents", "doc_id", "text"))
    assert sum(part != i for i, (_, part) in expected.items()) > 10
    got = queries.near_duplicate_groups(spark, sf001).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_on_odd_rows(spark):
    long = counted(0, 200)
    rows = [
        (1, long), (2, long.upper()), (3, long + " end"), (4, None), (5, ""), (6, "one two"), (7, "One  two"),
        (8, "one"), (9, counted(0, 100)), (10, " \t"),
    ]
    got = near_duplicates(documents_frame(spark, rows)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == similar_documents(rows)


def test_near_duplicates_link_a_chain_in_a_large_group(spark):
    # Each text differs a little from the next, so the ends are only linked through the others.
    rows = [(i, counted(4 * i, 4 * i + 120)) for i in range(60)] + [(100 + i, counted(0, 120)) for i in range(700)]
    got = near_duplicates(documents_frame(spark, rows)).collect()
    assert {r["component_id"] for r in got} == {0}


@pytest.mark.parametrize("operator", [remove_repeated_passages, near_duplicates])
def test_empty_table(spark, operator):
    assert operator(documents_frame(spark, [])).collect() == []
