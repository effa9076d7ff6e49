"""Vector search and near-duplicate vectors against brute force."""

import numpy as np

from rollbook.llm import queries
from rollbook.llm.vector_duplicates import vector_duplicates
from rollbook.llm.vector_search import nearest_neighbours
from tests.llm.support import least_reachable, table_rows

VECTORS = "embedding array<float>, vec_id long, list string, bucket string"
NAN, INF = float("nan"), float("inf")


def vectors_frame(spark, rows):
    """Vectors with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(v, i, "x", "y") for i, v in rows], VECTORS)


def usable(rows):
    return [(i, np.array(v, float)) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and np.any(np.array(v, float) != 0)]


def distances(rows, query, own):
    return sorted((float(np.sqrt(((own - v) ** 2).sum())), i) for i, v in rows if i != query)


def test_search_recall_and_exact_scores_on_the_table(spark, sf001):
    rows = usable(table_rows("embeddings", "vec_id", "embedding"))
    found = {}
    for r in queries.nearest_vectors(spark, sf001).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    assert set(found) == {i for i, _ in rows if i % 100 == 0}
    hits = total = 0
    for query, own in rows:
        if query in found:
            expected = distances(rows, query, own)
            by_id = {i: d for d, i in expected}
            got = sorted(found[query])
            assert [rank for rank, _, _ in got] == list(range(1, 11))
            assert got == sorted(got, key=lambda x: (x[1], x[2]))
            assert all(abs(by_id[i] - score) < 1e-9 for _, score, i in got)
            hits += len({i for _, _, i in got} & {i for _, i in expected[:10]})
            total += 10
    assert hits >= 0.95 * total


def test_small_tables_return_every_candidate(spark):
    draws = np.random.default_rng(3).standard_normal((12, 8)).astype(np.float32)
    for size in (2, 10, 12):
        rows = [(i, v.tolist()) for i, v in enumerate(draws[:size])]
        got = nearest_neighbours(vectors_frame(spark, rows), "vec_id = 0").collect()
        expected = distances([(i, np.array(v)) for i, v in rows], 0, np.array(rows[0][1]))[:10]
        assert [r["id"] for r in sorted(got, key=lambda r: r["rank"])] == [i for _, i in expected]


def test_search_among_many_copies_of_one_vector(spark):
    draws = np.random.default_rng(4).standard_normal((200, 8)).astype(np.float32)
    rows = [(i, (draws[0] if i % 2 else draws[i // 2]).tolist()) for i in range(400)]
    got = nearest_neighbours(vectors_frame(spark, rows), "vec_id % 50 = 0").collect()
    hits = 0
    for query in range(0, 400, 50):
        near = distances([(i, np.array(v)) for i, v in rows], query, np.array(rows[query][1]))[:10]
        hits += len({r["id"] for r in got if r["query_id"] == query} & {i for _, i in near})
    assert hits >= 0.95 * 80


def test_search_on_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [NAN, 1.0]),
            (6, [INF, 1.0]), (7, [None, 1.0]), (None, [1.0, 0.0]), (8, [1.0, 0.0]), (9, [1.0, 2.0, 3.0]), (10, [])]
    got = nearest_neighbours(vectors_frame(spark, rows), "vec_id = 0", n=3).collect()
    assert [(r["rank"], r["id"], round(r["score"], 6)) for r in sorted(got, key=lambda r: r["rank"])] == [
        (1, 1, 0.0), (2, 8, 0.0), (3, 2, 1.414214)]
    assert nearest_neighbours(vectors_frame(spark, []), "vec_id = 0").collect() == []


def test_duplicates_match_brute_force_on_the_table(spark, sf001):
    every = table_rows("embeddings", "vec_id", "embedding")
    rows = usable(every)
    matrix = np.array([v for _, v in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    one, two = np.nonzero(np.triu(matrix @ matrix.T >= 0.95, 1))
    links = [(rows[a][0], rows[b][0]) for a, b in zip(one, two, strict=True)]
    parts = least_reachable([i for i, _ in every], links)
    counts = dict.fromkeys(parts, 0)
    for pair in links:
        for i in pair:
            counts[i] += 1
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in queries.near_duplicate_vectors(spark, sf001).collect()}
    assert set(got) == set(parts)
    assert all(got[i][0] <= counts[i] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.97 * 2 * len(links)
    assert sum(got[i][1] == parts[i] for i in got) >= 0.99 * len(got)


def test_duplicates_find_planted_near_copies(spark):
    random = np.random.default_rng(5)
    base = random.standard_normal((150, 64))
    rows = [(i, base[i].astype(np.float32).tolist()) for i in range(150)]
    for i in range(300):  # made-up near copies, with a cosine of about 0.97 to their original
        copy = base[i % 100] + 0.25 * random.standard_normal(64)
        rows.append((150 + i, copy.astype(np.float32).tolist()))
    matrix = np.array([v for _, v in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    links = list(zip(*(x.tolist() for x in np.nonzero(np.triu(matrix @ matrix.T >= 0.95, 1))), strict=True))
    assert len(links) > 250
    parts = least_reachable([i for i, _ in rows], links)
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_duplicates(vectors_frame(spark, rows)).collect()}
    counts = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert all(got[i][0] <= counts[i] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.95 * counts.sum()
    assert sum(got[i][1] == parts[i] for i in got) >= 0.95 * len(got)


def test_duplicates_on_odd_rows(spark):
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.0]), (4, [2.0, 0.0]), (6, [0.0, 1.0]), (7, None), (8, [0.0, 0.0]),
            (9, [NAN, 1.0]), (10, [1.0, None]), (11, [1.0, 0.0, 0.0]), (12, [INF, 0.0])]
    got = vector_duplicates(vectors_frame(spark, rows)).collect()
    linked = {3: (2, 3), 4: (2, 3), 5: (2, 3)}
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in got} == {i: linked.get(i, (0, i)) for i, _ in rows}
    assert vector_duplicates(vectors_frame(spark, [])).collect() == []
