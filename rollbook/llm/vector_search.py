"""Approximate nearest neighbours with an adaptive scan of dimensions.

Vectors are dealt into lists around centroids. Within a probed list they are rotated at random and
compared with the queries one block of columns at a time. After each block a hypothesis test
scales the partial distance up to all dimensions; if it is too large for the query's bound, the pair
is abandoned. The nearest lists that together hold enough vectors are scanned first and give the
query's bound. Of the others, a query probes each list whose ball around its centroid reaches into
that bound, so lists are left out only if they cannot hold a nearer vector. What survives is measured
on the original vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches, stored
from rollbook.llm.vectors import matrix, rotation, usable_vectors, whole_runs

#: Centroids are fitted on about so many vectors, drawn by their hash; every vector is indexed.
SAMPLE_VECTORS = 20_000
#: Larger tables have longer lists, which are scanned in blocks.
MOST_LISTS = 4096
COLUMN_BLOCK = 16
#: Standard errors by which a partial distance must miss the bound before a pair is abandoned.
SIGNIFICANCE = 2.5
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512
RUN = ["list", "vector_block", "query_block"]


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids of k-means over distinct vectors; an empty list keeps its last centroid."""
    centroids = sample[np.random.default_rng(lists).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        near = list_distances(sample, centroids).argmin(axis=1)
        counts = np.bincount(near, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, sample)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def list_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Distances of the vectors from all centroids."""
    squares = (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
    return np.sqrt(np.maximum(squares, 0))


def _place(centroids: np.ndarray):
    """Add the nearest `list` of each vector, and how far `away` its centroid is."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = list_distances(matrix(batch.column("vector")).astype(np.float64), centroids)
                yield batch.append_column("list", pa.array(away.argmin(axis=1), pa.int32())).append_column(
                    "away", pa.array(away.min(axis=1)))

    return place


def first_lists(away: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """For each query, which of the lists are the nearest that together hold more than `n` vectors."""
    order = away.argsort(axis=1, kind="stable")
    before = np.cumsum(counts[order], axis=1) - counts[order]
    chosen = np.zeros(away.shape, bool)
    np.put_along_axis(chosen, order, before <= n, axis=1)
    return chosen


def _probe(centroids: np.ndarray, numbers: np.ndarray, counts: np.ndarray, radii: np.ndarray, n: int, first: bool):
    """Add the `lists` that each query scans first, or else those that its bound then leaves."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = list_distances(matrix(batch.column("vector")).astype(np.float64), centroids)
                chosen = first_lists(away, counts, n)
                if not first:
                    reach = np.sqrt(batch.column("bound").to_numpy())[:, None]
                    chosen = ~chosen & (away - radii <= reach * (1 + 1e-9) + 1e-6)
                yield batch.append_column("lists", pa.array([numbers[c] for c in chosen], pa.list_(pa.int32())))

    return probe


def scan(queries: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that no test abandons; `bounds` are squared distances."""
    size = vectors.shape[1]
    one, two = (x @ rotation(size) for x in (queries, vectors))
    first = slice(0, COLUMN_BLOCK)
    partial = (one[:, first] ** 2).sum(axis=1)[:, None] + (two[:, first] ** 2).sum(axis=1) - 2 * one[:, first] @ two[:, first].T
    done = min(COLUMN_BLOCK, size)

    def limit(seen: int) -> np.ndarray:
        return bounds * (seen / size) * (1 + (SIGNIFICANCE / math.sqrt(seen) if seen < size else 1e-9)) ** 2

    q, v = np.nonzero(partial <= limit(done)[:, None] + 1e-12)
    partial = partial[q, v]
    while done < size:
        block = slice(done, done + COLUMN_BLOCK)
        partial += ((one[q, block] - two[v, block]) ** 2).sum(axis=1)
        done = min(done + COLUMN_BLOCK, size)
        keep = partial <= limit(done)[q] + 1e-12
        q, v, partial = q[keep], v[keep], partial[keep]
    return q, v


def _search(n: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_runs(batches, RUN):
            asks = table.column("is_query").to_numpy()
            ids = table.column("id").to_numpy()
            limits = table.column("bound").to_numpy()
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                ask = asks[a:b]
                if ask.all() or not ask.any():
                    continue
                vectors = matrix(table.column("vector").slice(a, b - a)).astype(np.float64)
                own, others = ids[a:b][ask], ids[a:b][~ask]
                queries, vectors = vectors[ask], vectors[~ask]
                q, v = scan(queries, vectors, limits[a:b][ask])
                q, v = q[own[q] != others[v]], v[own[q] != others[v]]
                score = np.sqrt(np.concatenate([np.zeros(0)] + [
                    ((queries[q[i : i + 65536]] - vectors[v[i : i + 65536]]) ** 2).sum(axis=1)
                    for i in range(0, len(q), 65536)
                ]))
                order = np.lexsort((others[v], score, q))
                q, v, score = q[order], v[order], score[order]
                first = np.searchsorted(q, q)
                best = np.arange(len(q)) - first < n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[q[best]]), pa.array(others[v[best]]), pa.array(score[best])],
                    ["query_id", "id", "score"],
                )

    return search


def nearest_neighbours(
    table: DataFrame, is_query: str, n: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The `n` nearest vectors found for each row for which the SQL condition `is_query` holds.

    Returns `query_id`, `rank` (from 1), `id` and `score`, the Euclidean distance; ties go to the
    smaller id. Rows with the query's own id are no candidates, nor are rows without an id or
    vectors that cannot be compared. Vectors must have the length that most of the sample has;
    others take no part. A query with fewer than `n` candidates gets all of them. An empty table gives
    no rows.
    """
    spark = table.sparkSession
    bound_batches(spark)
    asked = table.select("*", F.coalesce(F.expr(is_query), F.lit(False)).alias("_asked"))
    rows, usable = usable_vectors(asked, id_column, vector_column)
    rows = asked.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"), "_asked"
    ).withColumnRenamed("_asked", "asked").where(usable & F.col("id").isNotNull())
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").limit(1).collect()
    found_schema = "query_id long, id long, score double"
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    size, total = lengths[0]["size"], lengths[0]["n"]
    rows = rows.where(F.size("vector") == size)
    share = min(1.0, SAMPLE_VECTORS / total)
    drawn = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 20)) < math.ceil(share * (1 << 20))
    sample = np.array([r["vector"] for r in rows.where(drawn).select("vector").limit(2 * SAMPLE_VECTORS).collect()], np.float64)
    sample = np.unique(sample, axis=0)
    centroids = fit_centroids(sample, min(len(sample), MOST_LISTS, math.ceil(math.sqrt(total))))

    placed = stored(rows.mapInArrow(
        _place(centroids), "id long, vector array<float>, asked boolean, list int, away double"), "vector_lists")
    filled = placed.groupBy("list").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("list").collect()
    numbers, counts, radii = (np.array([r[k] for r in filled]) for k in ("list", "n", "radius"))
    queries = placed.where("asked").select("id", "vector", F.lit(float("inf")).alias("bound"))

    def probing(asking: DataFrame, first: bool) -> DataFrame:
        """A row for each query (id, vector, bound) and `list` that it scans."""
        probe = _probe(centroids[numbers], numbers.astype(np.int32), counts, radii, n, first)
        return asking.mapInArrow(probe, "id long, vector array<float>, bound double, lists array<int>").select(
            "id", "vector", "bound", F.explode("lists").alias("list"))

    def search(wanted: DataFrame) -> DataFrame:
        """Scan the lists that the rows (id, vector, bound, list) of `wanted` name."""
        counts = F.broadcast(  # a row for each list
            placed.groupBy("list").agg(F.count("*").alias("n_vectors"))
            .join(wanted.groupBy("list").agg(F.count("*").alias("n_queries")), "list"))
        vector_blocks = F.ceil(F.col("n_vectors") / BLOCK_VECTORS).cast("int")
        query_blocks = F.ceil(F.col("n_queries") / BLOCK_QUERIES).cast("int")
        own, every = (lambda b: F.pmod(F.xxhash64("id"), b).cast("int")), (lambda b: F.explode(F.sequence(F.lit(0), b - 1)))
        names = [*RUN, "is_query", "id", "vector", "bound"]
        one = placed.join(counts, "list").withColumn("vector_block", own(vector_blocks)).withColumn(
            "query_block", every(query_blocks)).withColumn("is_query", F.lit(False)).withColumn("bound", F.lit(0.0))
        two = wanted.join(counts, "list").withColumn("query_block", own(query_blocks)).withColumn(
            "vector_block", every(vector_blocks)).withColumn("is_query", F.lit(True))
        met = one.select(names).unionAll(two.select(names))
        return met.repartition(*RUN).sortWithinPartitions(*RUN).mapInArrow(_search(n), found_schema)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = stored(best(search(probing(queries, True))).select("query_id", "id", "score"), "near_vectors")
    bounds = near.groupBy("query_id").agg(
        F.when(F.count("*") >= n, F.max("score") * F.max("score")).otherwise(float("inf")).alias("found"))
    bounded = queries.join(bounds, queries["id"] == bounds["query_id"], "left").select(
        "id", "vector", F.coalesce("found", "bound").alias("bound"))
    return best(near.unionAll(search(probing(bounded, False)))).select("query_id", "rank", "id", "score")
