"""Near-duplicate vectors by randomised binary codes with correction factors.

A random rotation makes the signs of a vector's components a code of one bit each. The code's own
inner product with the vector is stored as a correction factor; with it, the product of the code and
another vector estimates the cosine without bias, with an error bound that narrows as the cosine
nears 1. Only pairs whose upper bound reaches the threshold are computed from the vectors themselves.

Candidates share the first bits of the code under one of several rotations. The number of bits grows
with the logarithm of the number of vectors, so that unrelated vectors stay few in a bucket, and the
number of rotations follows from the wanted recall. Equal vectors count once, with their number.
A bucket is compared in blocks of bounded size, which return counts of links and one edge for each
vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches, stored
from rollbook.llm.vectors import matrix, rotation, usable_vectors, whole_runs
from rollbook.operators.linking import link_components

THRESHOLD = 0.95
#: Chance that a pair right at the threshold meets in a bucket.
RECALL = 0.995
#: Vectors that a bucket of unrelated ones holds on average.
BUCKET_VECTORS = 8
#: Standard errors that the confidence bound allows an estimate to be off.
CONFIDENCE = 5.0
BLOCK_ROWS = 1024
RUN = ["bucket", "low_block", "high_block"]


def bucket_plan(n_vectors: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Bits for each bucket, and how many rotations give the recall at the threshold."""
    bits = max(1, math.ceil(math.log2(max(n_vectors, 2) / BUCKET_VECTORS)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log1p(-agree)))


def _deal(bits: int, tables: int):
    weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                vectors = matrix(own.column("vector")).astype(np.float64)
                turns = -(-bits // size)
                buckets = np.empty((len(vectors), tables), np.uint64)
                for table in range(tables):
                    turned = np.hstack([vectors @ rotation(int(size), 1 + table * turns + t) for t in range(turns)])
                    code = ((turned[:, :bits] > 0) * weights).sum(axis=1, dtype=np.uint64)
                    buckets[:, table] = (code * np.uint64(tables) + np.uint64(table)) * np.uint64(65536) + np.uint64(size % 65536)
                yield own.append_column(
                    "buckets", pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64()))
                )

    return deal


def plausible_pairs(vectors: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of unit vectors may reach the threshold, by code estimates and their bounds."""
    size = vectors.shape[1]
    turned = vectors @ rotation(size)
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factors = (codes * turned).sum(axis=1)
    estimates = (turned @ codes.T) / factors
    spread = np.sqrt(np.maximum(1 - factors**2, 0) / max(size - 1, 1)) / factors
    return estimates >= threshold - CONFIDENCE * spread * math.sqrt(1 - threshold**2)


def _link(threshold: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, RUN):
            sizes = table.column("size").to_numpy()
            low, high, own, number = (table.column(n).to_numpy() for n in ("low_block", "high_block", "block", "table"))
            keys = table.column("key").to_numpy()
            out: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if b - a < 2:
                    continue
                rows = table.slice(a, b - a)
                vectors = matrix(rows.column("vector")).astype(np.float64)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                may = plausible_pairs(vectors, threshold)
                may |= may.T
                if low[a] != high[a]:
                    may &= own[a:b, None] != own[None, a:b]
                one, two = np.nonzero(np.triu(may, 1))
                exact = np.concatenate([np.zeros(0)] + [
                    np.einsum("ij,ij->i", vectors[one[i : i + 65536]], vectors[two[i : i + 65536]])
                    for i in range(0, len(one), 65536)
                ])
                one, two = one[exact >= threshold], two[exact >= threshold]
                if not len(one):
                    continue
                labels = np.arange(b - a)
                while True:
                    least = np.minimum(labels[one], labels[two])
                    before = labels.copy()
                    np.minimum.at(labels, one, least)
                    np.minimum.at(labels, two, least)
                    labels = labels[labels]
                    if (labels == before).all():
                        break
                buckets = matrix(rows.column("buckets"))[:, : number[a]]
                new = np.ones(len(one), bool)
                for column in buckets.T:
                    new &= column[one] != column[two]
                counts = np.bincount(one[new], sizes[a:b][two[new]], b - a)
                counts += np.bincount(two[new], sizes[a:b][one[new]], b - a)
                linked = np.unique(np.concatenate([one, two]))
                out.append((keys[a:b][linked], counts[linked].astype(np.int64), keys[a:b][labels[linked]]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["key", "n", "hub"]
                )

    return link


def vector_duplicates(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """Link vectors whose cosine reaches the threshold; group what links connect.

    Returns `id`, `n_links` (other rows linked directly, copies included) and `component_id`, the
    smallest id that links lead to. No link is below the threshold. Vectors that cannot be compared
    link with nothing, and vectors of different length never link. Each row is a vector of its own,
    also where ids repeat; a null id counts as a row but never names a component.
    """
    spark = table.sparkSession
    bound_batches(spark)
    rows, usable = usable_vectors(table, id_column, vector_column)
    classes = stored(
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("size"))
        .withColumn("key", F.xxhash64("vector", "first_id")), "vector_classes")
    bits, tables = bucket_plan(classes.count(), threshold)
    dealt = stored(classes.select("key", "size", "vector").mapInArrow(
        _deal(bits, tables), "key long, size long, vector array<float>, buckets array<long>"), "vector_buckets")
    members = dealt.select("key", F.posexplode("buckets").alias("table", "bucket"))
    full = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    met = (
        members.join(full, "bucket").join(dealt, "key")
        .withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
        .withColumn("with_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("block", "with_block").alias("low_block"),
                F.greatest("block", "with_block").alias("high_block"),
                "table", "block", "key", "size", "vector", "buckets")
    )
    links = stored(met.repartition(*RUN).sortWithinPartitions(*RUN).mapInArrow(
        _link(threshold), "key long, n long, hub long"), "vector_links")
    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    parts = link_components(links, "key", "hub").withColumnRenamed("node", "key")
    named = parts.join(classes.select("key", "first_id"), "key")
    groups = named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    found = (
        classes.join(counts, "key", "left").join(groups.select("key", "component_id"), "key", "left")
        .select("vector", F.col("size"), "n", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    linked = rows.where(usable).join(found, "vector").select(
        "id", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"), "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionAll(alone)
