"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Two permutations give a whole signature. The first scatters the shingles over a fixed universe; the
second, shifted by one place for each coordinate, ranks them, and each coordinate keeps the least
rank. Documents that agree on a whole band of coordinates are candidates.

Documents with equal shingle sets count once from here on. A bucket is never expanded into its
pairs. First each member meets one member of the bucket, drawn anew for every band. Most copies link
up in this way, however large their group. Only members of buckets that still hold several
components are compared with each other, in blocks of bounded size, and only across components.
There the signatures rule out pairs that cannot reach the threshold; the rest is verified on the
full sets at once, so a block returns links that join components, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches, stored
from rollbook.llm.vectors import whole_runs
from rollbook.llm.words import Words, find_words, mix, run_hashes, text_groups, window_hashes
from rollbook.operators.linking import link_components

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: With these, two documents at the threshold share no band once in 5,700 times.
BANDS, BAND_ROWS = 32, 5
COORDINATES = BANDS * BAND_ROWS
UNIVERSE = 1 << 20
#: Five standard errors below the threshold: a pair that agrees on less cannot reach it.
LEAST_AGREEMENT = 93
BLOCK_ROWS = 512
RUN = ["bucket", "low_block", "high_block"]

_RANKS = np.random.default_rng(75).permutation(UNIVERSE).astype(np.uint32)
_SHIFTED = np.lib.stride_tricks.sliding_window_view(
    np.concatenate([_RANKS, _RANKS[: COORDINATES - 1]]), COORDINATES
)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least rank of the shingles for each shift of the second permutation."""
    places = (shingles * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    least = np.full(COORDINATES, UNIVERSE, np.uint32)
    for begin in range(0, len(places), 4096):
        np.minimum(least, _SHIFTED[places[begin : begin + 4096]].min(axis=0), out=least)
    return least


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a short text is one shingle."""
    shingles, bounds = window_hashes(words, SHINGLE_WORDS)
    whole = run_hashes(words.hashes, words.first[:-1], words.first[1:])
    n_words = np.diff(words.first)
    return [
        np.unique(shingles[a:b]) if b > a else whole[i : i + min(n_words[i], 1)]
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
    ]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = np.arange(BANDS, dtype=np.uint64)
    for group in text_groups(batches):
        sets = shingle_sets(find_words(group.column("text"), fold_case=True))
        signatures = np.array([signature(x) for x in sets])
        bands = mix(run_hashes(
            signatures.astype(np.uint64).ravel(),
            np.arange(0, signatures.size, BAND_ROWS),
            np.arange(0, signatures.size, BAND_ROWS) + BAND_ROWS,
        ).reshape(-1, BANDS) + numbers)
        short = ((signatures * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({
            "id": group.column("id"),
            "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
            "set_a": pa.array([int(x.sum(dtype=np.uint64).view(np.int64)) for x in sets], pa.int64()),
            "set_b": pa.array([int(mix(x).sum(dtype=np.uint64).view(np.int64)) for x in sets], pa.int64()),
            "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            "signature": pa.array([x.tobytes() for x in short], pa.binary()),
        })


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in text_groups(batches):
        sets = shingle_sets(find_words(group.column("text"), fold_case=True))
        yield pa.RecordBatch.from_pydict({
            "id": group.column("id"), "shingles": pa.array([x.tobytes() for x in sets], pa.binary()),
        })


def unpacked(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Shingle sets from their stored bytes."""
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column]


def similar(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two sorted shingle sets reach the threshold."""
    if 100 * min(len(one), len(two)) < THRESHOLD_PERCENT * max(len(one), len(two)):
        return False
    common = int((two[np.minimum(np.searchsorted(two, one), len(two) - 1)] == one).sum())
    return 100 * common >= THRESHOLD_PERCENT * (len(one) + len(two) - common)


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures agree often enough."""
    for batch in batches:
        if batch.num_rows:
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                for c in ("signature", "other_signature")
            )
            keep = (one == two).sum(axis=1) >= LEAST_AGREEMENT
            yield batch.select(["id", "other"]).filter(pa.array(keep))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold."""
    for batch in batches:
        sets = zip(*(unpacked(batch.column(n)) for n in ("shingles", "other_shingles")), strict=True)
        keep = [similar(one, two) for one, two in sets]
        yield batch.select(["id", "other"]).filter(pa.array(keep, pa.bool_()))


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join components within each run of equal (bucket, block pair)."""
    for table, bounds in whole_runs(batches, RUN):
        ids, parts, own, low, high = (
            table.column(n).to_numpy() for n in ("id", "component", "block", "low_block", "high_block")
        )
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8)
        signatures = signatures.reshape(-1, COORDINATES)
        sets, parts = unpacked(table.column("shingles")), parts.copy()
        links: list[tuple[int, int]] = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            for i in range(a, b - 1):
                after = slice(i + 1, b)
                other = parts[after] != parts[i]
                if low[a] != high[a]:
                    other &= own[after] != own[i]
                at = i + 1 + np.flatnonzero(other)
                for j in at[(signatures[at] == signatures[i]).sum(axis=1) >= LEAST_AGREEMENT]:
                    if parts[i] != parts[j] and similar(sets[i], sets[j]):
                        links.append((ids[i], ids[j]))
                        own_run = parts[a:b]
                        own_run[own_run == parts[j]] = parts[i]
        one, two = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_pydict({"id": one, "other": two})


def _sets_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Full shingle sets of the texts with these ids."""
    wanted = ids.distinct().hint("shuffle_hash")
    return stored(texts.join(wanted, "id").mapInArrow(_full_sets, "id long, shingles binary"), "near_sets")


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (id, other) whose full shingle sets reach the threshold."""
    pairs = stored(pairs.distinct(), "near_pairs")
    sets = _sets_of(pairs.select("id").unionAll(pairs.select("other")), texts)
    others = sets.select(F.col("id").alias("other"), F.col("shingles").alias("other_shingles"))
    return pairs.join(sets, "id").join(others, "other").mapInArrow(_confirmed, "id long, other long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Words are parted by ASCII white space, with A-Z lower-cased. A text of fewer words is a single
    shingle. Returns `id`, `n_shingles` and `component_id`: the smallest id that links lead to. A
    text without words, a null text and a row without an id link with nothing (component: its own
    id). Rows with the same id are one document that has the links of each.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = stored(texts.mapInArrow(
        _describe, "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"
    ), "near_signatures")
    full = described.where("n_shingles > 0 and id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(full.groupBy(same).agg(F.min("id").alias("first_id")), "near_classes")
    firsts = full.join(classes.select(*same, F.col("first_id").alias("id")), [*same, "id"]).select(
        "id", "bands", "signature").dropDuplicates(["id", "signature"])
    signatures = firsts.select("id", "signature")

    members = firsts.select("id", F.explode("bands").alias("bucket"))
    drawn = members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("id", "bucket").alias("draw"), "id")).alias("drawn"), F.count("*").alias("n")
    ).where("n > 1").select("bucket", "n", F.col("drawn.id").alias("other"))
    shared = stored(members.join(drawn, "bucket"), "near_buckets")
    met = shared.where("id != other").select(
        F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()

    def with_signatures(pairs: DataFrame) -> DataFrame:
        others = signatures.select(F.col("id").alias("other"), F.col("signature").alias("other_signature"))
        return pairs.join(signatures, "id").join(others, "other")

    stars = _verify(with_signatures(met).mapInArrow(_plausible, "id long, other long"), texts)
    found = stored(link_components(stars, "id", "other"), "near_components")

    placed = shared.select("bucket", "n", "id").join(
        found.withColumnRenamed("node", "id"), "id", "left"
    ).withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    open_buckets = stored(placed.join(mixed.select("bucket"), "bucket"), "near_open_buckets")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    dealt = (
        open_buckets.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .join(signatures, "id").join(_sets_of(open_buckets.select("id"), texts), "id")
        .withColumn("with_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("block", "with_block").alias("low_block"),
                F.greatest("block", "with_block").alias("high_block"), "block", "id", "component",
                "signature", "shingles")
    )
    late = dealt.repartition(*RUN).sortWithinPartitions(*RUN).mapInArrow(
        _compare_blocks, "id long, other long")
    edges = late.unionAll(found.select(F.col("node").alias("id"), F.col("component").alias("other")))
    components = link_components(edges, "id", "other")

    return (
        described.join(classes, same, "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("id", "n_shingles", F.coalesce("component", "first_id", "id").alias("component_id"))
    )
