"""Removal of passages that an earlier document already has, by relative Lempel-Ziv parsing.

The reference is the corpus itself. Its index holds, for each window of words that may occur in
two documents, the first place where the window stands: the smallest document id, then the
smallest position. Spark deals the index out in blocks by the windows' hash, so every document
meets every block that can hold one of its windows, and no other. A document is then parsed
greedily: a factor goes on as long as the next window stands one word further in the same
reference document. Where a factor breaks off, the window across its boundary has an entry of its
own, so a passage pieced together from several references loses no word.

Only windows that can match are indexed. A window's anchor is the smallest hash among its shorter
word runs, so equal windows have equal anchors; an anchor that a single document has rules out all
of its windows. Anchors and windows are counted with partial aggregation: a passage that a third of
all documents share costs one row for each map task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import Words, find_words, run_hashes, text_groups, window_hashes

#: Words in the runs among which a window's anchor is chosen.
ANCHOR_WORDS = 10

FACTOR_TYPE = "array<struct<start:int,length:int,ref_id:bigint,ref_start:int>>"


def _windows_and_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, bounds = window_hashes(words, size)
    run = min(ANCHOR_WORDS, size)
    starts = np.arange(max(len(words.hashes) - run + 1, 0))
    smallest = run_hashes(words.hashes, starts, starts + run)
    width, wanted = 1, size - run + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:]) if step < len(smallest) else smallest[:0]
        width += step
    counts = np.diff(bounds)
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], counts)
    return hashes, smallest[at], bounds


def _anchors(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches, "body"):
            _, anchors, bounds = _windows_and_anchors(find_words(group.column("body")), size)
            own = [np.unique(anchors[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            ids = group.column("id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids, [len(x) for x in own]), pa.int64()),
                    pa.array(np.concatenate(own).view(np.int64)),
                ],
                ["id", "anchor"],
            )

    return find


def _shared_windows(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches, "body"):
            hashes, anchors, bounds = _windows_and_anchors(find_words(group.column("body")), size)
            ids = group.column("id").to_numpy(zero_copy_only=False)

            def among(column: str) -> np.ndarray:
                """Windows whose anchor is in their document's list."""
                listed = group.column(column)
                return np.concatenate([np.zeros(0, bool)] + [
                    np.isin(anchors[a:b], listed[i].values.to_numpy().view(np.uint64))
                    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
                ])

            at = np.flatnonzero(among("anchors"))
            document = np.searchsorted(bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[at].view(np.int64)),
                    pa.array(ids[document], pa.int64()),
                    pa.array((at - bounds[document]).astype(np.int32)),
                    pa.array(among("later_anchors")[at]),
                ],
                ["window", "id", "start", "is_later"],
            )

    return find


def greedy_factors(
    found: np.ndarray, ref_ids: np.ndarray, ref_starts: np.ndarray, size: int
) -> list[dict]:
    """Factors of one document from its windows at `found` and where each stands elsewhere."""
    if not len(found):
        return []
    goes_on = (
        (np.diff(found) == 1) & (np.diff(ref_ids) == 0) & (np.diff(ref_starts) == 1)
    )
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    last = np.concatenate([first[1:], [len(found)]]) - 1
    return [
        {
            "start": int(found[a]),
            "length": int(found[b] - found[a]) + size,
            "ref_id": int(ref_ids[a]),
            "ref_start": int(ref_starts[a]),
        }
        for a, b in zip(first, last, strict=True)
    ]


def _parse(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches, "body"):
            words = find_words(group.column("body"))
            hashes, bounds = window_hashes(words, size)
            texts, removed, factors = [], [], []
            text_ends = np.cumsum([len((t.as_py() or "").encode()) for t in group.column("body")])
            for i, matches in enumerate(group.column("matches")):
                own: list[dict] = []
                text = group.column("body")[i].as_py()
                gone = np.zeros(words.first[i + 1] - words.first[i], bool)
                if matches.is_valid and len(matches.values):
                    rows = matches.values
                    known = rows.field("window").to_numpy().view(np.uint64)
                    order = np.argsort(known)
                    known = known[order]
                    mine = hashes[bounds[i] : bounds[i + 1]]
                    at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
                    found = np.flatnonzero(known[at] == mine)
                    rank = order[at[found]]
                    own = greedy_factors(
                        found,
                        rows.field("ref_id").to_numpy()[rank],
                        rows.field("ref_start").to_numpy()[rank],
                        size,
                    )
                    for factor in own:
                        gone[factor["start"] : factor["start"] + factor["length"]] = True
                if gone.any():
                    starts = words.starts[words.first[i] : words.first[i + 1]]
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    stops = np.append(starts, text_ends[i])
                    begin = text_ends[i - 1] if i else 0
                    kept = []
                    for a, b in edges.reshape(-1, 2):
                        kept.append(words.data[begin : stops[a]].tobytes())
                        begin = stops[b]
                    kept.append(words.data[begin : text_ends[i]].tobytes())
                    text = b"".join(kept).decode()
                texts.append(text)
                removed.append(int(gone.sum()))
                factors.append(own)
            out = {
                name: group.column(name)
                for name in group.schema.names
                if name not in ("body", "matches")
            }
            out["text"] = pa.array(texts, pa.string())
            out["n_words"] = pa.array(np.diff(words.first), pa.int64())
            out["n_removed"] = pa.array(removed, pa.int64())
            out["factors"] = pa.array(
                factors,
                pa.list_(
                    pa.struct(
                        [
                            ("start", pa.int32()),
                            ("length", pa.int32()),
                            ("ref_id", pa.int64()),
                            ("ref_start", pa.int32()),
                        ]
                    )
                ),
            )
            yield pa.RecordBatch.from_pydict(out)

    return cut


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = 50
) -> DataFrame:
    """Cut from each text the words of every window that a document with a smaller id also has.

    A window is `window_words` consecutive words of one document; words are parted by ASCII white
    space and compared as they stand. Windows are judged on the texts as given, not on what is left.

    Returns `id`, `text` (what is left, with its own white space), `n_words` (before the cut),
    `n_removed` and `factors`: where each repeated passage starts, its length, and the document and
    word where it stands first. A null text has no words and stays null. A row without an id keeps
    its text and serves no other as reference. Rows with the same id never cut one another.
    """
    given = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("body")
    )
    known = given.where("id is not null")
    anchors = known.mapInArrow(_anchors(window_words), "id long, anchor long")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("id").alias("least"), F.max("id").alias("most"))
        .where("least < most")
        .select("anchor", "least")
    )
    by_document = anchors.join(shared, "anchor").groupBy("id").agg(
        F.collect_list("anchor").alias("anchors"),
        F.collect_list(F.when(F.col("least") < F.col("id"), F.col("anchor"))).alias("later_anchors"),
    )
    windows = known.join(by_document, "id").mapInArrow(
        _shared_windows(window_words), "window long, id long, start int, is_later boolean"
    )
    index = (
        windows.groupBy("window")
        .agg(F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("most"))
        .where("first.id < most")
        .select("window", F.col("first.id").alias("ref_id"), F.col("first.start").alias("ref_start"))
    )
    matches = (
        windows.where("is_later").select("window", "id")  # no smaller id has the anchors of the others
        .join(index, "window")
        .where("ref_id < id")
        .groupBy("id")
        .agg(F.collect_list(F.struct("window", "ref_id", "ref_start")).alias("matches"))
    )
    # Both joins of the known texts deal them out by id, so Spark shuffles them once.
    without_id = given.where("id is null").withColumn("matches", F.lit(None).cast(matches.schema["matches"].dataType))
    return known.join(matches, "id", "left").unionAll(without_id).mapInArrow(
        _parse(window_words),
        f"id long, text string, n_words long, n_removed long, factors {FACTOR_TYPE}",
    )
