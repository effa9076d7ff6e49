"""Best-fit packing of documents into sequences of fixed length, planned on counts.

Only the number of pieces of each length reaches the driver: at most as many rows as a sequence has
tokens, for any corpus. Best fit over these counts gives runs of slots, each a range of ranks within
a length. Pieces then take their slots by a join on their rank, so no task sees a whole length, even
if a third of all pieces share it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.byte_pair import compiled_ids
from rollbook.llm.stored import bound_batches, stored
from rollbook.llm.words import text_groups

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2

SLOT_TYPE = (
    "length int, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"
)


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over the number of pieces of each length.

    Each slot run says: the pieces of `length` with ranks from `first_rank` to before `end_rank` go
    into sequences from `first_sequence` on, `per_sequence` in each, beginning at `first_offset`.
    Sequences with equal room are handled together. A sequence takes as many pieces of one length as
    fit, as it has the least room that suffices until then.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    slots = []
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            left = min((r for r in room if r >= length), default=None)
            if left is None:
                left, wanted = size, -(-(end - rank) // (size // length))
                room[left] = [(opened, wanted)]
                opened += wanted
            first, n = room[left].pop()
            if not room[left]:
                del room[left]
            each = left // length
            full = min(n, (end - rank) // each)
            for begin, taken, per in ((first, full, each), (first + full, min(n - full, 1), (end - rank) - full * each)):
                if taken and per:
                    slots.append((length, rank, rank + taken * per, begin, per, size - left))
                    rank += taken * per
                    room.setdefault(left - per * length, []).append((begin, taken))
                    first, n = begin + taken, n - taken
            if n:
                room.setdefault(left, []).append((first, n))
        room.pop(0, None)
    return slots


def _pieces(path: str, size: int, end: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            rows: dict[str, list] = {n: [] for n in ("id", "piece", "start", "length", "ids_crc32", "ids")}
            for number, text in zip(group.column("id").to_pylist(), group.column("text").to_pylist(), strict=True):
                ids = np.array([*compiled_ids(path, text or "", special=True), end], "<u4")
                begin, stop = 0, (len(ids) - 1) % size + 1
                for piece in range(-(-len(ids) // size)):
                    own = ids[begin:stop]
                    for name, value in zip(rows, (number, piece, begin, len(own), zlib.crc32(own.tobytes()), own), strict=True):
                        rows[name].append(value)
                    begin, stop = stop, stop + size
            out = {n: pa.array(rows[n], pa.int64()) for n in ("id", "start", "length", "ids_crc32")}
            out["piece"] = pa.array(rows["piece"], pa.int32())
            if with_ids:
                out["ids"] = pa.array(rows["ids"], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(out)

    return cut


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_of_text: int = END_OF_TEXT,
    with_ids: bool = True,
) -> DataFrame:
    """Place every document's tokens, ended by `end_of_text`, in as few sequences as best fit finds.

    Only a document longer than a sequence is cut; all its pieces but the first fill a sequence. A
    null text counts as empty and gives one token. Rows with the same id are packed each on its own.
    Returns `id`, `piece`, `start` (tokens of the document before it), `length`, `ids_crc32`,
    `sequence_id` and `offset`, and with `with_ids` the token `ids`. An empty table gives no rows.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, start long, length long, ids_crc32 long, piece int" + ", ids array<int>" * with_ids
    pieces = stored(
        texts.mapInArrow(_pieces(vocabulary, sequence_tokens, end_of_text, with_ids), schema), "pieces"
    )

    # Ranks within a length are counted in shares of it, so that a frequent length takes many tasks.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shares)))
    counts = stored(dealt.groupBy("length", "share").agg(F.count("*").alias("n")), "piece_counts")
    before = counts.withColumn(
        "before",
        F.sum("n").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("length", "share", F.coalesce("before", F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(totals, sequence_tokens), SLOT_TYPE)

    order = Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32")
    ranked = (
        dealt.withColumn("place", F.row_number().over(order) - 1)
        .join(before, ["length", "share"])
        .withColumn("rank", F.col("before") + F.col("place"))
    )
    step = F.col("rank") - F.col("first_rank")
    within = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return (
        ranked.join(F.broadcast(slots.withColumnRenamed("length", "slot_length")),
                    (F.col("length") == F.col("slot_length")) & within)
        .select(
            "id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + F.pmod(step, F.col("per_sequence")) * F.col("length")).alias("offset"),
            *["ids"] * with_ids,
        )
    )
