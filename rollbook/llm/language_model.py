"""How probable each text is, by context-tree weighting over bytes, learned from the corpus itself.

A byte is eight binary choices. For each of them, every context of up to `depth` bytes keeps a
Krichevsky-Trofimov estimate of a one. A context's own estimate competes with those of the longer
contexts that end in it: weighted by how well each predicted the training texts, they mix into one
probability. Contexts that training texts never had leave the decision to the next shorter one.

All counts come from the distinct sequences of depth + 1 bytes, whose number grows far slower than the
corpus. The tree is a table for each depth: sums go up to the shorter contexts, and mixed estimates come
down, where a context has at most 256 longer ones. The scores of frequent sequences are sent to all
executors; texts meet the others in a join.

As a yardstick, texts are also scored by their words' frequencies alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches, stored
from rollbook.llm.words import find_words, text_groups

#: Bytes of context; a sequence of one more must fit 63 bits.
DEPTH = 5
#: Sequences, and words, with more than one in so many of all counts are sent to all executors. So there are
#: never more of them than this number (16 bytes each), and none of the others is frequent in a join.
FREQUENT_KEYS = 3_000_000
#: A task passes its counts on when it has so many.
COUNTS_AT_ONCE = 4_000_000
#: Added to each word's count, so that unknown words have a probability.
SMOOTHING = 0.1
END = b"\n"  # ends a text; no word holds it
END_WORD = 1  # the end counts as a word, too


def byte_sequences(texts: list[str | None], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end, that byte and those before it as one number; and each text's bounds.

    Words are divided by one space, with A-Z in lower case. Before a text's beginning stand ends.
    """
    plain = [b" ".join((text or "").encode().lower().split()) + END for text in texts]
    data = np.frombuffer(b"".join(END * depth + text for text in plain), np.uint8).astype(np.int64)
    keys = np.zeros(max(len(data) - depth, 0), np.int64)
    for i in range(depth + 1):
        keys = keys << 8 | data[i : i + len(keys)]
    sizes = np.array([len(text) for text in plain], np.int64)
    own = np.ones(len(keys), bool)
    stops = np.cumsum(sizes + depth)[:-1] - depth  # here begin sequences that predict the next text's padding
    for i in range(depth):
        own[stops + i] = False
    return keys[own], np.concatenate([[0], np.cumsum(sizes)])


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of each text, and one for its end; and each text's bounds."""
    words = find_words(texts, fold_case=True)
    keys = np.insert(words.hashes.view(np.int64), words.first[1:], END_WORD)
    return keys, words.first + np.arange(len(words.first))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _count(depth: int):
    """Counts of sequences (kind 0) and words (kind 1) in training texts; other texts' sequences count 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {0: [], 1: []}

        def passed_on(kind: int, least: int) -> Iterator[pa.RecordBatch]:
            if sum(len(keys) for keys, _ in held[kind]) > least:
                merged = _merged(*map(np.concatenate, zip(*held[kind], strict=True)))
                held[kind] = [merged]
                if len(merged[0]) > least // 2:
                    held[kind] = []
                    for begin in range(0, len(merged[0]), 1 << 18):
                        keys, counts = (x[begin : begin + (1 << 18)] for x in merged)
                        yield pa.RecordBatch.from_pydict({"kind": np.full(len(keys), kind, np.int32), "key": keys, "n": counts})

        for group in text_groups(batches):
            training = np.array(group.column("training").to_pylist(), bool)
            sequences, bounds = byte_sequences(group.column("text").to_pylist(), depth)
            keys, counts = _merged(sequences, np.repeat(training, np.diff(bounds)).astype(np.int64))
            held[0].append((keys, counts))
            words, bounds = word_keys(group.column("text"))
            words = words[np.repeat(training, np.diff(bounds))]
            if len(words):
                held[1].append(_merged(words, np.ones(len(words), np.int64)))
            for kind in held:
                yield from passed_on(kind, COUNTS_AT_ONCE)
        for kind in held:
            yield from passed_on(kind, 0)

    return count


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series beyond x + 6."""
    product = x
    for i in range(1, 6):
        product = product * (x + i)
    y = x + 6
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def _with_estimates(nodes: DataFrame, deepest: bool) -> DataFrame:
    """Add a node's estimate of a one, the log probability of its counts, and its own share in the mixture.

    `below` is the sum of the log probabilities that the longer contexts give to the same counts.
    """
    zeros, ones, n = F.col("zeros") + 0.5, F.col("ones") + 0.5, F.col("zeros") + F.col("ones")
    own = log_gamma(zeros) + log_gamma(ones) - math.log(math.pi) - log_gamma(n + 1.0)
    nodes = nodes.withColumn("estimate", ones / (n + 1)).withColumn("own", own)
    if deepest:
        return nodes.withColumn("weighted", F.col("own")).withColumn("share", F.lit(1.0))
    top = F.greatest("own", "below")
    both = top + F.log(F.exp(F.col("own") - top) + F.exp(F.col("below") - top))
    return nodes.withColumn("weighted", both - math.log(2)).withColumn("share", F.exp(F.col("own") - both)).drop("below")


def _bit(i: int | str) -> str:
    """SQL for bit i of a sequence's last byte."""
    return f"(shiftright(key & 255, 7 - {i}) & 1)"


def _place(i: int | str) -> str:
    """SQL for the bits before bit i, after a leading 1; they stand in the place of the last byte."""
    return f"(shiftleft(1L, {i}) + shiftright(key & 255, 8 - {i}))"


def sequence_scores(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """`key` and `score`: for each sequence in `counts` (key, n), log10 of its last byte's probability after the others.

    `n` counts a sequence in the training texts and may be 0.
    """
    # All bits of all bytes after one context are counted, and later looked up, where that context is: sequences
    # are dealt out by context, not once for each of their bits. A context has at most 256 of them.
    counts = counts.select("key", "n", F.expr("key - (key & 255)").alias("context"))
    bits = counts.repartition("context").select("context", "key", "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i")).select(
        "context", "n", F.expr(_bit("i")).alias("bit"), F.expr(_place("i")).alias("place"))
    deepest = bits.groupBy("context", "place").agg(
        F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)).alias("zeros"),
        F.sum(F.when(F.col("bit") == 1, F.col("n")).otherwise(0)).alias("ones")).select(
        (F.col("context") + F.col("place")).alias("node"), "zeros", "ones")
    levels = [stored(_with_estimates(deepest, True), "contexts")]
    for level in range(depth, 0, -1):
        shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * level) - 1)).alias("node")
        above = levels[-1].groupBy(shorter).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("below"))
        levels.append(stored(_with_estimates(above, False), "contexts"))

    # Going down, `mixed` is what the shorter contexts add, `left` the weight that they leave to longer ones,
    # and `stop` the probability of a one if no longer context is known.
    known = F.col("zeros") + F.col("ones") > 0
    mixed, left, stop = F.lit(0.0), F.lit(1.0), F.lit(0.5)
    above = None
    for level, nodes in enumerate(reversed(levels)):
        if above is not None:
            nodes = nodes.withColumn("shorter", F.col("node").bitwiseAND(F.lit((1 << 8 * level) - 1))).join(above, "shorter")
            mixed, left, stop = F.col("_mixed"), F.col("_left"), F.col("_stop")
        nodes = nodes.select(
            "node", "estimate", F.when(known, mixed + left * F.col("share") * F.col("estimate")).otherwise(stop).alias("mixed"),
            F.when(known, left * (1 - F.col("share"))).otherwise(0.0).alias("left"))
        above = nodes.select(F.col("node").alias("shorter"), F.col("mixed").alias("_mixed"), F.col("left").alias("_left"),
                             (F.col("mixed") + F.col("left") * F.col("estimate")).alias("_stop"))
    place = F.expr("shorter & 255")
    ones = above.groupBy((F.col("shorter") - place).alias("context")).agg(
        F.map_from_entries(F.collect_list(F.struct(place.alias("place"), F.col("_stop").alias("one")))).alias("ones"))
    score = " + ".join(f"log10(if({_bit(i)} = 1, ones[{_place(i)}], 1 - ones[{_place(i)}]))" for i in range(8))
    return counts.join(ones, "context").select("key", F.expr(score).alias("score"))


def _score(depth: int, tables: list):
    """Sums over each text's known keys (kind -1), and the keys that are not in the tables, with how often it has them."""
    names = ("row", "id", "kind", "key", "times", "n_known", "base_score", "score", "n_bytes", "n_tokens")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            rows = np.array(group.column("row"))
            sums, rest = [], []
            for kind, (keys, bounds) in enumerate((
                    byte_sequences(group.column("text").to_pylist(), depth), word_keys(group.column("text")))):
                known, values = (x.value for x in tables[kind])
                own, place = np.unique(keys, return_inverse=True)
                at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                found = known[at] == own if len(known) else np.zeros(len(own), bool)
                value = np.where(found, values[at], 0.0) if len(known) else np.zeros(len(own))
                sums += [np.add.reduceat(value[place], bounds[:-1]), np.add.reduceat(found[place].astype(np.int64), bounds[:-1]), np.diff(bounds)]
                missing = np.flatnonzero(~found[place])
                text = np.searchsorted(bounds, missing, "right") - 1
                pairs, times = np.unique(text * len(own) + place[missing], return_counts=True)
                rest.append((kind, rows[pairs // max(len(own), 1)], own[pairs % max(len(own), 1)], times))
            scores, _, n_bytes, base, n_known, n_tokens = sums
            size = len(rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows), group.column("id"), pa.array(np.full(size, -1, np.int32)), pa.nulls(size, pa.int64()),
                pa.nulls(size, pa.int64()), pa.array(n_known), pa.array(base), pa.array(scores), pa.array(n_bytes), pa.array(n_tokens)], names)
            for kind, of_row, keys, times in rest:
                if len(keys):
                    empty = [pa.nulls(len(keys), t) for t in (pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64())]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(of_row), pa.nulls(len(keys), pa.int64()), pa.array(np.full(len(keys), kind, np.int32)),
                        pa.array(keys), pa.array(times), *empty], names)

    return score


def _sent(table: DataFrame, value: str) -> tuple:
    """Sorted keys and their values, on all executors."""
    context = table.sparkSession.sparkContext
    rows = table.select("key", F.col(value).alias("value")).toArrow()
    keys, values = np.array(rows.column("key"), np.int64), np.array(rows.column("value"), np.float64)
    order = np.argsort(keys)
    return context.broadcast(keys[order]), context.broadcast(values[order])


def score_texts(
    documents: DataFrame, is_training: Column | str, id_column: str = "doc_id", text_column: str = "text",
    depth: int = DEPTH, frequent_keys: int = FREQUENT_KEYS,
) -> DataFrame:
    """Score every row's whole text by a model of the rows for which `is_training` holds.

    Texts are compared by their words, with A-Z in lower case and one space between them. Returns `id`,
    `n_tokens` (words and one end), `n_known` (those that training texts have), `train_tokens` (tokens of all
    training texts), `base_score` and `score` (log10 of the text's probability by word frequencies and by
    the context tree), and `bits_per_byte`, the code length that the tree gives. A null text counts as
    empty: it has only an end. Rows with the same id are scored each on its own. Without training texts,
    every byte is as likely as any other.
    """
    if not 0 < depth < 7:
        raise ValueError("a context has one to six bytes")
    bound_batches(documents.sparkSession)
    is_training = F.expr(is_training) if isinstance(is_training, str) else is_training
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                             F.coalesce(is_training, F.lit(False)).alias("training"))
    partial = texts.select("text", "training").mapInArrow(_count(depth), "kind int, key long, n long")
    counts = stored(partial.groupBy("kind", "key").agg(F.sum("n").alias("n")), "text_counts")
    words = counts.where("kind = 1")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    base = F.log10((F.col("n") + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    words = words.select("key", "n", base.alias("value"))
    sequences = counts.where("kind = 0").select("key", "n")
    sequences = stored(sequence_scores(sequences, depth).join(sequences, "key").withColumnRenamed("score", "value"), "sequence_scores")

    n_sequences = sequences.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = [F.col("n") > n / frequent_keys for n in (n_sequences, total)]
    sent = [_sent(table.where(own), "value") for table, own in zip((sequences, words), frequent, strict=True)]
    schema = ("row long, id long, kind int, key long, times long, n_known long, base_score double, score double, "
              "n_bytes long, n_tokens long")
    scored = stored(texts.select("id", "text").withColumn("row", F.monotonically_increasing_id()).mapInArrow(_score(depth, sent), schema), "text_scores")
    rest = [scored.where(F.col("kind") == kind).select("row", "key", "times").join(table.where(~own), "key", how)
            for kind, (table, own, how) in enumerate(zip((sequences, words), frequent, ("inner", "left"), strict=True))]
    unknown = math.log10(SMOOTHING / (total + SMOOTHING * (distinct + 1)))
    empty = F.lit(None)
    parts = [
        scored.where("kind = -1").select("row", "id", "n_tokens", "n_bytes", "n_known", "base_score", "score"),
        rest[0].select("row", empty.cast("long").alias("id"), empty.cast("long").alias("n_tokens"), empty.cast("long").alias("n_bytes"),
                       F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score"), (F.col("times") * F.col("value")).alias("score")),
        rest[1].select("row", empty.cast("long").alias("id"), empty.cast("long").alias("n_tokens"), empty.cast("long").alias("n_bytes"),
                       F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
                       (F.col("times") * F.coalesce("value", F.lit(unknown))).alias("base_score"), F.lit(0.0).alias("score")),
    ]
    sums = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("row").agg(
        F.max("id").alias("id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_bytes", "n_known", "base_score", "score")])
    return sums.select("id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
                       (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
