"""How the tokens of two vocabularies line up over the same text, and which of them go together.

Where tokens of both vocabularies end at the same byte, the text falls into groups: the least stretches
that both can express in whole tokens. Two tokens are linked where their bytes overlap.

A long text is cut into byte ranges that different tasks encode. Each vocabulary has its own places
where a cut changes no token, so the two cuts of a range differ, and tokens at its edges may lack
their partners. A range therefore gives a fragment: an open beginning, closed groups and an open end.
Fragments compose: the open end of one and the open beginning of the next are lined up anew. As this is
associative, a text of any length is put together by a tree of such steps.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.byte_pair import compiled_codec, compiled_ids
from rollbook.llm.stored import bound_batches, stored
from rollbook.llm.words import text_groups

PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
#: Texts of more characters are cut into ranges of so many, which tasks encode on their own.
RANGE_CHARACTERS = 60_000
#: So many neighbouring fragments are composed at once.
FRAGMENTS_AT_ONCE = 8
#: At most so many of the most frequent links are sent to all executors; the others are joined by shuffles.
FREQUENT_LINKS = 500_000

#: A byte-level piece ends after a Latin letter before a sign, a digit or white space; ...
BYTE_LEVEL_CUT = re.compile(r"[A-Za-z](?=[\x00-@\[-`{-~])")
#: ... a word piece before a single space.
WORD_PIECE_CUT = re.compile(r"\S(?= \S)")


def piece_vocabulary_path(folder: str | None = None) -> str:
    """The word-piece vocabulary in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY_FILE)


class Vocabularies:
    """Both encoders, with each token's bytes, and its decimal id followed by a separator."""

    def __init__(self, byte_level: str, pieces: str):
        self.byte_level = byte_level
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece goes beyond a word, so texts cannot be cut at spaces")
        self.words = [
            [compiled_codec(byte_level).decode_single_token_bytes(i) for i in range(compiled_codec(byte_level).n_vocab)],
            [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
             for i, name in enumerate(names)],
        ]
        self.sizes = [np.array([len(word) for word in words]) for words in self.words]
        numbers = [str(i) for i in range(max(map(len, self.words)))]
        self.listed = np.array([n + end for end in ",|;" for n in numbers], object)

    def encode(self, side: int, text: str) -> np.ndarray:
        """Ids of a text that begins with a space."""
        ids = self.pieces.encode(text[1:], num_threads=1) if side else compiled_ids(self.byte_level, text)
        return np.array(ids, np.int64)


@lru_cache(maxsize=2)
def vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    """Both encoders, read once in each worker."""
    return Vocabularies(byte_level, pieces)


@dataclass
class Tokens:
    """Neighbouring tokens of both vocabularies: their ids, and the bytes of the text at which they end."""

    ids: list[np.ndarray]
    ends: list[np.ndarray]

    def part(self, after: int, upto: int) -> Tokens:
        """The tokens that end after one byte and up to another."""
        bounds = [np.searchsorted(ends, [after, upto], "right") for ends in self.ends]
        return Tokens(*([x[a:b] for x, (a, b) in zip(own, bounds, strict=True)] for own in (self.ids, self.ends)))

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*([np.concatenate(pair) for pair in zip(a, b, strict=True)]
                        for a, b in ((self.ids, other.ids), (self.ends, other.ends))))


@dataclass
class Fragment:
    """A byte range: the tokens up to its first common end, its closed groups, and the tokens after its last one.

    `links` has a number for each linked pair of tokens. Without a common end, all tokens are in `head`,
    and `is_open` says so.
    """

    head: Tokens
    groups: str
    n_groups: int
    links: np.ndarray
    tail: Tokens
    is_open: bool


def no_tokens() -> Tokens:
    nothing = np.zeros(0, np.int64)
    return Tokens([nothing, nothing], [nothing, nothing])


def close(tokens: Tokens, own: Vocabularies) -> tuple[str, int, np.ndarray]:
    """Groups, their number, and links of tokens that begin and end at common bytes."""
    (a, b), (a_ends, b_ends) = tokens.ids, tokens.ends
    if not len(a):
        return "", 0, np.zeros(0, np.int64)
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    until_a, until_b = (np.searchsorted(ends, common, "right") for ends in (a_ends, b_ends))
    # A group lists its tokens of the first vocabulary, and then those of the second.
    size = len(own.listed) // 3
    order = np.empty(len(a) + len(b), np.int64)
    place_a = np.arange(len(a)) + np.repeat(np.concatenate([[0], until_b[:-1]]), np.diff(until_a, prepend=0))
    order[place_a] = a
    order[place_a[until_a - 1]] += size
    place_b = np.arange(len(b)) + np.repeat(until_a, np.diff(until_b, prepend=0))
    order[place_b] = b
    order[place_b[until_b - 1]] += 2 * size
    # Between two neighbouring ends lies one token of each, and each overlapping pair lies there once.
    ends = np.union1d(a_ends, b_ends)
    links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
    return "".join(own.listed[order].tolist())[:-1], len(common), links


def fragment(tokens: Tokens, own: Vocabularies) -> Fragment:
    """The fragment of one range's tokens."""
    common = np.intersect1d(*tokens.ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens, "", 0, np.zeros(0, np.int64), no_tokens(), True)
    first, last, end = int(common[0]), int(common[-1]), 1 << 62
    return Fragment(tokens.part(-1, first), *close(tokens.part(first, last), own), tokens.part(last, end), False)


def compose(one: Fragment, other: Fragment, own: Vocabularies) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if one.is_open:
        joined = fragment(one.head + other.head, own)
        if other.is_open:
            return joined
        # The other's head ends at a common byte, so nothing of the joined one is left open there.
        one = joined
        middle = ("", 0, np.zeros(0, np.int64))
    elif other.is_open:
        joined = fragment(one.tail + other.head, own)
        if joined.is_open:
            return Fragment(one.head, one.groups, one.n_groups, one.links, joined.head, False)
        middle = close(joined.head, own)
        other = joined
    else:
        middle = close(one.tail + other.head, own)
    groups = [one.groups, middle[0], other.groups]
    return Fragment(
        one.head, ";".join(filter(None, groups)), one.n_groups + middle[1] + other.n_groups,
        np.concatenate([one.links, middle[2], other.links]), other.tail, False,
    )


def cut_places(text: str, cut: re.Pattern, size: int) -> list[int]:
    """Where to cut a text: at the first possible place in each range of `size` characters, and at its end."""
    places = [0]
    for begin in range(size, len(text), size):
        found = cut.search(text, begin, begin + size)
        places.append(found.end() if found else places[-1])
    return [*places, len(text)]


FRAGMENT_TYPE = pa.schema([
    ("row", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("counts", pa.list_(pa.int64())),
    ("head", pa.list_(pa.list_(pa.int64()))), ("groups", pa.string()), ("n_groups", pa.int64()),
    ("links", pa.list_(pa.int64())), ("tail", pa.list_(pa.list_(pa.int64()))), ("is_open", pa.bool_()),
])
FRAGMENT_COLUMNS = (
    "row long, part long, whole boolean, counts array<long>, head array<array<long>>, groups string, n_groups long, "
    "links array<long>, tail array<array<long>>, is_open boolean"
)
ALIGNED_COLUMNS = "id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"


def _row(row: int, part: int, whole: bool, counts: list[int], made: Fragment) -> dict:
    return {
        "row": row, "part": part, "whole": whole, "counts": counts, "head": [*made.head.ids, *made.head.ends],
        "groups": made.groups, "n_groups": made.n_groups, "links": made.links,
        "tail": [*made.tail.ids, *made.tail.ends], "is_open": made.is_open,
    }


def _fragment_of(row: dict) -> Fragment:
    head, tail = (Tokens(x[:2], x[2:]) for x in ([np.array(y, np.int64) for y in row[n]] for n in ("head", "tail")))
    return Fragment(head, row["groups"], row["n_groups"], np.array(row["links"], np.int64), tail, row["is_open"])


def _encode_range(own: Vocabularies, texts: list[str], begins: list[int]) -> tuple[Tokens, bool]:
    """Tokens of both vocabularies' cuts of one range, and whether their bytes are those of the texts."""
    ids = [own.encode(side, text) if text else np.zeros(0, np.int64) for side, text in enumerate(texts)]
    same = all(b"".join(map(own.words[side].__getitem__, ids[side].tolist())) == text.encode() for side, text in enumerate(texts))
    return Tokens(ids, [begins[side] + np.cumsum(own.sizes[side][ids[side]]) for side in (0, 1)]), same


def _aligned(number: int | None, counts: list[int], made: Fragment | None, own: Vocabularies) -> dict:
    """The result for one text; without a fragment, it has no tokens."""
    if made is None:
        return dict(zip(("id", "n_a", "n_b", "n_groups", "groups", "links", "times"), (number, 0, 0, 0, "", [], []), strict=True))
    groups, n_groups, links = close(made.head, own)  # a text begins and ends at common bytes
    links, times = np.unique(np.concatenate([links, made.links]), return_counts=True)
    return {
        "id": number, "n_a": counts[0], "n_b": counts[1], "n_groups": n_groups + made.n_groups,
        "groups": ";".join(filter(None, [groups, made.groups])), "links": links, "times": times.astype(np.int32),
    }


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[f.name] for r in rows], f.type) for f in schema], schema=schema)


ALIGNED_TYPE = pa.schema([
    ("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
    ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int32())),
])


def _align_short(paths: tuple[str, str]):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabularies(*paths)
        for group in text_groups(batches):
            rows = []
            for number, text in zip(group.column("id").to_pylist(), group.column("text").to_pylist(), strict=True):
                made, counts = None, [0, 0]
                if text:
                    tokens, same = _encode_range(own, [" " + text] * 2, [0, 0])
                    if same:
                        made, counts = fragment(tokens, own), [len(ids) for ids in tokens.ids]
                rows.append(_aligned(number, counts, made, own))
            yield _batch(rows, ALIGNED_TYPE)

    return align


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            for row, text in zip(group.column("row").to_pylist(), group.column("text").to_pylist(), strict=True):
                text = " " + text
                sides = [cut_places(text, pattern, size) for pattern in (BYTE_LEVEL_CUT, WORD_PIECE_CUT)]
                begins = [0, 0]
                for part in range(len(sides[0]) - 1):
                    texts = [text[places[part] : places[part + 1]] for places in sides]
                    yield pa.RecordBatch.from_pydict({"row": [row], "part": [part], "texts": [texts], "begins": [begins]})
                    begins = [begin + len(own.encode()) for begin, own in zip(begins, texts, strict=True)]

    return cut


def _encode_ranges(paths: tuple[str, str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabularies(*paths)
        for batch in batches:
            for r in batch.to_pylist():
                tokens, same = _encode_range(own, r["texts"], r["begins"])
                yield _batch([_row(r["row"], r["part"], same, [len(x) for x in tokens.ids], fragment(tokens, own))], FRAGMENT_TYPE)

    return encode


def _compose(paths: tuple[str, str]):
    def composed(table: pa.Table) -> pa.Table:
        own = vocabularies(*paths)
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        made = reduce(lambda a, b: compose(a, b, own), map(_fragment_of, rows))
        counts = [sum(r["counts"][side] for r in rows) for side in (0, 1)]
        whole = all(r["whole"] for r in rows)
        part = rows[0]["part"] // FRAGMENTS_AT_ONCE
        return pa.Table.from_batches([_batch([_row(rows[0]["row"], part, whole, counts, made)], FRAGMENT_TYPE)])

    return composed


def _finish(paths: tuple[str, str]):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabularies(*paths)
        for batch in batches:
            for r in batch.to_pylist():
                yield _batch([_aligned(r["id"], r["counts"], _fragment_of(r) if r["whole"] else None, own)], ALIGNED_TYPE)

    return finish


def align_tokens(
    documents: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text",
    range_characters: int = RANGE_CHARACTERS,
) -> DataFrame:
    """Line up the tokens that a byte-level vocabulary (a) and a word-piece vocabulary (b) give each text.

    Both encode the text after a space. Returns `id`, the numbers of tokens `n_a` and `n_b`, `n_groups`,
    `groups` ('a1,a2|b1;a3|b2,b3': ids in order), and for each pair of linked ids a number in `links`
    (see `link_counts`) and in `times` how often it is linked. A null or empty text, and one that a
    vocabulary cannot give back byte by byte, has no tokens: zeros and empty values. Rows with the same
    id are aligned each on its own.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    paths = (byte_level, pieces)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    is_long = F.coalesce(F.length("text") > range_characters, F.lit(False))
    short = texts.where(~is_long).mapInArrow(_align_short(paths), ALIGNED_COLUMNS)
    long = stored(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    longest = long.agg(F.max(F.length("text"))).first()[0]
    if longest is None:
        return short
    ranges = long.select("row", "text").mapInArrow(_cut(range_characters), "row long, part long, texts array<string>, begins array<long>")
    parts = stored(ranges.repartition("row", "part").mapInArrow(_encode_ranges(paths), FRAGMENT_COLUMNS), "fragments")
    left = -(-(longest + 1) // range_characters)
    while left > 1:
        parts = stored(parts.groupBy("row", F.floor(F.col("part") / FRAGMENTS_AT_ONCE)).applyInArrow(
            _compose(paths), FRAGMENT_COLUMNS), "fragments")
        left = -(-left // FRAGMENTS_AT_ONCE)
    return short.unionByName(parts.join(long.select("row", "id"), "row").mapInArrow(_finish(paths), ALIGNED_COLUMNS))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many rows of `align_tokens` hold each link: `link`, its ids `a` and `b`, `n`, and whether no other b has more with a."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = stored(counts.withColumn("a", F.shiftright("link", 32)), "link_counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select(
        "link", "a", F.col("link").bitwiseAND(F.lit((1 << 32) - 1)).alias("b"), "n", (F.col("n") == F.col("most")).alias("is_best"))


def weigh_links(aligned: DataFrame, frequent_links: int = FREQUENT_LINKS) -> DataFrame:
    """For each row, how many links it has (`n_links`), how many are their a's best (`n_best`), and the sum of their counts.

    `aligned` is a stored result of `align_tokens` with a `row` number besides; a row without links is
    missing. A link held by more than one in `frequent_links` of all rows' links counts as frequent, so no
    more than `frequent_links` are. These are sent to all executors. The others are joined by shuffles,
    where none of them has many rows.
    """
    counts = stored(link_counts(aligned).select("link", "n", "is_best"), "weighed_links")
    held = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > held / frequent_links
    pairs = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("p")).select("row", F.col("p.links").alias("link"), "p.times")
    near = pairs.join(F.broadcast(counts.where(frequent)), "link", "left")
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    found = near.where("n is not null").groupBy("row").agg(*sums)
    rest = near.where("n is null").drop("n", "is_best").join(counts.where(~frequent).hint("shuffle_hash"), "link").groupBy("row").agg(*sums)
    return found.unionByName(rest).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
