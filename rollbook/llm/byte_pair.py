"""Byte-pair encoding and decoding with a published vocabulary.

A text is cut into pieces by the vocabulary's split pattern, and each piece is merged on its own.
Its symbols form a doubly linked list; a priority queue holds the merge rank of each neighbouring
pair. The best pair is merged, its new neighbours are queued, and entries whose symbols have changed
since are skipped. Pieces repeat, so each worker remembers a bounded number of those met last.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches
from rollbook.llm.words import text_groups

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Published split pattern of byte-level vocabularies: contractions, letters, numbers, the rest, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_PIECES = 300_000
LONG_SPACE = 50_000


def splitter() -> Callable[[str], list[str]]:
    """A function that cuts a text by the split pattern.

    Python's own `re` does it faster, but counts numerals that are no decimal digits as letters, and
    four control characters as white space; texts that hold one of these, or characters beyond the
    basic plane, take the full pattern.
    """
    full = regex.compile(SPLIT_PATTERN).findall
    plain = re.compile(
        r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
    ).findall
    numerals = [chr(c) for c in range(1 << 16) if unicodedata.category(chr(c)) in ("Nl", "No")]
    unusual = re.compile("[\x1c-\x1f" + "".join(numerals) + "]").search
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: full(text) if unusual(text) or beyond(text) else plain(text)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class BytePairCodec(dict):
    """Encoder and decoder; as a mapping, it gives the ids of a piece and remembers them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        characters = byte_characters()
        back = {c: b for b, c in characters.items()}
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.of_byte = [ids[characters[b]] for b in range(256)]
        self.width = 1 + max(ids.values())
        self.ranks = {ids[a] * self.width + ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.older: dict[str, tuple[int, ...]] = {}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.words = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, number in ids.items():
            self.words[number] = bytes(back[c] for c in token)
        for token, number in self.special.items():
            self.words[number] = token.encode()
        self.pieces = splitter()
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece. A queue entry is a rank and the left symbol's place, as one number."""
        symbols = [self.of_byte[b] for b in piece]
        end, width, rank_of = len(symbols), self.width, self.ranks.get
        queue = []
        for i in range(end - 1):
            rank = rank_of(symbols[i] * width + symbols[i + 1])
            if rank is not None:
                queue.append(rank << 32 | i)
        heapq.heapify(queue)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), 1 << 32)
            j = after[i]
            if j >= end or symbols[i] < 0 or rank_of(symbols[i] * width + symbols[j]) != rank:
                continue
            merged = self.merged[rank]
            symbols[i], symbols[j] = merged, -1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                rank = rank_of(merged * width + symbols[k])
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = rank_of(symbols[h] * width + merged)
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | h)
        return tuple([s for s in symbols if s >= 0])

    def __missing__(self, piece: str) -> tuple[int, ...]:
        found = self.older.get(piece) or self.merge(piece.encode())
        if len(self) >= REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; a special token's own string gives that token."""
        parts = self.specials.split(text) if self.special else [text]
        return np.concatenate([
            np.array([self.special[part]], np.int32) if i % 2
            else np.fromiter(chain.from_iterable(map(self.__getitem__, self.pieces(part))), np.int32)
            for i, part in enumerate(parts)
        ])

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.words.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, read once in each worker."""
    return BytePairCodec(path)


@lru_cache(maxsize=2)
def compiled_codec(path: str) -> tiktoken.Encoding:
    """The same vocabulary in a compiled encoder, for jobs that only need the ids."""
    own = BytePairCodec(path)  # not kept
    special = own.special
    ranks = {word: number for number, word in enumerate(own.words) if number not in special.values()}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def compiled_ids(path: str, text: str, special: bool = False) -> list[int]:
    """Ids of a text from the compiled encoder; with `special`, a special token's own string gives that token.

    Very long runs of white space exhaust the compiled encoder's stack, so texts that hold one take the
    library's own codec.
    """
    if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        own = codec(path)
        return (own.encode(text) if special else np.fromiter(chain.from_iterable(map(own.__getitem__, own.pieces(text))), np.int32)).tolist()
    encoder = compiled_codec(path)
    return encoder.encode(text, allowed_special="all") if special else encoder.encode_ordinary(text)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for group in text_groups(batches):
            ids = [own.encode(text or "") for text in group.column("text").to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [group.column("id"), pa.ListArray.from_arrays(bounds, np.concatenate(ids))], ["id", "ids"]
            )

    return encode


def _decode(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            texts = [
                own.decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column("ids")
            ]
            rest = {n: batch.column(n) for n in batch.schema.names}
            yield pa.RecordBatch.from_pydict(rest | {"text": pa.array(texts, pa.string())})

    return decode


def encode_texts(
    documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`id` and `ids` (array of int) of every whole text; a null or empty text has no ids.

    `vocabulary` is the path of the vocabulary file, which each machine must have.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_encode(vocabulary), "id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add `text` to rows of `id` and `ids`; null ids give a null text."""
    return encoded.select("id", "ids").mapInArrow(_decode(vocabulary), "id long, ids array<int>, text string")
