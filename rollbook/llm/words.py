"""Words and word hashes of many texts at once, as NumPy arrays over their UTF-8 bytes.

A hash of a word, a shingle or a window is 64 bits wide and depends on its words alone, so tasks
on different executors agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\x0b\x0c\r "
#: Texts are taken in groups of about so many bytes; a longer text forms a group of its own.
GROUP_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """Words of a group of texts: text i has the words `first[i]` to `first[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; no two inputs give the same output."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, GROUP_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:size], _powers["down"][:size]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run `values[start:end]`, equal for equal runs wherever they stand."""
    up, down = _power(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths * np.uint64(0xD6E8FEB86659FD93))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, fold_case: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """Words are the runs of bytes that are not separators; `fold_case` hashes A-Z as a-z."""
    data, bounds = text_bytes(texts)
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_separator[data]
    text_starts = np.zeros(len(data) + 1, bool)
    text_starts[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | text_starts[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | text_starts[1:])) + 1
    hashes = run_hashes((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data], starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within one text, and each text's bounds in them."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], counts)
    return run_hashes(words.hashes, starts, starts + size), bounds


def text_groups(
    batches: Iterator[pa.RecordBatch], column: str = "text", group_bytes: int = GROUP_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `group_bytes` of text, whatever the texts' lengths."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        begin = total = 0
        for i, size in enumerate(sizes):
            if i > begin and total + size > group_bytes:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if begin < batch.num_rows:
            yield batch.slice(begin)
