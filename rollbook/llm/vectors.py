"""Vectors in Spark tables as NumPy matrices, and sorted rows as whole runs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, Column]:
    """`id` and `vector` of every row, and whether a vector can be compared.

    It cannot if it is null, empty or zero, or holds a null, NaN or infinite component.
    """
    rows = table.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows, F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a float32 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@lru_cache(maxsize=64)
def rotation(size: int, number: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same in every worker."""
    draws = np.random.default_rng([size, number]).standard_normal((size, size))
    q, r = np.linalg.qr(draws)
    return q * np.sign(np.diag(r))


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole runs of rows with equal keys, and the runs' bounds in them.

    The rows must come sorted by the keys. No more is kept than a batch and the run it ends in.
    """
    kept: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows, bool)
        changes[0] = last is not None and last != tuple(c[0] for c in columns)
        for c in columns:
            changes[1:] |= c[1:] != c[:-1]
        last = tuple(c[-1] for c in columns)
        at = np.flatnonzero(changes)
        if len(at):
            yield _with_bounds(pa.Table.from_batches([*kept, batch.slice(0, at[-1])]), keys)
            kept, batch = [], batch.slice(at[-1])
        kept.append(batch)
    if kept:
        yield _with_bounds(pa.Table.from_batches(kept), keys)


def _with_bounds(table: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    changes = np.zeros(max(len(table) - 1, 0), bool)
    for k in keys:
        changes |= np.diff(table.column(k).to_numpy()) != 0
    return table, np.concatenate([[0], np.flatnonzero(changes) + 1, [len(table)]])
