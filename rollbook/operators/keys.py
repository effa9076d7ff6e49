"""Deterministic surrogate keys.

Keys are hashes of the natural key, so they do not depend on row order,
partitioning or other rows, and a rebuild gives the same keys.  Hashing
``to_json(struct(...))`` keeps the field names in the hashed text, so
('a', NULL) and (NULL, 'a') get different keys (a plain ``xxhash64`` of the
columns would not tell them apart).  Collisions are checked, never assumed away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stable_key(*cols: str | Column) -> Column:
    """64-bit key that is a function of the given column values alone."""
    return F.xxhash64(F.to_json(F.struct(*cols)))


def with_stable_key(df: DataFrame, natural_key: Sequence[str], out: str = "key") -> DataFrame:
    """Add a stable key computed from ``natural_key``."""
    return df.withColumn(out, stable_key(*natural_key))


def with_row_ids(df: DataFrame, natural_key: Sequence[str], out: str = "id") -> DataFrame:
    """Add an id that is distinct per row even for exact repeats.

    Rows are numbered within their natural key (a shuffle on the natural key,
    never a single-partition global sort) and the id hashes the natural key
    with that ordinal, so equal rows get distinct but reproducible ids.
    """
    w = Window.partitionBy(*natural_key).orderBy(*natural_key)
    ordinal = F.row_number().over(w)
    return (df.withColumn("_ordinal", ordinal)
              .withColumn(out, stable_key(*natural_key, F.col("_ordinal")))
              .drop("_ordinal"))


def key_collisions(df: DataFrame, key: str, natural_key: Sequence[str]) -> DataFrame:
    """Keys shared by two or more different natural keys (should be empty)."""
    text = F.to_json(F.struct(*natural_key))
    return (df.groupBy(key)
              .agg(F.min(text).alias("first_value"), F.max(text).alias("last_value"))
              .filter(F.col("first_value") != F.col("last_value")))


def assert_no_collisions(df: DataFrame, key: str, natural_key: Sequence[str]) -> None:
    """Raise if two different natural keys hash to the same key."""
    bad = key_collisions(df, key, natural_key).limit(1).collect()
    if bad:
        raise ValueError(f"key collision on {key}: {bad[0].asDict()}")
