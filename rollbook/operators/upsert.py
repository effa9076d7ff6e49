"""Column-wise upsert of one measure set into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                  columns: Sequence[str], order_by: str | Column | None = None) -> DataFrame:
    """Insert new keys and, for existing keys, overwrite only ``columns``.

    * A matched key takes the update's values for ``columns`` (even NULL: the
      match marker decides, not ``coalesce``); other target columns are kept.
    * An unmatched update inserts a row with the other target columns NULL.
    * Unmatched target rows stay as they are.
    * Repeated update keys: with ``order_by`` the row with the largest order
      value wins; without it the plan raises an error when it meets one.

    The updates are collapsed per key with a partial aggregate, then one full
    outer join on ``keys`` merges both sides.
    """
    keys = list(keys)
    columns = list(columns)
    if order_by is not None:
        order = F.col(order_by) if isinstance(order_by, str) else order_by
        collapsed = updates.groupBy(*keys).agg(
            *[F.max_by(c, order).alias(c) for c in columns],
            F.lit(True).alias("_matched"))
    else:
        collapsed = (updates.groupBy(*keys)
                     .agg(F.count(F.lit(1)).alias("_n"),
                          *[F.first(c).alias(c) for c in columns])
                     .withColumn("_matched", F.when(
                         F.col("_n") > 1,
                         F.raise_error(F.lit("column_upsert: repeated update key; "
                                             "pass order_by to pick a winner")))
                         .otherwise(F.lit(True)))
                     .drop("_n"))
    t = target.alias("t")
    u = collapsed.alias("u")
    joined = t.join(u, keys, "full")
    out = []
    target_cols = [c for c in target.columns if c not in keys]
    for c in target_cols:
        if c in columns:
            out.append(F.when(F.col("u._matched"), F.col(f"u.{c}"))
                       .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    for c in columns:
        if c not in target_cols:
            out.append(F.col(f"u.{c}").alias(c))
    return joined.select(*keys, *out)
