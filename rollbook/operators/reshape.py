"""Reshaping operators: unpivot, multi-valued code expansion, distinct headcounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mapped_unpivot(df: DataFrame, ids: Sequence[str], column_to_code: Sequence[tuple[str, str]],
                   code_col: str = "code", value_col: str = "count",
                   value_type: str = "long") -> DataFrame:
    """Turn mapped count columns into (code, count) rows; unmapped columns yield nothing.

    Each input row gives one output row per mapping entry, in one pass over the
    input (a single Expand node), keeping NULL values so that a later check can
    reject them instead of silently losing them.
    """
    if not column_to_code:
        raise ValueError("mapped_unpivot needs at least one mapped column")
    values = [F.col(name).cast(value_type).alias(code) for name, code in column_to_code]
    return df.unpivot(list(ids), values, code_col, value_col)


def distinct_headcount(df: DataFrame, group: Sequence[str], identity: Sequence[str],
                       out: str = "headcount") -> DataFrame:
    """Number of distinct identities per group, NULLs in the identity compared equal.

    ``countDistinct`` would skip identities containing a NULL, so this is a
    distinct followed by a grouped count; both steps aggregate map-side first,
    so a hot group never ships more than one partial row per map task.
    """
    return (df.select(*group, *identity).distinct()
              .groupBy(*group).agg(F.count(F.lit(1)).alias(out)))


def fact_union(*branches: DataFrame) -> DataFrame:
    """UNION ALL by column name; equal rows are kept (they are different people)."""
    if not branches:
        raise ValueError("fact_union needs at least one branch")
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out
