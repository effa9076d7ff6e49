"""Integrity checks that return their violations as DataFrames.

Each check is one declarative pass (an aggregate or an anti-join), so running
all of them before publishing a build costs a few scans, not a row-by-row loop.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, column_name, violations) for each column holding NULLs."""
    counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols])
    return (counts.unpivot([], [F.col(c) for c in cols], "column_name", "violations")
                  .filter(F.col("violations") > 0)
                  .select(F.lit(table_name).alias("table_name"), "column_name",
                          F.col("violations").cast("long").alias("violations")))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with their number of occurrences."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1))


def check_foreign_key(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose key has no dimension row (NULL keys count as orphans)."""
    return fact.join(dim.select(F.col(dim_key).alias("_dim_key")).distinct(),
                     F.col(fact_key) == F.col("_dim_key"), "left_anti")


def check_max_length(df: DataFrame, widths: Mapping[str, int], table_name: str,
                     measure: Callable[[str], Column] = F.col) -> DataFrame:
    """(table_name, column_name, violations, example) for text longer than its width.

    Length counts Unicode characters of what ``measure`` makes of a column, such as the
    trimmed text; ``example`` is the smallest offending value as it stands.
    """
    aggs = []
    for c, w in widths.items():
        too_long = F.length(measure(c)) > w
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.sum(too_long.cast("long")).alias("violations"),
            F.min(F.when(too_long, F.col(c))).alias("example")).alias(c))
    return (df.agg(*aggs)
              .select(F.inline(F.array(*[F.col(c) for c in widths])))
              .filter(F.col("violations") > 0)
              .select(F.lit(table_name).alias("table_name"), "column_name",
                      "violations", "example"))


def fact_integrity_counts(fact: DataFrame, not_null: Sequence[str],
                          foreign_keys: Sequence[tuple[str, DataFrame, str]]) -> dict[str, int]:
    """Row count, NULLs per required column and orphans per foreign key of a fact, from a
    single pass over it.

    ``foreign_keys`` holds (fact_key, dimension, dim_key); a NULL fact key counts as an
    orphan, as in ``check_foreign_key``.  Each dimension's distinct keys are left-joined
    (a small dimension is broadcast by Spark's size check), so the fact is read once however
    many checks run.  Keys of the result: ``rows``, ``null:<column>``, ``orphan:<fact_key>``.
    """
    df = fact
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(F.col(c).isNull().cast("long")).alias(f"null:{c}") for c in not_null]
    for i, (key, dim, dim_key) in enumerate(foreign_keys):
        ids = dim.select(F.col(dim_key).alias(f"_fk_key{i}"),
                         F.lit(True).alias(f"_fk_hit{i}")).distinct()
        df = df.join(ids, F.col(key) == F.col(f"_fk_key{i}"), "left")
        aggs.append(F.sum(F.col(f"_fk_hit{i}").isNull().cast("long")).alias(f"orphan:{key}"))
    row = df.agg(*aggs).collect()[0]
    return {k: int(v or 0) for k, v in row.asDict().items()}


def repeated_rows(df: DataFrame, out: str = "copies") -> DataFrame:
    """Whole rows that occur more than once, each one time, with their number of occurrences.

    A row can only be repeated if its hash is.  So hashes are counted first, which takes far less
    memory than the rows themselves; rows that share one are then compared in full.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    # Shuffled again, so that Spark knows how few they are and can split a row with very many copies.
    shared = shared.select("_hash").repartition("_hash")
    return (hashed.join(shared, "_hash", "left_semi")
            .groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out)).filter(F.col(out) > 1))


def count_repeats(df: DataFrame, out: str = "repeats") -> DataFrame:
    """One row with the number of whole rows that repeat another one: all rows minus distinct rows."""
    return repeated_rows(df, "_n").agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias(out))
