"""Declared constraints of a set of tables, and one pass over each table that counts what breaks them.

Parquet files enforce none of what a relational schema would.  A table's ``Constraints`` declare it,
and ``broken_constraints`` finds every row that breaks it, whether before a build is published or in
tables stored long ago.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Constraints:
    """What a table promises about its columns.

    ``types`` are Spark type names; ``not_null`` columns always have a value; ``max_length`` counts
    characters; no two rows share all values of ``unique``; ``references`` columns hold an ``id`` of
    the table named.  In a table with a unique key, only its columns may be references.
    """

    types: Mapping[str, str] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.unique and not set(self.references) <= set(self.unique):
            raise ValueError("references must be columns of the unique key")


def wrong_types(table: DataFrame, constraints: Constraints) -> list[str]:
    """Columns that are missing or have another type than declared."""
    found = {f.name: f.dataType.simpleString() for f in table.schema}
    return [c for c, declared in constraints.types.items() if found.get(c) != declared]


def _broken(name: str, constraints: Constraints, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The broken constraints of one table, from one read of it.

    Rows are first counted by the key columns, so that the joins to the referenced tables see one row
    for each combination of keys, however many rows share it.
    """
    table = tables[name]
    bad_types = wrong_types(table, constraints)
    usable = set(table.columns)
    per_row = [(c, "not_null", F.col(c).isNull()) for c in constraints.not_null if c in usable]
    per_row += [(c, "too_long", F.length(c) > n) for c, n in constraints.max_length.items() if c in usable]
    keys = [k for k in constraints.unique or constraints.references if k in usable]
    groups = table.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *[F.count_if(broken).alias(f"_{i}") for i, (_, _, broken) in enumerate(per_row)])
    counts = [(c, rule, F.sum(f"_{i}")) for i, (c, rule, _) in enumerate(per_row)]
    counts += [(c, "wrong_type", F.sum("_rows")) for c in bad_types]
    if constraints.unique and len(keys) == len(constraints.unique):
        counts.append((keys[-1], "unique", F.sum(F.when(F.col("_rows") > 1, F.col("_rows")))))
    for column, other in constraints.references.items():
        if column in usable:
            ids = tables[other].select(F.col("id").alias(f"_id_{column}")).distinct()
            groups = groups.join(ids, F.col(column) == F.col(f"_id_{column}"), "left")
            counts.append((column, "foreign_key", F.sum(F.when(F.col(f"_id_{column}").isNull(), F.col("_rows")))))
    found = [F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), n.cast("long").alias("violations"))
             for c, rule, n in counts]
    return (groups.agg(F.array(*found).alias("found")).select(F.lit(name).alias("table_name"), F.inline("found"))
                  .where("violations > 0"))


def broken_constraints(tables: Mapping[str, DataFrame], declared: Mapping[str, Constraints]) -> DataFrame:
    """(table_name, column_name, rule, violations) for each constraint that rows break.

    The rules are 'not_null', 'too_long', 'unique' (all rows of a repeated key count, under its last
    column), 'foreign_key' (a NULL key refers to nothing) and 'wrong_type' (all rows count; also for a
    column that is missing).
    """
    return reduce(DataFrame.unionByName, [_broken(name, c, tables) for name, c in declared.items()])
