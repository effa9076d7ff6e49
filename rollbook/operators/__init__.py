"""Schema-agnostic DataFrame operators; column names are arguments."""

from rollbook.operators.checks import (
    check_foreign_key,
    check_max_length,
    check_not_null,
    check_unique,
)
from rollbook.operators.keys import (
    assert_no_collisions,
    key_collisions,
    stable_key,
    with_row_ids,
    with_stable_key,
)
from rollbook.operators.lookup import bounded_collect
from rollbook.operators.reshape import (
    distinct_headcount,
    fact_union,
    mapped_unpivot,
)
from rollbook.operators.upsert import column_upsert

__all__ = [
    "assert_no_collisions", "bounded_collect", "check_foreign_key",
    "check_max_length", "check_not_null", "check_unique", "column_upsert",
    "distinct_headcount",
    "fact_union", "key_collisions", "mapped_unpivot", "stable_key", "with_row_ids",
    "with_stable_key",
]
