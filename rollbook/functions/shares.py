"""Exact shares and ratios.

A share is a count divided by a separately stored total (categories are not
additive: a person may report several races or none), rounded half up to two
places.  Dividing in floating point or in a fixed-scale decimal and then
rounding again can round twice and land on the wrong side of a tie once totals
grow into the millions, so the rounded share is computed with integer
arithmetic: ``round(n / d, 2) = sign * ((200|n| + |d|) div 2|d|) / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARE_TYPE = "decimal(12,2)"


def rounded_share(count: Column | str, total: Column | str) -> Column:
    """count / total rounded half up (away from zero) to two places, as decimal(12,2).

    NULL when either side is NULL or the total is 0.
    """
    n = _col(count).cast("long")
    d = _col(total).cast("long")
    abs_d = F.abs(d)
    scaled = F.call_function(
        "div", F.abs(n) * 200 + abs_d, F.when(abs_d != 0, abs_d * 2)
    )
    signed = scaled * F.signum(n).cast("long") * F.signum(d).cast("long")
    return (signed.cast("decimal(20,0)") / F.lit(100)).cast(SHARE_TYPE)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded double ratio; NULL when the denominator is NULL or 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def role_total(role: Column | str, teacher_total: Column | str, student_total: Column | str,
               teacher_role: str = "Teacher") -> Column:
    """Pick the teacher total for the teacher role and the student total otherwise."""
    return F.when(_col(role) == teacher_role, _col(teacher_total)).otherwise(_col(student_total))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
