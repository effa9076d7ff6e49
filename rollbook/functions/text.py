"""Text conforming expressions.

Source systems disagree on case and padding.  Identity and code columns are
conformed once at ingest (right-trimmed, upper-cased) so that every later
comparison is a plain byte comparison that Spark can hash and push down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\r\f\v"


def conform_code(col: Column | str) -> Column:
    """Right-trim spaces and upper-case (Unicode); NULL stays NULL, blank becomes ''."""
    return F.upper(F.rtrim(_col(col)))


def trim_label(col: Column | str) -> Column:
    """Remove surrounding white space from a label such as a school year."""
    return F.btrim(_col(col), F.lit(WHITE_SPACE))


def district_key(col: Column | str) -> Column:
    """Grouping key for district names: case-insensitive, trailing spaces ignored."""
    return F.lower(F.rtrim(_col(col)))


def parse_school_code(col: Column | str) -> Column:
    """Parse a spreadsheet-exported building code into a bigint.

    Spreadsheets force numbers to text with a leading ``=`` and optional
    enclosing quotes, so ``="02345"``, ``=2345``, ``002345`` and ``2345`` all
    denote building 2345.  One leading ``=`` is removed, then one pair of
    enclosing double quotes; what remains must be a base-10 integer that fits a
    bigint, padded with any number of zeros, else the result is NULL (callers
    quarantine such rows).
    """
    c = _col(col)
    no_eq = F.regexp_replace(c, r"^=", "")
    unquoted = F.regexp_replace(no_eq, r'^"(.*)"$', "$1")
    return F.when(unquoted.rlike(r"^[+-]?[0-9]+$"), unquoted.try_cast("bigint"))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
