"""Small lookup tables that shape a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bounded_collect(df: DataFrame, max_rows: int) -> list:
    """Collect a small lookup table (such as a column mapping) to build a plan.

    Fails instead of pulling an unexpectedly large table to the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table exceeds {max_rows} rows; refusing to collect it")
    return rows
