"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.warehouse import run_dir

BATCH_BYTES = 8 << 20


def stored(table: DataFrame, kind: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps read the files, not the plan, so a lost executor costs no earlier work.
    """
    path = run_dir(table.sparkSession, f"corpus/{kind}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes that a Python worker gets at a time, unless the session sets its own limit."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name).rstrip("b") == str(2**31 - 1):
        spark.conf.set(name, str(BATCH_BYTES))
