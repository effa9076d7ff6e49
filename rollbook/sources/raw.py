"""Reading raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, name: str) -> str:
    """Location of a raw table under a source folder (one parquet dataset per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; extra source columns are ignored."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))

