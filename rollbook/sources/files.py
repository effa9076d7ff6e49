"""Loading delimited text extracts, plain or gzip-compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollbook.sources.export import _NO_VALUE


def delimited_import(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     sep: str = ",", infer_types: bool = False) -> DataFrame:
    """Load delimited text files that start with a header row.

    With ``schema`` the columns get the declared types (extra file columns
    after the declared ones are ignored); without it every column is a
    string unless ``infer_types`` asks Spark to infer types from the data.
    Quoted fields may hold the separator, doubled quotes and line breaks;
    values are not trimmed; an empty unquoted field is NULL and a quoted
    empty field is ''.
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("multiLine", "true").option("quote", '"').option("escape", '"')
              .option("nullValue", _NO_VALUE)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def compressed_load(spark: SparkSession, path: str, schema: T.StructType,
                    sep: str = ",") -> DataFrame:
    """Restore a raw table from gzip-compressed delimited files (a folder or a glob).

    Gzip is not splittable, so each file is read by one task: extracts should
    be delivered as many moderate files, which Spark then reads in parallel.
    Timestamps are read from ISO text with up to microsecond precision.
    """
    return (spark.read.schema(schema).option("header", "true").option("sep", sep)
            .option("multiLine", "true").option("quote", '"').option("escape", '"')
            .option("nullValue", _NO_VALUE)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("mode", "FAILFAST")
            .csv(path))


def write_delimited(df: DataFrame, path: str, compression: str | None = None,
                    files: int | None = None) -> str:
    """Write a table as delimited text with a header in each file, quoting as the reader
    above expects (NULL as an empty unquoted field, '' as a quoted empty field)."""
    out = df.repartition(files) if files else df
    (out.write.mode("errorifexists").option("header", "true")
        .option("quote", '"').option("escape", '"').option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("compression", compression or "none")
        .csv(path))
    return path
