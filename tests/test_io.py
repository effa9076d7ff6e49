"""CSV, gzip and JDBC sources and sinks round-trip values exactly."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from rollbook.plans import disclosure, headcount
from rollbook.sources.files import compressed_load, write_delimited
from rollbook.sources.warehouse import run_dir
from tests.support import assert_same_rows, data_dir

TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ("name", "code", "note")])
# Made-up rows with the awkward values a spreadsheet export can hold.
ODD_ROWS = [
    ("Alder, North", "=\"0101\"", "plain"),
    ("Birch \"B\"", "102", None),
    (" lead", "103", "trail "),
    ("", "104", "multi\nline"),
    ("Cédille ñ", None, "tab\there"),
    ("Alder, North", "=\"0101\"", "plain"),
]


def test_gzip_extract_round_trip(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("x", T.DoubleType()),
                           T.StructField("t", T.TimestampType())])
    rows = [(i, None if i % 5 == 0 else f"v,{i}\"", None if i % 7 == 0 else i / 3,
             dt.datetime(2017, 10, 1, 12, 0, 0, 123456 + i)) for i in range(200)]
    rows.append((1, "", 0.5, None))
    rows.append((1, "", 0.5, None))
    path = run_dir(spark, "test-gzip")
    write_delimited(spark.createDataFrame(rows, schema), path, compression="gzip", files=3)
    assert_same_rows(compressed_load(spark, path, schema).collect(), rows)


@pytest.mark.parametrize("job,place", [
    (disclosure.publishable_school_report, (1, 2, 3, 4, 5, 9, 0)),
    (headcount.merged_name_school_report, (1, 2, 3, 4, 5, 9)),
    (headcount.school_report, (1, 2, 3, 4, 5, 9)),
])
def test_large_report_has_ordered_files(spark, job, place):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # small partitions stand for large ones
    try:
        report = job(spark, data_dir("sf0.001"))
    finally:
        spark.conf.set(name, before)
    files = sorted(report.inputFiles())
    assert len(files) > 1
    in_order = [r for f in files for r in spark.read.option("header", "true").option("escape", '"').csv(f).collect()]
    keys = [tuple(int(r[i]) if i == 9 else r[i].lower() for i in place) for r in in_order]
    assert keys == sorted(keys)
    assert len(in_order) == report.count() > 0
