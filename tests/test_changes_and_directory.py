"""Jobs on changes among teachers, school names and published figures, against reference SQL and plain restatements."""

import re
import unicodedata
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from rollbook.plans import changes, disclosure
from rollbook.plans.changes_sql import EXTRACT_CHANGES_SQL, TEACHER_FLOW_MAKEUP_BY_DISTRICT_SQL
from rollbook.plans.disclosure_sql import PUBLISHABLE_SCHOOL_REPORT_SQL
from rollbook.plans.headcount import stored_table
from rollbook.plans.inputs import HeadcountSources
from tests.support import assert_same_rows, data_dir, duckdb_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_extract_changes(spark, scale):
    folder, minute = data_dir(scale), F.minute("extracted_at")
    old, new = (HeadcountSources(spark, folder, f).personnel for f in (minute < 50, minute >= 10))
    got = changes.extract_changes(old, new).collect()
    assert_same_rows(got, duckdb_rows(folder, EXTRACT_CHANGES_SQL))
    assert {"added", "removed"} <= {c for r in got for c in r["changes"]}
    assert changes.extract_changes(new, new).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_teacher_flow(spark, scale):
    folder = data_dir(scale)
    got = changes.teacher_flow_makeup_by_district(spark, folder).collect()
    assert got
    assert_same_rows(got, duckdb_rows(folder, TEACHER_FLOW_MAKEUP_BY_DISTRICT_SQL))


def test_teacher_flow_is_not_dealt_out_by_year(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as for tables too large to broadcast
    try:
        rows = changes.teacher_flow_makeup_by_district(spark, data_dir("odd"))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    by_year = re.findall(r"hashpartitioning\(first#\d+, \d+\)", plan)
    assert len(by_year) == 2  # only the names of the years meet the finished counts so


@pytest.mark.parametrize("scale", SCALES)
def test_publishable_report_hides_what_subtraction_would_reveal(spark, scale):
    folder = data_dir(scale)
    got = disclosure.publishable_school_report(spark, folder).collect()
    assert_same_rows(got, duckdb_rows(folder, PUBLISHABLE_SCHOOL_REPORT_SQL))
    parts = defaultdict(list)
    for r in got:
        parts[r["school_year"], r["school_code"], r["school"], r["district"], r["role"], r["type"] == "Gender"].append(r)
    for rows in parts.values():
        hidden = [r for r in rows if r["hidden"]]
        others = [r for r in rows if r["demographic_count"]]
        assert len(hidden) != 1 or not others  # a single hidden count would follow from the total


def test_small_counts_by_hand(spark):
    # Made-up counts of one school: 3 is small, and the first of two equal others is hidden with it.
    rows = [("2016-2017", "D", "S", "Student", t, n, c, 0.1, 60, 1, 1) for t, n, c in (
        ("Race", "White", 20), ("Race", "Asian", 20), ("Race", "Black", 3), ("Hispanic", "Hispanic", 0), ("Gender", "Male", 30))]
    frame = spark.createDataFrame(rows, "school_year string, district string, school string, role string, type string, "
                                  "demographic string, demographic_count long, percent double, total long, school_code long, school_id long")
    got = {r["demographic"]: (r["demographic_count"], r["hidden"]) for r in disclosure.suppress_small_counts(frame).collect()}
    assert got == {"White": (20, False), "Asian": (None, True), "Black": (None, True), "Hispanic": (0, False), "Male": (30, False)}
    assert all(r["total"] is None and r["hidden"] for r in disclosure.suppress_small_counts(frame, 61).collect())
