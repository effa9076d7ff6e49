"""The data-quality jobs agree with independent reference SQL on the full tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook.operators.checks import count_repeats, repeated_rows
from rollbook.plans import quality as j
from rollbook.plans import quality_sql as q
from rollbook.sources.schemas import PERSONNEL
from tests.support import assert_same_rows, data_dir, duckdb_rows

CASES = [
    ("fact_not_null_violations", j.fact_not_null_violations, q.FACT_NOT_NULL_VIOLATIONS_SQL),
    ("totals_key_violations", j.totals_key_violations, q.TOTALS_KEY_VIOLATIONS_SQL),
    ("orphan_fact_rows", j.orphan_fact_rows, q.ORPHAN_FACT_ROWS_SQL),
    ("raw_schema_violations", j.raw_schema_violations, q.RAW_SCHEMA_VIOLATIONS_SQL),
    ("unknown_buildings", j.unknown_buildings, q.UNKNOWN_BUILDINGS_SQL),
    ("invalid_race_codes", j.invalid_race_codes, q.INVALID_RACE_CODES_SQL),
    ("implausible_student_counts", j.implausible_student_counts,
     q.IMPLAUSIBLE_STUDENT_COUNTS_SQL),
    ("duplicate_student_rows", j.duplicate_student_rows, q.DUPLICATE_STUDENT_ROWS_SQL),
    ("directory_duplicate_codes", j.directory_duplicate_codes, q.DIRECTORY_DUPLICATE_CODES_SQL),
    ("duplicate_staff_rows", j.duplicate_staff_rows, q.DUPLICATE_STAFF_ROWS_SQL),
    ("same_name_schools", j.same_name_schools, q.SAME_NAME_SCHOOLS_SQL),
    ("duty_code_profile", j.duty_code_profile, q.DUTY_CODE_PROFILE_SQL),
    ("multi_school_teachers", j.multi_school_teachers, q.MULTI_SCHOOL_TEACHERS_SQL),
    ("cert_identity_conflicts", j.cert_identity_conflicts, q.CERT_IDENTITY_CONFLICTS_SQL),
    ("teacher_attribute_conflicts", j.teacher_attribute_conflicts,
     q.TEACHER_ATTRIBUTE_CONFLICTS_SQL),
    ("validated_staff_load", j.validated_staff_load, q.VALIDATED_STAFF_LOAD_SQL),
    ("data_quality_report", j.data_quality_report, q.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    src = data_dir(scale)
    assert_same_rows(job(spark, src).collect(), duckdb_rows(src, sql))


def test_repeats_are_counted_over_whole_rows(spark):
    # ('a', NULL) and (NULL, 'a') have the same hash but are different rows.
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c"), (None, None), (None, None), ("d", "e")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(F.xxhash64("x", "y")).distinct().count() == 4
    found = count_repeats(df)
    assert found.collect() == [(3,)]
    assert count_repeats(df.limit(0)).collect() == [(0,)]
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()  # the scans stand last
    assert "_hash" in [line for line in plan if "HashAggregate" in line][-1]


def test_repeated_rows_come_once_with_their_copies(spark):
    # ('a', NULL) and (NULL, 'a') have the same hash but are different rows; -0.0 equals 0.0.
    rows = [("a", None, 1.0), (None, "a", 1.0), ("b", "c", 0.0), ("b", "c", -0.0), ("b", "c", 0.0), (None, None, None),
            (None, None, None), ("d", "e", float("nan")), ("d", "e", float("nan")), ("d", "e", 2.0)]
    found = repeated_rows(spark.createDataFrame(rows, "x string, y string, z double"))
    assert found.columns == ["x", "y", "z", "copies"]
    assert_same_rows(found.collect(), [("b", "c", 0.0, 3), (None, None, None, 2), ("d", "e", float("nan"), 2)])


def test_staff_rows_are_compared_in_full_only_if_their_hash_repeats(spark, tmp_path):
    # Made-up staff rows for the test.
    ann, ben = (("2016-2017", name, "c1", 101, 31, "W", "F", "N", "Ann", "001", 100.0, 3.0, dt.datetime(2017, 10, 1))
                for name in ("Ames", "Bell"))
    spark.createDataFrame([ann, ben, ann], PERSONNEL).write.parquet(f"{tmp_path}/personnel.parquet")
    found = j.duplicate_staff_rows(spark, str(tmp_path))
    assert_same_rows(found.collect(), [(*ann, 2)])
    plan = found._jdf.queryExecution().analyzed().toString().splitlines()  # the scans stand last
    assert "Aggregate [_hash" in [line for line in plan if "Aggregate [" in line][-1]
