"""The headcount jobs agree with independent reference SQL on the full tables."""

import pytest

from rollbook.plans import headcount as h
from rollbook.plans import headcount_sql as q
from tests.support import assert_same_rows, duckdb_rows

CASES = [
    ("ingest_personnel", h.ingest_personnel, q.INGEST_PERSONNEL_SQL),
    ("ingest_students", h.ingest_students, q.INGEST_STUDENTS_SQL),
    ("ingest_school_directory", h.ingest_school_directory, q.INGEST_SCHOOL_DIRECTORY_SQL),
    ("demographic_dim", h.demographic_dim, q.DEMOGRAPHIC_DIM_SQL),
    ("role_type_dim", h.role_type_dim, q.ROLE_TYPE_DIM_SQL),
    ("school_year_dim", h.school_year_dim, q.SCHOOL_YEAR_DIM_SQL),
    ("teacher_race_facts", h.teacher_race_facts, q.TEACHER_RACE_FACTS_SQL),
    ("teacher_sex_facts", h.teacher_sex_facts, q.TEACHER_SEX_FACTS_SQL),
    ("teacher_hispanic_facts", h.teacher_hispanic_facts, q.TEACHER_HISPANIC_FACTS_SQL),
    ("teacher_attribute_facts", h.teacher_attribute_facts, q.TEACHER_ATTRIBUTE_FACTS_SQL),
    ("student_facts", h.student_facts, q.STUDENT_FACTS_SQL),
    ("mapped_unpivot", h.mapped_unpivot_students, q.MAPPED_UNPIVOT_SQL),
    ("demographic_fact", h.demographic_fact, q.DEMOGRAPHIC_FACT_SQL),
    ("teacher_totals", h.teacher_totals, q.TEACHER_TOTALS_SQL),
    ("student_totals", h.student_totals, q.STUDENT_TOTALS_SQL),
    ("school_totals_fact", h.school_totals_fact, q.SCHOOL_TOTALS_FACT_SQL),
    ("category_counts_by_district", h.category_counts_by_district,
     q.CATEGORY_COUNTS_BY_DISTRICT_SQL),
    ("district_counts", h.district_counts, q.DISTRICT_COUNTS_SQL),
    ("category_shares_by_school", h.category_shares_by_school, q.CATEGORY_SHARES_BY_SCHOOL_SQL),
    ("category_shares_by_district", h.category_shares_by_district,
     q.CATEGORY_SHARES_BY_DISTRICT_SQL),
    ("state_category_shares", h.state_category_shares, q.STATE_CATEGORY_SHARES_SQL),
]

ORDERED = [
    ("district_report", h.district_report, q.DISTRICT_REPORT_SQL),
    ("school_report", h.school_report, q.SCHOOL_REPORT_SQL),
    ("merged_name_school_report", h.merged_name_school_report, q.MERGED_NAME_SCHOOL_REPORT_SQL),
    ("district_report_all_years", h.district_report_all_years, q.DISTRICT_REPORT_ALL_YEARS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    from tests.support import data_dir
    src = data_dir(scale)
    assert_same_rows(job(spark, src).collect(), duckdb_rows(src, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_reports_match_in_order(spark, scale, name, job, sql):
    from tests.support import data_dir
    src = data_dir(scale)
    actual = job(spark, src).collect()
    expected = duckdb_rows(src, sql)
    assert_same_rows(actual, expected)
    # Report order: compare the sort keys position by position (ties may differ).
    if name == "district_report":
        key = lambda r: (r[1].lower(), r[2].lower(), r[3].lower(), r[4].lower())
    elif name == "district_report_all_years":
        key = lambda r: (r[0], r[1].lower(), r[2].lower(), r[3].lower(), r[4].lower())
    else:
        key = lambda r: (r[1].lower(), r[2].lower(), r[3].lower(), r[4].lower(), r[5].lower(),
                         r[9])
    assert [key(r) for r in actual] == [key(r) for r in expected]
