"""Analyses agree with reference SQL; sketches stay within their stated error."""

import math

import pytest

from rollbook.plans import analytics as j
from rollbook.plans import analytics_sql as q
from tests.support import assert_same_rows, data_dir, duckdb_rows

CASES = [
    ("teacher_student_ratio_by_school", j.teacher_student_ratio_by_school,
     q.TEACHER_STUDENT_RATIO_BY_SCHOOL_SQL),
    ("ratio_outlier_schools", j.ratio_outlier_schools, q.RATIO_OUTLIER_SCHOOLS_SQL),
    ("representation_gap_by_district", j.representation_gap_by_district,
     q.REPRESENTATION_GAP_BY_DISTRICT_SQL),
    ("representation_gap_by_school", j.representation_gap_by_school,
     q.REPRESENTATION_GAP_BY_SCHOOL_SQL),
    ("top_gap_districts", j.top_gap_districts, q.TOP_GAP_DISTRICTS_SQL),
    ("multi_year_district_trend", j.multi_year_district_trend, q.MULTI_YEAR_DISTRICT_TREND_SQL),
    ("school_year_over_year_change", j.school_year_over_year_change,
     q.SCHOOL_YEAR_OVER_YEAR_CHANGE_SQL),
    ("coverage_gaps_by_school", j.coverage_gaps_by_school, q.COVERAGE_GAPS_BY_SCHOOL_SQL),
    ("teacher_turnover_by_school", j.teacher_turnover_by_school,
     q.TEACHER_TURNOVER_BY_SCHOOL_SQL),
    ("teacher_fte_by_school", j.teacher_fte_by_school, q.TEACHER_FTE_BY_SCHOOL_SQL),
    ("late_extract_corrections", j.late_extract_corrections, q.LATE_EXTRACT_CORRECTIONS_SQL),
    ("teacher_experience_by_district", j.teacher_experience_by_district,
     q.TEACHER_EXPERIENCE_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    src = data_dir(scale)
    assert_same_rows(job(spark, src).collect(), duckdb_rows(src, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_headcount_sketch_within_error(spark, scale):
    src = data_dir(scale)
    exact = {(r[0], r[1].lower()): r[2]
             for r in duckdb_rows(src, q.EXACT_TEACHER_HEADCOUNT_BY_DISTRICT_SQL)}
    approx = {(r["school_year"], r["district"].lower()): r["approx_teachers"]
              for r in j.approx_teacher_headcount_by_district(spark, src).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[k] - n) <= allowed, (k, approx[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_within_rank_error(spark, scale):
    src = data_dir(scale)
    ratios = {}
    for r in duckdb_rows(src, q.TEACHER_STUDENT_RATIO_BY_SCHOOL_SQL):
        ratios.setdefault((r[0], r[3].lower()), []).append(r[6])
    out = j.approx_ratio_quantiles(spark, src).collect()
    assert len(out) == len(ratios)
    for row in out:
        values = sorted(ratios[(row["school_year"], row["district"].lower())])
        n = len(values)
        assert row["schools"] == n
        assert row["q25"] <= row["q50"] <= row["q75"]
        for x, qv in ((25, row["q25"]), (50, row["q50"]), (75, row["q75"])):
            target = math.ceil(x / 100 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == qv]
            assert positions, (row, qv)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1
