"""The spread of students over schools, and what became of every source row."""

from collections import defaultdict

import pytest

from rollbook.plans import balance, balance_sql, headcount, reconciliation, reconciliation_sql
from tests.support import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (balance.student_segregation_by_district, balance_sql.STUDENT_SEGREGATION_BY_DISTRICT_SQL),
    (balance.students_without_matching_teachers, balance_sql.STUDENTS_WITHOUT_MATCHING_TEACHERS_SQL),
    (reconciliation.headcount_reconciliation, reconciliation_sql.HEADCOUNT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    src = data_dir(scale)
    assert_same_rows(job(spark, src).collect(), duckdb_rows(src, sql))


def test_dissimilarity_is_equal_for_both_genders(spark):
    found = defaultdict(list)
    for r in balance.student_segregation_by_district(spark, data_dir("sf0.01")).collect():
        assert r["dissimilarity"] is None or 0 <= r["dissimilarity"] <= 1
        if r["type"] == "Gender":
            found[r["school_year"], r["district"]].append(r["dissimilarity"])
    pairs = [p for p in found.values() if len(p) == 2 and None not in p]
    assert pairs and all(abs(a - b) < 1e-9 for a, b in pairs)


def test_every_row_is_accounted_for(spark):
    src = data_dir("sf0.01")
    rows = reconciliation.headcount_reconciliation(spark, src).collect()
    for source in ("personnel", "students"):
        assert sum(r["row_count"] for r in rows if r["source"] == source) == spark.read.parquet(f"{src}/{source}.parquet").count()
    totals = defaultdict(int)
    for r in headcount.teacher_totals(spark, src).collect():
        totals[r["school_year"]] += r["total_teachers"]
    assert {r["school_year"]: r["copies"] for r in rows if r["source"] == "personnel" and r["copies"]} == totals
