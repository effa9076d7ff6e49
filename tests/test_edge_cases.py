"""Hand-made inputs covering the counting rules one case at a time.

All names and numbers are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollbook.plans import analytics as j
from rollbook.plans import headcount as h
from rollbook.plans import views
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import StarBuilder, teacher_attributes
from rollbook.plans.people import teacher_exit_risk
from rollbook.plans.warehouse import rebuild_warehouse, student_totals_upsert
from rollbook.operators.upsert import column_upsert
from rollbook.sources.schemas import (
    DEMOGRAPHIC_CODES,
    PERSONNEL,
    SCHOOL_DIRECTORY,
    SCHOOL_YEARS,
    STUDENT_DEMOGRAPHIC_COLUMNS,
    STUDENTS,
)
from rollbook.sources.warehouse import run_dir

T0 = dt.datetime(2017, 10, 1)

# The nine categories: (id, name, type, letter code).
CODES = [(1, "White", "Race", "W"), (2, "Black or African American", "Race", "B"),
         (3, "American Indian or Alaska Native", "Race", "I"), (4, "Asian", "Race", "A"),
         (5, "Native Hawaiian or Other Pacific Islander", "Race", "P"),
         (6, "Two or more races", "Race", "2"), (7, "Hispanic", "Hispanic", "H"),
         (8, "Male", "Gender", "M"), (9, "Female", "Gender", "F")]
# Student count column of each category code.
COLUMNS = [("NumberAsian", "A"), ("NumberPacificIslander", "P"),
           ("NumberAmericanIndianorAlaskanNative", "I"), ("NumberBlack", "B"),
           ("NumberHispanic", "H"), ("NumberWhite", "W"), ("NumberTwoOrMoreRaces", "2"),
           ("NumberMales", "M"), ("NumberFemales", "F")]

DIRECTORY = [("Alder", "101", "North"), ("Birch", "102", "North"), ("Alder", "103", "North"),
             ("Cedar", "201", "South")]

STAFF = [
    ("2016-2017", "Ames", "c1", 101, 31, "WA", "F", "N"),
    ("2016-2017", "Ames", "c1", 101, 32, "WA", "F", "N"),
    ("2016-2017", "Ames", "c1", 102, 34, "WA", "F", "N"),
    ("2016-2017", "Bell", "c2", 101, 33, "WW", "M", "Y"),
    ("2016-2017", "Cruz", None, 101, 31, None, "F", "Y"),
    ("2016-2017", "Cruz", None, 101, 32, None, "F", "Y"),
    ("2016-2017", "Dorn", "c4", 101, 30, "W", "M", "N"),
    ("2016-2017", "Eddy", "c5", 101, 35, "W", "M", "N"),
    ("2016-2017", "Frey", "c6", 999, 31, "B", "F", "N"),
    ("2015-2016", "Gale", "c7", 101, 31, "B", "F", "N"),
    ("2016-2017", "Hart", "c8", 103, 31, "B", "M", "N"),
    ("2016-2017", "Hart", "c8", 103, 32, "BW", "M", "N"),
]

# BuildingNumber, SchoolYear, TotalEnrollment, then counts A, P, I, B, H, W, 2, M, F.
STUDENT_ROWS = [
    (101, "2016-17", 200, 25, 0, 1, 29, 40, 95, 10, 101, 99),
    (103, "2016-17", 8, 1, 0, 0, 2, 1, 4, 0, 3, 5),
    (201, "2016-17", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (999, "2016-17", 5, 0, 0, 0, 0, 0, 5, 0, 5, 0),
]

YEARS = [(2016, "2016-2017", "2016-17", 2016, 2017)]


def write_sources(spark, staff=STAFF, students=STUDENT_ROWS, directory=DIRECTORY, years=YEARS):
    """Write the hand-made tables as parquet with the declared schemas; return the folder.

    A staff row may carry its years of experience as a ninth item (default 5).
    """
    folder = run_dir(spark, "edge-cases")
    staff_rows = [r[:8] + ("Ann", "001", 100.0, r[8] if len(r) > 8 else 5.0, T0) for r in staff]
    student_rows = [(b, y, "School", tot, a, p, a + p, i, bl, hi, w, two, m, f)
                    for b, y, tot, a, p, i, bl, hi, w, two, m, f in students]
    dir_rows = [(n, c, d, "01", "King", None, "K-5") for n, c, d in directory]
    for name, rows, schema in [("personnel", staff_rows, PERSONNEL),
                               ("students", student_rows, STUDENTS),
                               ("school_directory", dir_rows, SCHOOL_DIRECTORY),
                               ("demographic_codes", CODES, DEMOGRAPHIC_CODES),
                               ("student_demographic_columns", COLUMNS,
                                STUDENT_DEMOGRAPHIC_COLUMNS),
                               ("school_years", years, SCHOOL_YEARS)]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def base(spark):
    return write_sources(spark)


def _facts(spark, folder):
    return h.demographic_fact(spark, folder).collect()


def _teacher_counts(rows, code):
    out = {}
    for r in rows:
        if r["role"] == "Teacher" and r["school_code"] == code:
            out[r["demographic"]] = out.get(r["demographic"], 0) + r["count"]
    return out


def test_fact_and_report_sizes(spark, base):
    facts = _facts(spark, base)
    teacher = [r for r in facts if r["role"] == "Teacher"]
    assert len([r for r in teacher if r["type"] == "Race"]) == 8
    assert len([r for r in teacher if r["type"] == "Gender"]) == 5
    assert len([r for r in teacher if r["type"] == "Hispanic"]) == 2
    assert len([r for r in facts if r["role"] == "Student"]) == 27
    assert len(facts) == 42
    assert h.school_totals_fact(spark, base).count() == 4
    assert h.school_report(spark, base).count() == 38
    assert h.district_report(spark, base).count() == 24


def test_school_counts_and_rounding(spark, base):
    facts = _facts(spark, base)
    assert _teacher_counts(facts, 101) == {"White": 2, "Asian": 1, "Hispanic": 2, "Male": 1,
                                           "Female": 2}
    assert _teacher_counts(facts, 102) == {"White": 1, "Asian": 1, "Female": 1}
    assert _teacher_counts(facts, 103) == {"White": 1, "Black or African American": 2, "Male": 1}
    report = h.school_report(spark, base).collect()
    share = {(r["school_code"], r["role"], r["demographic"]): r["percent"] for r in report}
    # Half-up ties: 29/200, 25/200 and 1/200.
    assert share[(101, "Student", "Black or African American")] == Decimal("0.15")
    assert share[(101, "Student", "Asian")] == Decimal("0.13")
    assert share[(101, "Student", "American Indian or Alaska Native")] == Decimal("0.01")
    # One teacher recorded as B and BW: Black counts twice against a total of 1.
    assert share[(103, "Teacher", "Black or African American")] == Decimal("2.00")
    assert all(share[k] is None for k in share if k[0] == 201)
    assert len([k for k in share if k[0] == 201]) == 9
    assert not [k for k in share if k[0] == 102 and k[1] == "Student"]


def test_district_report_values_and_order(spark, base):
    rows = h.district_report(spark, base).collect()
    north = {(r["role"], r["demographic"]): (r["demographic_count"], r["percent"], r["total"])
             for r in rows if r["district"] == "North"}
    assert north[("Teacher", "White")] == (4, Decimal("0.80"), 5)
    assert north[("Student", "Asian")] == (26, Decimal("0.13"), 208)
    south = [r for r in rows if r["district"] == "South"]
    assert len(south) == 9 and all(r["percent"] is None for r in south)
    keys = [(r["district"].lower(), r["role"].lower(), r["type"].lower(),
             r["demographic"].lower()) for r in rows]
    assert keys == sorted(keys)


def test_type_is_not_checked_for_race_letters(spark):
    staff = [r if r[1] != "Bell" else r[:5] + ("WM",) + r[6:] for r in STAFF]
    facts = _facts(spark, write_sources(spark, staff=staff))
    assert _teacher_counts(facts, 101)["Male"] == 2


def test_repeated_directory_row_counts_twice(spark):
    folder = write_sources(spark, directory=DIRECTORY + [("Birch", "102", "North")])
    d = {r["district"]: r for r in h.district_counts(spark, folder).collect()}
    assert d["North"]["district_teachers"] == 6


def test_null_student_count_is_quarantined(spark):
    students = [STUDENT_ROWS[0][:6] + (None,) + STUDENT_ROWS[0][7:]] + STUDENT_ROWS[1:]
    folder = write_sources(spark, students=students)
    output = run_dir(spark, "edge-quarantine")
    facts = h.demographic_fact(spark, folder, output).collect()
    assert len([r for r in facts if r["role"] == "Student"]) == 26
    bad = h.stored_table(spark, "demographic_fact", output, part="quarantine").collect()
    assert len(bad) == 1 and bad[0]["school_code"] == 101 and bad[0]["count"] is None
    assert bad[0]["reason"] == "null_count"


def test_running_a_job_again_replaces_its_table(spark):
    output = run_dir(spark, "edge-replace")
    h.school_dim(spark, write_sources(spark), output)
    folder = write_sources(spark, directory=DIRECTORY[:1])
    assert h.school_dim(spark, folder, output).count() == 1
    assert h.stored_table(spark, "school_dim", output).count() == 1


def test_repeated_student_row(spark):
    folder = write_sources(spark, students=STUDENT_ROWS + [STUDENT_ROWS[0]])
    facts = _facts(spark, folder)
    white = sum(r["count"] for r in facts if r["role"] == "Student" and r["school_code"] == 101
                and r["demographic"] == "White")
    assert white == 190
    totals = {r["school_code"]: r["total_students"]
              for r in h.school_totals_fact(spark, folder).collect()}
    assert totals[101] == 200


def test_repeated_update_key_needs_a_winner_rule(spark):
    target = spark.createDataFrame([(1, 1, 5, None)], "y long, s long, t long, n long")
    updates = spark.createDataFrame([(1, 1, 7, 1), (1, 1, 9, 2), (2, 1, None, 1)],
                                    "y long, s long, n long, v long")
    with pytest.raises(Exception, match="repeated update key"):
        column_upsert(target, updates.drop("v"), ["y", "s"], ["n"]).collect()
    merged = {(r["y"], r["s"]): (r["t"], r["n"]) for r in
              column_upsert(target, updates, ["y", "s"], ["n"], order_by="v").collect()}
    assert merged == {(1, 1): (5, 9), (2, 1): (None, None)}


def test_upsert_overwrites_with_null_and_is_idempotent(spark, base):
    once = student_totals_upsert(spark, base).collect()
    by_code = {r["school_code"]: (r["total_teachers"], r["total_students"]) for r in once}
    assert by_code == {101: (3, 200), 102: (1, None), 103: (1, 8), 201: (None, 0)}
    target = spark.createDataFrame([(1, 1, 3, 7)], "y long, s long, t long, n long")
    updates = spark.createDataFrame([(1, 1, None)], "y long, s long, n long")
    first = column_upsert(target, updates, ["y", "s"], ["n"])
    again = column_upsert(first, updates, ["y", "s"], ["n"])
    assert [tuple(r) for r in again.collect()] == [(1, 1, 3, None)]


def test_merged_same_name_schools(spark, base):
    rows = h.merged_name_school_report(spark, base).collect()
    alder = [r for r in rows if r["school"] == "Alder"]
    assert {r["school_code"] for r in alder} == {101}
    white = [r for r in alder if r["role"] == "Student" and r["demographic"] == "White"][0]
    assert (white["demographic_count"], white["total"]) == (99, 200)


def test_merged_counts_are_summed_without_sorting_them(spark, base):
    shares = h.merged_name_shares(StarBuilder(HeadcountSources(spark, base)).star())
    plan = shares._jdf.queryExecution().executedPlan().toString().splitlines()
    sums = [line for line in plan if "sum(demographic_count" in line]
    assert sums and not [line for line in sums if "SortAggregate" in line]


def test_school_shares_are_not_dealt_out_by_role(spark, base):
    shares = views.category_shares_by_school(StarBuilder(HeadcountSources(spark, base)).star())
    assert "hashpartitioning(role_type_id" not in shares._jdf.queryExecution().executedPlan().toString()


def test_second_year_leaves_first_year_reports_unchanged(spark, base):
    staff = STAFF + [("2017-2018",) + r[1:] for r in STAFF if r[0] == "2016-2017"]
    students = STUDENT_ROWS + [(r[0], "2017-18") + r[2:] for r in STUDENT_ROWS]
    years = YEARS + [(2017, "2017-2018", "2017-18", 2017, 2018)]
    folder = write_sources(spark, staff=staff, students=students, years=years)
    before = sorted(map(tuple, h.district_report(spark, base).collect()))
    after = sorted(map(tuple, h.district_report(spark, folder).collect()))
    assert before == after


def test_case_and_spreadsheet_prefix_do_not_matter(spark, base):
    staff = list(STAFF)
    staff[1] = ("2016-2017", "ames ", "c1", 101, 32, "wa", "f", "n")
    directory = [("Alder", '="0101"', "North")] + DIRECTORY[1:]
    folder = write_sources(spark, staff=staff, directory=directory)
    assert sorted(map(tuple, h.school_report(spark, folder).collect())) == \
        sorted(map(tuple, h.school_report(spark, base).collect()))


def test_district_filter_ignores_case_and_trailing_spaces(spark, base):
    rows = h.district_report(spark, base, districts=["north  ", "NoWhere"]).collect()
    assert {r["district"] for r in rows} == {"North"}
    assert h.school_report(spark, base, districts=[]).count() == 0


def test_report_csv_has_header_and_two_decimals(spark, base):
    out = run_dir(spark, "edge-report")
    h.district_report(spark, base, output=out)
    text = spark.read.text(out).collect()
    assert text[0]["value"] == ("school_year,district,role,type,demographic,demographic_count,"
                                "percent,total")
    assert any(",0.80,5" in r["value"] for r in text)


def test_teacher_totals_ignore_attributes(spark, base):
    b = StarBuilder(HeadcountSources(spark, base))
    totals = {r["school_code"]: r["total_teachers"] for r in h.teacher_totals(spark, base).collect()}
    assert totals == {101: 3, 102: 1, 103: 1}
    # Identities of known years before the school lookup: building 999 is still there.
    assert b.teacher_attrs.filter(F.col("attribute") == "identity").count() == 6


def test_each_teacher_is_shuffled_as_one_row(spark):
    lee = (2016, "LEE", "C1", 1)
    staff = spark.createDataFrame(
        [(*lee, "B", "F", "Y"), (*lee, "B", "F", "Y"), (*lee, "BW", None, "Y"), (2016, None, None, 1, None, None, None)],
        "school_year_id long, last_name string, cert string, bldgn long, race string, sex string, hispanic string")
    rows = teacher_attributes(staff, include_identity=True)
    assert sorted(rows.where("cert = 'C1'").select("attribute", F.coalesce("value", F.lit("-"))).collect()) == [
        ("hispanic", "Y"), ("identity", "-"), ("race", "B"), ("race", "BW"), ("sex", "F")]
    assert [r["attribute"] for r in rows.where("cert is null").collect()] == ["identity"]
    plan = rows._jdf.queryExecution().executedPlan().toString()  # the last step stands first
    assert plan.index("Generate") < plan.index("Exchange")


def test_experience_bands_count_each_teacher_once_per_district(spark):
    staff = [
        ("2016-2017", "Ames", "c1", 101, 31, "W", "F", "N", 3.0),
        ("2016-2017", "Ames", "c1", 102, 31, "W", "F", "N", 4.0),
        ("2016-2017", "Bell", "c2", 101, 31, "W", "M", "N", None),
        ("2016-2017", "Cruz", None, 101, 31, "W", "F", "N", 12.0),
        ("2016-2017", "Cruz", None, 101, 32, "W", "F", "N", None),
        ("2016-2017", "Hart", "c8", 103, 31, "B", "M", "N", 4.99),
        ("2016-2017", "Hart", "c8", 103, 33, "B", "M", "N", 5.0),
        ("2016-2017", "Dorn", "c4", 201, 31, "W", "M", "N", 25.0),
        ("2016-2017", "Eddy", "c5", 201, 31, "W", "M", "N", -1.0),
        ("2016-2017", "Frey", "c6", 201, 30, "W", "F", "N", 7.0),
        ("2016-2017", "Gale", "c7", 999, 31, "W", "F", "N", 7.0),
    ]
    folder = write_sources(spark, staff=staff)
    got = {(r["district"], r["experience_band"]): (r["min_years"], r["teachers"],
                                                    r["district_teachers"], r["percent"])
           for r in j.teacher_experience_by_district(spark, folder).collect()}
    quarter, half = Decimal("0.25"), Decimal("0.50")
    assert got == {("North", "0-4"): (0, 1, 4, quarter), ("North", "5-9"): (5, 1, 4, quarter),
                   ("North", "10-19"): (10, 1, 4, quarter),
                   ("North", "unknown"): (None, 1, 4, quarter),
                   ("South", "20+"): (20, 1, 2, half), ("South", "unknown"): (None, 1, 2, half)}


def test_all_years_report_orders_years_first(spark):
    staff = STAFF + [("2015-2016", "Ames", "c1", 101, 31, "WA", "F", "N")]
    years = YEARS + [(2015, "2015-2016", "2015-16", 2015, 2016)]
    folder = write_sources(spark, staff=staff, years=years)
    rows = h.district_report_all_years(spark, folder).collect()
    assert [r["school_year"] for r in rows] == sorted(r["school_year"] for r in rows)
    assert {r["school_year"] for r in rows} == {"2015-2016", "2016-2017"}
    one_year = [tuple(r) for r in h.district_report(spark, folder).collect()]
    assert [tuple(r) for r in rows if r["school_year"] == "2016-2017"] == one_year


def test_zero_padded_codes_of_any_length_and_tabs_around_years(spark, base):
    staff = [(f"\t{r[0]}\t", *r[1:]) for r in STAFF]
    directory = [("Alder", "0" * 17 + "101", "North")] + DIRECTORY[1:]
    folder = write_sources(spark, staff=staff, directory=directory)
    assert len(_facts(spark, folder)) == 42
    assert sorted(map(tuple, h.school_report(spark, folder).collect())) == \
        sorted(map(tuple, h.school_report(spark, base).collect()))


def test_names_with_line_breaks_come_back_whole(spark):
    folder = write_sources(spark, directory=[('Al\n"d", er', "101", "North")] + DIRECTORY[1:])
    rows = h.school_report(spark, folder).collect()
    assert len(rows) == 38
    assert 'Al\n"d", er' in {r["school"] for r in rows}


def test_no_staff_and_no_students(spark):
    folder = write_sources(spark, staff=[], students=[])
    assert _facts(spark, folder) == []
    counts = {r["table_name"]: r["row_count"] for r in rebuild_warehouse(spark, folder).collect()}
    assert (counts["demographic_fact"], counts["school_totals_fact"], counts["school_dim"]) == (0, 0, 4)


def test_exit_risk_is_unknown_without_a_transition_to_train_on(spark, base):
    assert {r["exit_risk"] for r in teacher_exit_risk(spark, base).collect()} == {None}


def test_single_fact_jobs_fill_one_table_and_repeat_safely(spark):
    folder = write_sources(spark, students=[*STUDENT_ROWS, (102, "2016-17", 9, 0, 0, 0, None, 0, 9, 0, 4, 5)])
    table = run_dir(spark, "edge-appended")
    jobs = [h.teacher_race_facts, h.teacher_sex_facts, h.teacher_hispanic_facts, h.student_facts]
    for job in [*jobs, *jobs[::3]]:
        job(spark, folder, table)
    whole = h.demographic_fact(spark, folder)
    assert sorted(map(str, h.appended_facts(spark, table).select(whole.columns).collect())) == \
        sorted(map(str, whole.collect()))
