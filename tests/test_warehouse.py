"""Rebuild, reload, upsert and refresh jobs: reference SQL and repeatability laws."""

import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rollbook.plans import warehouse as w
from rollbook.plans import warehouse_sql as q
from rollbook.plans.headcount_sql import CATEGORY_SHARES_BY_DISTRICT_SQL
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import TEACHER_IDENTITY, Star, StarBuilder
from rollbook.sources.warehouse import Warehouse, run_dir
from tests.support import assert_same_rows, data_dir, duckdb_rows

CASES = [
    ("rebuild_warehouse", w.rebuild_warehouse, q.REBUILD_WAREHOUSE_SQL),
    ("reload_school_year", w.reload_school_year, q.RELOAD_SCHOOL_YEAR_SQL),
    ("student_totals_upsert", w.student_totals_upsert, q.STUDENT_TOTALS_UPSERT_SQL),
    ("incremental_star_refresh", w.incremental_star_refresh, q.INCREMENTAL_STAR_REFRESH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    src = data_dir(scale)
    assert_same_rows(job(spark, src).collect(), duckdb_rows(src, sql))


@pytest.fixture(scope="module")
def builds(spark, odd):
    """A warehouse with a build of early staff rows, and then one of all rows."""
    root = run_dir(spark, "test-builds")
    return Warehouse(spark, root), root, w.rebuild(spark, odd, root, sources=_early(spark, odd)), w.rebuild(spark, odd, root)


def _early(spark, folder, cut=w.DEFAULT_CUT):
    """Sources without the staff rows extracted after ``cut``."""
    return HeadcountSources(spark, folder, staff_filter=F.col("extracted_at") <= F.lit(cut).cast("timestamp"))


def _folders(build, table, year):
    return build.tables[table].split([f"school_year_id={year}"])[0].folders


def _assert_same_facts(wh, build, expected, expected_wh=None):
    for table in w.FACTS:
        columns = sorted(w.BUILD_CONSTRAINTS[table].types)
        assert_same_rows(wh.read(build, table).select(columns).collect(),
                         (expected_wh or wh).read(expected, table).select(columns).collect())


def test_rebuild_is_repeatable_and_publishes_last(spark, odd, builds):
    wh, root, _, first = builds
    second = w.rebuild(spark, odd, root)
    assert first.row_counts() == second.row_counts()
    for table in w.DIMENSIONS + w.FACTS:
        assert_same_rows(wh.read(first, table).collect(), wh.read(second, table).collect())
    assert wh.current() == second
    assert spark.table("category_shares_by_district").count() > 0


def test_failed_change_is_not_published(spark, odd, builds, monkeypatch):
    wh, root, _, whole = builds
    before = w.restore(wh, whole.name)
    broken = Row(table_name="school_dim", column_name="id", rule="unique", violations=2)
    monkeypatch.setattr(w, "check_star", lambda star: [broken])
    with pytest.raises(w.BuildCheckError, match="school_dim.id: unique broken by 2 rows"):
        w.replace_year(StarBuilder(HeadcountSources(spark, odd)), wh, "2016-2017")
    assert wh.current() == before


def test_long_names_warn_or_stop_a_build(spark, odd, builds):
    wh, root, _, whole = builds
    assert whole.warnings == ("school_dim.name: too_long broken by 1 rows",)
    before = wh.current()
    sources = HeadcountSources(spark, odd)
    sources.directory = sources.directory.withColumn("school_code", F.col("school_code").cast("string"))
    with pytest.raises(w.BuildCheckError, match="school_dim.name: too_long") as raised:
        w.rebuild(spark, odd, root, sources=sources, enforce_widths=True)
    assert "school_dim.school_code: wrong_type" in str(raised.value)
    assert wh.current() == before


def test_reload_writes_its_year_only_and_twice_changes_nothing(spark, odd, builds):
    wh, root, early, whole = builds
    w.restore(wh, early.name)
    second = w.replace_year(StarBuilder(HeadcountSources(spark, odd)), wh, "2016-2017")
    third = w.replace_year(StarBuilder(HeadcountSources(spark, odd)), wh, "2016-2017")
    _assert_same_facts(wh, third, second)
    for table in w.FACTS:
        assert _folders(early, table, 2015) == _folders(third, table, 2015)
        assert _folders(early, table, 2016) != _folders(third, table, 2016)


def test_reload_clears_a_year_without_rows(spark, odd, builds):
    wh, _, _, whole = builds
    w.restore(wh, whole.name)
    nothing = StarBuilder(HeadcountSources(spark, odd, staff_filter=F.lit(False)))
    nothing.student_candidates = nothing.student_candidates.limit(0)
    star = w.read_star(wh, w.replace_year(nothing, wh, "2016-2017"))
    assert {r[0] for r in star.demographic_fact.select("school_year_id").distinct().collect()} == {2015, 2017}


def test_refresh_without_newer_rows_changes_nothing(spark, odd, builds):
    wh, root, _, whole = builds
    before = w.restore(wh, whole.name)
    assert before.high_mark is not None
    assert w.refresh(spark, odd, root) == before


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_refresh_equals_a_rebuild_in_any_time_zone(spark, odd, builds, monkeypatch, zone):
    wh, root, early, whole = builds
    w.restore(wh, early.name)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        build = w.refresh(spark, odd, root)
        assert w.refresh(spark, odd, root) == build
    finally:
        monkeypatch.undo()
        time.tzset()
    assert build.high_mark == whole.high_mark
    _assert_same_facts(wh, build, whole)


def test_builds_store_one_row_for_each_teacher(spark, odd):
    wh = Warehouse(spark, run_dir(spark, "test-staging"))
    b = StarBuilder(HeadcountSources(spark, odd))
    teachers = b.teachers.select(*TEACHER_IDENTITY).distinct().count()
    w.write_build(wh, b)
    assert spark.read.parquet(f"{wh.root}/{w.STAGING}").count() == teachers > 0


def test_added_year_equals_a_full_build_and_is_added_once(spark, odd):
    root = run_dir(spark, "test-add-year")
    sources = HeadcountSources(spark, odd)
    sources.school_years = sources.school_years.where("name != '2017-2018'")
    before = w.rebuild(spark, odd, root, sources=sources)
    got = w.add_school_year(spark, odd, "2017-2018", root).collect()
    assert_same_rows(got, duckdb_rows(odd, CATEGORY_SHARES_BY_DISTRICT_SQL))
    wh = Warehouse(spark, root)
    after = wh.current()
    assert _folders(before, "demographic_fact", 2016) == _folders(after, "demographic_fact", 2016)
    w.add_school_year(spark, odd, "2017-2018", root)
    w.add_school_year(spark, odd, "1999-2000", root)
    assert wh.current() == after


def test_restoring_a_build_brings_all_its_tables_back(builds):
    wh, _, early, whole = builds
    w.restore(wh, early.name)
    restored = w.restore(wh, whole.name)
    assert (restored.tables, restored.high_mark) == (whole.tables, whole.high_mark)
    assert w.restore(wh, whole.name) == restored == wh.current()
    assert wh.read(early, "demographic_fact").count() < wh.read(restored, "demographic_fact").count()
    with pytest.raises(ValueError, match="no build"):
        w.restore(wh, "unknown")


def test_a_new_extract_takes_the_place_of_the_old_one(spark, odd, builds):
    wh, _, _, whole = builds
    w.restore(wh, whole.name)
    new = HeadcountSources(spark, odd, staff_filter=(F.minute("extracted_at") >= 10) & (F.col("bldgn") % 5 != 0))
    changed = w.apply_extract(StarBuilder(new), wh)
    assert w.apply_extract(StarBuilder(new), wh) == changed
    other = run_dir(spark, "test-extract")
    _assert_same_facts(wh, changed, w.rebuild(spark, odd, other, sources=new), Warehouse(spark, other))
    _assert_same_facts(wh, w.apply_extract(StarBuilder(HeadcountSources(spark, odd)), wh), whole)


def test_rows_are_counted_for_each_folder_over_all_its_files(spark):
    rows = spark.range(90, numPartitions=3).selectExpr("id", "id % 3 = 0 as third")
    version = Warehouse(spark, run_dir(spark, "counted")).write(rows, "rows", ["third"])
    assert {f.rsplit("/", 1)[-1]: n for f, n in version.folders.items()} == {"third=true": 30, "third=false": 60}


def test_stable_keys_do_not_depend_on_other_rows(spark, odd):
    keys = {(r["school_code"], r["name"], r["district"]): r["key"]
            for r in w.stable_school_keys(spark, odd).collect()}
    assert len(set(keys.values())) == len(keys)
    # Keys of a subset, read in another order, are the same.
    sub = (HeadcountSources(spark, odd).directory.filter(F.col("school_code") % 2 == 0)
           .orderBy(F.rand(7)))
    from rollbook.operators.keys import with_stable_key
    again = with_stable_key(sub.select("school_code", F.col("school_name").alias("name"),
                                       "district"), ["school_code", "name", "district"], "key")
    for r in again.collect():
        assert keys[(r["school_code"], r["name"], r["district"])] == r["key"]


def _tiny_star(spark, fact_rows, totals_rows):
    # Made-up ids and counts, just enough for every key to resolve or not.
    years = spark.createDataFrame([(2016, "2016-2017", "2016-17", 2016, 2017)],
                                  "id long, name string, abbreviated string, year_start int, year_end int")
    schools = spark.createDataFrame([(1, "A", 11, "North"), (2, "B", None, "North")],
                                    "id long, name string, school_code long, district string")
    roles = spark.createDataFrame([(1, "Student"), (2, "Teacher")], "id long, name string")
    cats = spark.createDataFrame([(1, "White", "Race", "W"), (2, "Black", None, "B")],
                                 "id long, name string, type string, letter_code string")
    fact = spark.createDataFrame(fact_rows, "school_year_id long, school_id long, "
                                 "role_type_id long, demographic_id long, count long")
    totals = spark.createDataFrame(totals_rows, "school_year_id long, school_id long, "
                                   "total_teachers long, total_students long")
    return Star(years, schools, roles, cats, fact, totals)


def test_clean_star_passes_checks(spark):
    star = _tiny_star(spark, [(2016, 1, 2, 1, 1), (2016, 2, 1, 2, 30)],
                      [(2016, 1, 1, None), (2016, 2, None, 30)])
    assert w.check_star(star) == []


def test_checks_find_nulls_orphans_repeated_keys_types_and_widths(spark):
    star = _tiny_star(spark,
                      [(2016, 1, 2, 1, None), (2016, 9, 1, 2, 30), (2016, 9, 1, 2, 31), (2016, 2, 1, None, 4)],
                      [(2016, 1, 1, None), (2016, 1, 2, None), (2015, 2, None, 3)])
    star.demographic_dim = star.demographic_dim.withColumn("letter_code", F.repeat("letter_code", F.lit(2)))
    star.role_type_dim = star.role_type_dim.withColumn("id", F.col("id").cast("int"))
    star.school_year_dim = star.school_year_dim.drop("abbreviated")
    assert sorted(tuple(r) for r in w.check_star(star)) == [
        ("demographic_dim", "letter_code", "too_long", 2),
        ("demographic_fact", "count", "not_null", 1),
        ("demographic_fact", "demographic_id", "foreign_key", 1),  # a NULL key refers to nothing
        ("demographic_fact", "demographic_id", "not_null", 1),
        ("demographic_fact", "school_id", "foreign_key", 2),
        ("role_type_dim", "id", "wrong_type", 2),
        ("school_totals_fact", "school_id", "unique", 2),
        ("school_totals_fact", "school_year_id", "foreign_key", 1),
        ("school_year_dim", "abbreviated", "wrong_type", 1),
    ]


def test_one_pass_counts_agree_with_separate_checks(spark):
    from rollbook.operators.checks import (check_foreign_key, check_not_null,
                                           fact_integrity_counts)
    star = _tiny_star(spark,
                      [(2016, 1, 2, 1, None), (2016, 9, 1, 2, 30), (None, 2, 1, None, 4),
                       (2016, 9, 1, 2, 30)],
                      [(2016, 1, 1, None)])
    cols = ["school_year_id", "school_id", "demographic_id", "count"]
    fks = [("school_year_id", star.school_year_dim, "id"), ("school_id", star.school_dim, "id"),
           ("demographic_id", star.demographic_dim, "id")]
    got = fact_integrity_counts(star.demographic_fact, cols, fks)
    nulls = {r["column_name"]: r["violations"]
             for r in check_not_null(star.demographic_fact, cols, "f").collect()}
    assert got["rows"] == 4
    for c in cols:
        assert got[f"null:{c}"] == nulls.get(c, 0)
    for key, dim, dim_key in fks:
        assert got[f"orphan:{key}"] == check_foreign_key(star.demographic_fact, key, dim,
                                                         dim_key).count()
