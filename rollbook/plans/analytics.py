"""Analyses over the headcount star: ratios, representation gaps, trends and turnover.

All of them start from the same lazy star plans as the reports, so Catalyst
sees one plan from the raw scans to the answer.  Cross-year comparisons join
each year to the year whose start is one less (an equi-join on the shifted
start year), which is correct when a year is missing, unlike a positional
``lag`` over whatever years happen to be present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.shares import rounded_share, safe_ratio
from rollbook.functions.text import conform_code, district_key, trim_label
from rollbook.plans import views
from rollbook.plans.headcount import DEFAULT_YEAR
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import (
    TEACHER_DUTIES,
    StarBuilder,
    attach_school,
    label_totals,
    teacher_totals_by_building,
)

# Staff rows extracted after this moment are late corrections by default.
DEFAULT_CUT = "2018-06-01 00:00:00"
# Relative standard deviation of the distinct-count sketch (about 1%).
HEADCOUNT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000
# First year of each experience band; the last band is open-ended (0-4, 5-9, 10-19, 20+).
EXPERIENCE_BAND_STARTS = (0, 5, 10, 20)


def _builder(spark, source_dir) -> StarBuilder:
    return StarBuilder(HeadcountSources(spark, source_dir))


def _year_starts(b: StarBuilder) -> DataFrame:
    return b.years.select(F.col("id").alias("school_year_id"), F.col("name").alias("school_year"),
                          "year_start")


# ---------------------------------------------------------------- ratios

def ratio_rows(b: StarBuilder) -> DataFrame:
    """Students per teacher for every totals row with teachers and a student total."""
    t = label_totals(b.school_totals_fact, b.star(), ["total_students", "total_teachers"])
    return (t.filter((F.col("total_teachers") > 0) & F.col("total_students").isNotNull())
             .withColumn("students_per_teacher",
                         F.col("total_students").cast("double") / F.col("total_teachers")))


def teacher_student_ratio_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students per teacher for every school and year that has both totals."""
    return ratio_rows(_builder(spark, source_dir))


def ratio_outlier_schools(spark: SparkSession, source_dir: str, threshold: float = 3.0,
                          min_group: int = 5) -> DataFrame:
    """Schools whose students per teacher lie more than ``threshold`` median absolute
    deviations from their district's median in a school year."""
    r = ratio_rows(_builder(spark, source_dir)).withColumn("_d", district_key("district"))
    group = ["school_year", "_d"]
    med = r.groupBy(*group).agg(F.median("students_per_teacher").alias("district_median"),
                                F.count(F.lit(1)).alias("_n"))
    with_med = r.join(med.filter(F.col("_n") >= min_group), group)
    dev = with_med.withColumn("_abs", F.abs(F.col("students_per_teacher")
                                            - F.col("district_median")))
    mad = dev.groupBy(*group).agg(F.median("_abs").alias("_mad"))
    return (dev.join(mad, group)
               .filter((F.col("_mad") > 0) & (F.col("_abs") > threshold * F.col("_mad")))
               .select("school_year", "district", "school_code", "school_name",
                       "students_per_teacher", "district_median",
                       ((F.col("students_per_teacher") - F.col("district_median"))
                        / F.col("_mad")).alias("deviations")))


def approx_ratio_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of students per teacher across each district's schools."""
    r = ratio_rows(_builder(spark, source_dir))
    q = F.percentile_approx("students_per_teacher", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (r.groupBy("school_year", district_key("district").alias("_d"))
             .agg(F.min("district").alias("district"), F.count(F.lit(1)).alias("schools"),
                  q.alias("_q"))
             .select("school_year", "district", "schools", F.col("_q")[0].alias("q25"),
                     F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


# ---------------------------------------------------------------- representation

def representation_gap_by_district_frame(star) -> DataFrame:
    counts = views.category_counts_by_district(star)
    keys = ["school_year_id", "district_key", "type", "demographic"]
    students = counts.filter(F.col("role") == "Student").select(
        *keys, "school_year", "district", F.col("demographic_count").alias("_s"))
    teachers = counts.filter(F.col("role") == "Teacher").select(
        *keys, F.col("demographic_count").alias("_t"))
    totals = views.district_counts(star).select("school_year_id", "district_key",
                                                "district_teachers", "district_students")
    student_share = safe_ratio("_s", "district_students")
    teacher_share = safe_ratio(F.coalesce(F.col("_t"), F.lit(0)), "district_teachers")
    return (students.join(teachers, keys, "left")
                    .join(totals, ["school_year_id", "district_key"], "left")
                    .select("school_year", "district", "type", "demographic",
                            student_share.alias("student_share"),
                            teacher_share.alias("teacher_share"))
                    .withColumn("gap", F.col("teacher_share") - F.col("student_share")))


def representation_gap_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share among a district's teachers next to its share among students."""
    return representation_gap_by_district_frame(_builder(spark, source_dir).star())


def representation_gap_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share among a school's teachers next to its share among students."""
    star = _builder(spark, source_dir).star()
    counts = views.category_counts_by_school(star)
    keys = ["school_year_id", "school_id", "type", "demographic"]
    students = counts.filter(F.col("role") == "Student").select(
        *keys, "school_year", "school_code", "school", "district",
        F.col("demographic_count").alias("_s"))
    teachers = counts.filter(F.col("role") == "Teacher").select(
        *keys, F.col("demographic_count").alias("_t"))
    totals = views.school_counts(star).select("school_year_id", "school_id",
                                              "total_teachers", "total_students")
    student_share = safe_ratio("_s", "total_students")
    teacher_share = safe_ratio(F.coalesce(F.col("_t"), F.lit(0)), "total_teachers")
    return (students.join(teachers, keys, "left")
                    .join(totals, ["school_year_id", "school_id"], "left")
                    .select("school_year", "school_code", "school", "district", "type",
                            "demographic", student_share.alias("student_share"),
                            teacher_share.alias("teacher_share"))
                    .withColumn("gap", F.col("teacher_share") - F.col("student_share")))


def top_gap_districts(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per year and category, the ``k`` districts with the largest teacher-student share gap."""
    gaps = representation_gap_by_district_frame(_builder(spark, source_dir).star())
    w = Window.partitionBy("school_year", "type", "demographic").orderBy(
        F.abs("gap").desc(), F.col("district").asc())
    return (gaps.filter(F.col("gap").isNotNull())
                .withColumn("rank", F.row_number().over(w))
                .filter(F.col("rank") <= k)
                .select("school_year", "type", "demographic", "rank", "district", "gap"))


def multi_year_district_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """District category shares per year with the change from the previous school year."""
    b = _builder(spark, source_dir)
    shares = views.category_shares_by_district(b.star())
    # Recover the keys the shares were computed on (district key and start year).
    keyed = (shares.withColumn("district_key", district_key("district"))
                   .join(_year_starts(b).drop("school_year_id"), "school_year"))
    keys = ["district_key", "role", "type", "demographic"]
    prev = keyed.select(*keys, (F.col("year_start") + 1).alias("year_start"),
                        F.col("percent").alias("prev_percent"))
    return (keyed.join(prev, keys + ["year_start"], "left")
                 .select("school_year", "district", "role", "type", "demographic", "percent",
                         "prev_percent",
                         (F.col("percent") - F.col("prev_percent")).cast("decimal(12,2)")
                         .alias("change")))


# ---------------------------------------------------------------- schools over time

def school_year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each school code's totals per year next to the previous year's, from its first to
    its last year with data (years without data show NULL totals)."""
    b = _builder(spark, source_dir)
    years = _year_starts(b)
    codes = b.schools.select(F.col("id").alias("school_id"), "school_code")
    per_code = (b.school_totals_fact.join(codes, "school_id").join(years, "school_year_id")
                .groupBy("school_code", "year_start")
                .agg(F.sum("total_teachers").alias("total_teachers"),
                     F.sum("total_students").alias("total_students")))
    span = per_code.groupBy("school_code").agg(F.min("year_start").alias("_lo"),
                                               F.max("year_start").alias("_hi"))
    grid = (span.select("school_code", F.explode(F.sequence("_lo", "_hi")).alias("year_start"))
                .join(years, "year_start"))
    prev = per_code.select("school_code", (F.col("year_start") + 1).alias("year_start"),
                           F.col("total_teachers").alias("prev_teachers"),
                           F.col("total_students").alias("prev_students"))
    return (grid.join(per_code, ["school_code", "year_start"], "left")
                .join(prev, ["school_code", "year_start"], "left")
                .select("school_year", "school_code",
                        F.col("total_teachers").cast("long").alias("total_teachers"),
                        F.col("prev_teachers").cast("long").alias("prev_teachers"),
                        F.col("total_students").cast("long").alias("total_students"),
                        F.col("prev_students").cast("long").alias("prev_students")))


def coverage_gaps_by_school(spark: SparkSession, source_dir: str,
                            year: str = DEFAULT_YEAR) -> DataFrame:
    """Directory schools lacking a student total or teachers in the given year."""
    b = _builder(spark, source_dir)
    year_ids = b.years.filter(F.col("name") == year).select(F.col("id").alias("school_year_id"))
    totals = b.school_totals_fact.join(year_ids, "school_year_id", "left_semi")
    return (b.schools.select(F.col("id").alias("school_id"), "school_code", "name", "district")
            .join(totals, "school_id", "left")
            .filter(F.col("total_students").isNull() | F.col("total_teachers").isNull())
            .select("school_code", "name", "district",
                    F.col("total_students").isNotNull().alias("has_students"),
                    F.col("total_teachers").isNotNull().alias("has_teachers")))


def _person_school_years(b: StarBuilder) -> DataFrame:
    """Distinct (year_start, school_code, last_name, cert) of teachers with a certificate
    at directory schools."""
    codes = b.schools.select(F.col("school_code").alias("bldgn")).distinct()
    return (b.teachers.filter(F.col("cert").isNotNull())
            .join(codes, "bldgn", "left_semi")
            .join(_year_starts(b).drop("school_year"), "school_year_id")
            .select("year_start", F.col("bldgn").alias("school_code"), "last_name", "cert")
            .distinct())


def teacher_turnover_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school and year, how many teachers do not teach at that school the next year."""
    b = _builder(spark, source_dir)
    years = _year_starts(b)
    following = years.select((F.col("year_start") - 1).alias("year_start"))
    people = _person_school_years(b)
    nxt = people.select((F.col("year_start") - 1).alias("_ys"), F.col("school_code").alias("_sc"),
                        F.col("last_name").alias("_ln"), F.col("cert").alias("_ct"),
                        F.lit(1).alias("_stayed"))
    # Surnames may be NULL; a person matches itself with NULLs compared equal.
    same_person = ((F.col("year_start") == F.col("_ys")) & (F.col("school_code") == F.col("_sc"))
                   & F.col("last_name").eqNullSafe(F.col("_ln")) & (F.col("cert") == F.col("_ct")))
    return (people.join(following, "year_start", "left_semi")
                  .join(nxt, same_person, "left")
                  .groupBy("year_start", "school_code")
                  .agg(F.count(F.lit(1)).alias("teachers"),
                       F.coalesce(F.sum("_stayed"), F.lit(0)).cast("long").alias("stayed"))
                  .join(years, "year_start")
                  .select("school_year", "school_code", "teachers", "stayed",
                          (F.col("teachers") - F.col("stayed")).alias("left_count")))


def teacher_fte_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teachers' assignment percentages summed into full-time equivalents per school."""
    b = _builder(spark, source_dir)
    raw = b.src.raw("personnel")
    lo, hi = TEACHER_DUTIES
    years = b.years.select(F.col("id").alias("school_year_id"), F.col("name").alias("_y"))
    distinct_rows = (raw.filter(F.col("droot").between(lo, hi))
                     .join(years, trim_label("SchoolYear") == F.col("_y"), "left_semi")
                     .distinct()
                     .join(years, trim_label("SchoolYear") == F.col("_y")))
    fte = (distinct_rows.groupBy("school_year_id", "bldgn")
           .agg(F.sum(F.coalesce(F.col("asspct"), F.lit(0.0)) / 100.0).alias("fte"),
                F.sum(F.col("asspct").isNull().cast("long")).alias("unknown_pct_rows")))
    totals = teacher_totals_by_building(b.teachers, from_attributes=False)
    joined = attach_school(totals.join(fte, ["school_year_id", "bldgn"], "left"), b.schools)
    return label_totals(joined, b.star(), ["total_teachers", "fte", "unknown_pct_rows"],
                        keep_types=("fte",)).select(
        "school_year", "school_code", "school_name", "district", "total_teachers",
        F.col("fte").cast("double").alias("fte"), "unknown_pct_rows")


def experience_band(years: Column) -> tuple[Column, Column]:
    """(label, lowest year) of the experience band holding ``years``; NULL or negative
    experience is 'unknown' with no lowest year."""
    label = F.when(years.isNull() | (years < 0), F.lit("unknown"))
    low = F.when(years.isNull() | (years < 0), F.lit(None).cast("int"))
    for lo, hi in zip(EXPERIENCE_BAND_STARTS, EXPERIENCE_BAND_STARTS[1:]):
        label = label.when(years < hi, F.lit(f"{lo}-{hi - 1}"))
        low = low.when(years < hi, F.lit(lo))
    last = EXPERIENCE_BAND_STARTS[-1]
    return label.otherwise(F.lit(f"{last}+")), low.otherwise(F.lit(last))


def teacher_experience_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct teachers per district, year and band of years of experience, with the band's
    share of the district's teachers.

    A teacher counts once per district and year however many schools or duties they hold
    there; their experience is the largest value on those teaching rows.
    """
    b = _builder(spark, source_dir)
    lo, hi = TEACHER_DUTIES
    years = b.years.select(F.col("id").alias("school_year_id"), F.col("name").alias("school_year"))
    rows = (b.src.raw("personnel").filter(F.col("droot").between(lo, hi))
            .select(trim_label("SchoolYear").alias("school_year"),
                    conform_code("LastName").alias("last_name"), conform_code("cert").alias("cert"),
                    F.col("bldgn").cast("long").alias("bldgn"), "exp")
            .join(years, "school_year"))
    schools = b.schools.select(F.col("school_code").alias("bldgn"),
                               district_key("district").alias("_d"))
    # Person-level aggregation combines map-side, so a hot building or district costs
    # one partial row per person and task before the shuffle.
    persons = (rows.join(schools, "bldgn")
               .groupBy("school_year_id", "_d", "last_name", "cert")
               .agg(F.max("exp").alias("experience")))
    band, low = experience_band(F.col("experience"))
    counts = (persons.groupBy("school_year_id", "_d", band.alias("experience_band"),
                              low.alias("min_years"))
              .agg(F.count(F.lit(1)).alias("teachers")))
    names = b.schools.groupBy(district_key("district").alias("_d")).agg(
        F.min("district").alias("district"))
    # The window runs over the aggregated bands: a handful of rows per district and year.
    district_total = F.sum("teachers").over(Window.partitionBy("school_year_id", "_d"))
    return (counts.withColumn("district_teachers", district_total)
            .join(names, "_d").join(years, "school_year_id")
            .select("school_year", "district", "experience_band", "min_years",
                    F.col("teachers").cast("long").alias("teachers"),
                    F.col("district_teachers").cast("long").alias("district_teachers"),
                    rounded_share("teachers", "district_teachers").alias("percent")))


def approx_teacher_headcount_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct teachers per district and year (a person at several schools of
    the district counts once), from a mergeable distinct-count sketch."""
    b = _builder(spark, source_dir)
    schools = b.schools.select(F.col("school_code").alias("bldgn"), "district",
                               district_key("district").alias("_d"))
    person = F.struct("last_name", "cert")
    return (b.teachers.join(schools, "bldgn")
            .groupBy("school_year_id", "_d")
            .agg(F.approx_count_distinct(person, HEADCOUNT_RSD).alias("approx_teachers"),
                 F.min("district").alias("district"))
            .join(b.years.select(F.col("id").alias("school_year_id"),
                                 F.col("name").alias("school_year")), "school_year_id")
            .select("school_year", "district",
                    F.col("approx_teachers").cast("long").alias("approx_teachers")))


def late_extract_corrections(spark: SparkSession, source_dir: str,
                             cut: str | dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Teacher totals that changed after a cut time: snapshot (rows extracted up to the cut)
    against final (all rows), a missing side counting as 0."""
    b = _builder(spark, source_dir)
    cut_ts = F.lit(cut).cast("timestamp")
    snapshot = b.teachers.filter(F.col("extracted_at") <= cut_ts)
    snap = attach_school(teacher_totals_by_building(snapshot, from_attributes=False), b.schools)
    final = attach_school(teacher_totals_by_building(b.teachers, from_attributes=False), b.schools)
    keys = ["school_year_id", "school_id"]
    diff = (snap.withColumnRenamed("total_teachers", "snapshot_teachers")
            .join(final.withColumnRenamed("total_teachers", "final_teachers"), keys, "full")
            .select(*keys,
                    F.coalesce("snapshot_teachers", F.lit(0)).alias("snapshot_teachers"),
                    F.coalesce("final_teachers", F.lit(0)).alias("final_teachers"))
            .filter(F.col("snapshot_teachers") != F.col("final_teachers")))
    return label_totals(diff, b.star(), ["snapshot_teachers", "final_teachers"])
