"""Data-quality jobs: integrity checks of the build and findings in the raw sources.

Every check is a declarative aggregate, anti-join or semi-join over whole
tables and returns its findings as rows; nothing is sampled or capped.  The
distinct race strings, codes and keys that some checks inspect are reduced
by a partial aggregate before any shuffle, so a hot building or code does
not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import district_key, parse_school_code, trim_label
from rollbook.operators.checks import (
    check_foreign_key,
    check_max_length,
    check_not_null,
    check_unique,
    count_repeats,
    repeated_rows,
)
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import TEACHER_DUTIES, StarBuilder, label_facts
from rollbook.sources.schemas import NAME_WIDTH, PERSONNEL, STUDENT_COUNT_COLUMNS, \
    STUDENT_SUBTOTAL_COLUMN
from rollbook.sources.warehouse import run_dir

# Race letters a staff record may hold (the staff file has no multi-race code).
STAFF_RACE_LETTERS = "WBIAP"
# Allowed conformed sex and Hispanic flag values.
SEX_VALUES = ("M", "F")
HISPANIC_VALUES = ("Y", "N")
# Validation reasons, in the order they are listed on a quarantined row.
REASONS = ("bad_year", "no_building", "no_duty", "bad_race")

# Race count columns (the six race categories) used by the race-sum rule.
RACE_COUNT_COLUMNS = ["NumberAsian", "NumberPacificIslander",
                      "NumberAmericanIndianorAlaskanNative", "NumberBlack", "NumberWhite",
                      "NumberTwoOrMoreRaces"]


def _is_teacher(droot="droot"):
    lo, hi = TEACHER_DUTIES
    return F.col(droot).between(lo, hi)


def _builder(spark, source_dir) -> StarBuilder:
    return StarBuilder(HeadcountSources(spark, source_dir))


# ---------------------------------------------------------------- build checks

def fact_not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unfiltered student facts with a NULL count or category; schools missing name or district."""
    b = _builder(spark, source_dir)
    facts = label_facts(b.student_candidates, b.star())
    return check_not_null(facts, ["count", "demographic"], "student_facts").unionByName(
        check_not_null(b.schools, ["name", "district"], "school_dim"))


def totals_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that would set one school total twice, and repeated keys in the totals fact."""
    b = _builder(spark, source_dir)
    codes = b.schools.select(F.col("school_code").alias("building_number")).distinct()
    years = b.years.select(F.col("abbreviated").alias("school_year")).distinct()
    matched = (b.src.students.select("school_year", "building_number")
               .join(years, "school_year", "left_semi")
               .join(codes, "building_number", "left_semi"))
    student_dups = (check_unique(matched, ["school_year", "building_number"])
                    .select(F.lit("student_input").alias("check_name"), "school_year",
                            F.col("building_number").alias("school_code"),
                            F.col("occurrences").cast("long")))
    totals_dups = (check_unique(b.school_totals_fact, ["school_year_id", "school_id"])
                   .join(b.years.select(F.col("id").alias("school_year_id"),
                                        F.col("name").alias("school_year")), "school_year_id")
                   .join(b.schools.select(F.col("id").alias("school_id"), "school_code"),
                         "school_id")
                   .select(F.lit("school_totals_fact").alias("check_name"), "school_year",
                           "school_code", F.col("occurrences").cast("long")))
    return student_dups.unionByName(totals_dups)


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose year, school, role or category has no dimension row."""
    star = _builder(spark, source_dir).star()
    checks = [
        ("demographic_fact", star.demographic_fact, "school_year_id", "school_year_dim",
         star.school_year_dim),
        ("demographic_fact", star.demographic_fact, "school_id", "school_dim", star.school_dim),
        ("demographic_fact", star.demographic_fact, "role_type_id", "role_type_dim",
         star.role_type_dim),
        ("demographic_fact", star.demographic_fact, "demographic_id", "demographic_dim",
         star.demographic_dim),
        ("school_totals_fact", star.school_totals_fact, "school_year_id", "school_year_dim",
         star.school_year_dim),
        ("school_totals_fact", star.school_totals_fact, "school_id", "school_dim",
         star.school_dim),
    ]
    parts = [check_foreign_key(fact, key, dim, "id")
             .agg(F.count(F.lit(1)).alias("violations"))
             .select(F.lit(table).alias("table_name"), F.lit(dim_name).alias("dimension"),
                     "violations")
             for table, fact, key, dim_name, dim in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)


# ---------------------------------------------------------------- raw checks

def raw_schema_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values breaking declared types, text widths or the known school years."""
    src = HeadcountSources(spark, source_dir)
    years = src.school_years
    directory = src.raw("school_directory")
    code = parse_school_code("SchoolCode")
    not_integer = (directory.filter(code.isNull())
                   .agg(F.count(F.lit(1)).alias("violations"),
                        F.min("SchoolCode").alias("example"))
                   .select(F.lit("school_directory").alias("table_name"),
                           F.lit("SchoolCode").alias("column_name"),
                           F.lit("not_integer").alias("rule"), "violations", "example"))
    too_long = (check_max_length(directory, {"SchoolName": NAME_WIDTH, "LEAName": NAME_WIDTH},
                                 "school_directory", measure=F.rtrim)
                .select("table_name", "column_name", F.lit("too_long").alias("rule"),
                        "violations", "example"))

    def unknown_year(table: str, label_col: str) -> DataFrame:
        labels = years.select(trim_label(label_col).alias("_label"))
        raw = src.raw(table).select("SchoolYear")
        return (raw.join(labels, trim_label("SchoolYear") == F.col("_label"), "left_anti")
                .agg(F.count(F.lit(1)).alias("violations"), F.min("SchoolYear").alias("example"))
                .select(F.lit(table).alias("table_name"), F.lit("SchoolYear").alias("column_name"),
                        F.lit("unknown_year").alias("rule"), "violations", "example"))

    out = (not_integer.unionByName(too_long)
           .unionByName(unknown_year("personnel", "name"))
           .unionByName(unknown_year("students", "abbreviated")))
    return out.filter(F.col("violations") > 0).withColumn(
        "violations", F.col("violations").cast("long"))


def unknown_buildings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Building codes in staff or enrolment rows that match no directory school."""
    src = HeadcountSources(spark, source_dir)
    codes = src.directory.select(F.col("school_code").alias("_code")).distinct()
    staff = (src.raw("personnel").select(F.col("bldgn").alias("building_code"),
                                         _is_teacher().cast("long").alias("_t"))
             .join(codes, F.col("building_code") == F.col("_code"), "left_anti")
             .groupBy("building_code")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum("_t"), F.lit(0)).alias("teacher_rows"))
             .select(F.lit("personnel").alias("source"), "building_code", "rows",
                     F.col("teacher_rows").cast("long")))
    pupils = (src.raw("students").select(F.col("BuildingNumber").alias("building_code"))
              .join(codes, F.col("building_code") == F.col("_code"), "left_anti")
              .groupBy("building_code").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("students").alias("source"), "building_code", "rows",
                      F.lit(0).cast("long").alias("teacher_rows")))
    return staff.unionByName(pupils)


def invalid_race_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race strings with letters that are not race codes, and sex or Hispanic values outside
    their allowed sets, with the number of (teacher) rows holding them."""
    src = HeadcountSources(spark, source_dir)
    p = src.personnel
    allowed = (src.demographic_codes.filter(F.col("type") == "Race")
               .select(F.col("letter_code").alias("_letter")).distinct())
    items = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                      for a in ("race", "sex", "hispanic")])
    per_value = (p.select(_is_teacher().cast("long").alias("_t"), F.inline(items))
                 .filter(F.col("value").isNotNull() & (F.col("value") != ""))
                 .groupBy("attribute", "value")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("teacher_rows")))
    races = per_value.filter(F.col("attribute") == "race")
    bad_races = (races.select("value", F.explode(F.split("value", "")).alias("_letter"))
                 .join(allowed, "_letter", "left_anti").select("value").distinct())
    bad_race_rows = races.join(bad_races, "value", "left_semi")
    others = per_value.filter(
        ((F.col("attribute") == "sex") & ~F.col("value").isin(*SEX_VALUES))
        | ((F.col("attribute") == "hispanic") & ~F.col("value").isin(*HISPANIC_VALUES)))
    return bad_race_rows.unionByName(others).select("attribute", "value", "rows", "teacher_rows")


def implausible_student_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment rows whose counts contradict each other or their total, one row per rule."""
    s = HeadcountSources(spark, source_dir).raw("students")
    total = F.col("TotalEnrollment").cast("long")
    counts = [F.col(c).cast("long") for c in STUDENT_COUNT_COLUMNS + [STUDENT_SUBTOTAL_COLUMN]]
    any_null = F.lit(False)
    for c in counts + [total]:
        any_null = any_null | c.isNull()
    counts_null = F.lit(False)
    for c in counts:
        counts_null = counts_null | c.isNull()
    any_negative = F.lit(False)
    for c in counts:
        any_negative = any_negative | (c < 0)
    gender = F.col("NumberMales").cast("long") + F.col("NumberFemales").cast("long")
    race = F.col("NumberHispanic").cast("long")
    for c in RACE_COUNT_COLUMNS:
        race = race + F.col(c).cast("long")
    subtotal_parts = (F.col("NumberAsian").cast("long")
                      + F.col("NumberPacificIslander").cast("long"))
    subtotal = F.col(STUDENT_SUBTOTAL_COLUMN).cast("long")
    null_long = F.lit(None).cast("long")

    def rule(name, failed, expected, actual):
        return F.when(failed, F.struct(F.lit(name).alias("rule"), expected.alias("expected"),
                                       actual.alias("actual")))

    # A comparison involving a NULL yields NULL, so the rule is not reported for it.
    checks = F.array(
        rule("gender_sum", F.coalesce(gender != total, F.lit(False)), total, gender),
        rule("race_sum", F.coalesce(race != total, F.lit(False)), total, race),
        rule("subtotal", F.coalesce(subtotal != subtotal_parts, F.lit(False)),
             subtotal_parts, subtotal),
        rule("negative", ~counts_null & any_negative, null_long, null_long),
        rule("null_count", any_null, null_long, null_long),
    )
    return (s.select(F.col("BuildingNumber").alias("building_number"),
                     trim_label("SchoolYear").alias("school_year"),
                     F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("r"))
             .select("building_number", "school_year", "r.rule", "r.expected", "r.actual"))


def duplicate_student_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """School years reported more than once, with exact repeats told from restatements."""
    s = HeadcountSources(spark, source_dir).raw("students")
    everything = F.struct(*[F.col(c) for c in s.columns])
    return (s.groupBy(F.col("BuildingNumber").alias("building_number"),
                      trim_label("SchoolYear").alias("school_year"))
             .agg(F.count(F.lit(1)).alias("occurrences"),
                  F.count_distinct(everything).alias("distinct_versions"),
                  F.min("TotalEnrollment").cast("long").alias("min_total"),
                  F.max("TotalEnrollment").cast("long").alias("max_total"))
             .filter(F.col("occurrences") >= 2))


def directory_duplicate_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory codes held by several rows, with the distinct names found under them."""
    d = HeadcountSources(spark, source_dir).directory
    names = d.select("school_code", F.col("school_name").alias("name")).distinct()
    per_code_names = names.groupBy("school_code").agg(
        F.count_distinct(F.lower("name")).alias("distinct_names"),
        F.sort_array(F.collect_list("name")).alias("names"))
    rows = d.groupBy("school_code").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)
    return rows.join(per_code_names, "school_code").select(
        "school_code", "rows", "distinct_names", "names")


def duplicate_staff_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole staff rows delivered more than once, with their number of copies."""
    return repeated_rows(HeadcountSources(spark, source_dir).raw("personnel"), "copies")


def same_name_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    """School names held by several directory schools within one district."""
    schools = _builder(spark, source_dir).schools
    return (schools.groupBy(district_key("district").alias("_d"),
                            F.lower(F.rtrim("name")).alias("_n"))
            .agg(F.min("district").alias("district"), F.min("name").alias("name"),
                 F.count(F.lit(1)).alias("school_count"),
                 F.array_sort(F.collect_set("school_code")).alias("school_codes"))
            .filter(F.col("school_count") >= 2)
            .select("district", "name", "school_count", "school_codes"))


def duty_code_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments, distinct staff and buildings per school year and duty code."""
    p = HeadcountSources(spark, source_dir).personnel
    return (p.groupBy("school_year", "droot")
             .agg(F.count(F.lit(1)).alias("assignments"),
                  F.count_distinct(F.struct("last_name", "cert")).alias("staff"),
                  F.count_distinct("bldgn").alias("buildings"))
             .withColumn("is_teacher", _is_teacher()))


# ---------------------------------------------------------------- identities

def _matched_teachers(b: StarBuilder) -> DataFrame:
    """Teacher rows of known years whose building is a directory school (no copies)."""
    codes = b.schools.select(F.col("school_code").alias("bldgn")).distinct()
    years = b.years.select(F.col("id").alias("school_year_id"), F.col("name").alias("school_year"))
    return (b.teachers.join(codes, "bldgn", "left_semi")
            .join(years, "school_year_id"))


def multi_school_teachers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teachers (with a certificate) teaching at two or more schools in one school year."""
    b = _builder(spark, source_dir)
    t = _matched_teachers(b).filter(F.col("cert").isNotNull())
    pairs = t.select("school_year", "last_name", "cert",
                     F.col("bldgn").alias("school_code")).distinct()
    return (pairs.groupBy("school_year", "last_name", "cert")
            .agg(F.count(F.lit(1)).alias("school_count"),
                 F.sort_array(F.collect_list("school_code")).alias("school_codes"))
            .filter(F.col("school_count") >= 2))


def cert_identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificate numbers used with more than one surname, across all duties and years."""
    p = HeadcountSources(spark, source_dir).personnel.filter(
        F.col("cert").isNotNull() & F.col("last_name").isNotNull())
    years = p.groupBy("cert").agg(F.min("school_year").alias("first_year"),
                                  F.max("school_year").alias("last_year"))
    names = (p.select("cert", "last_name").distinct()
             .groupBy("cert").agg(F.count(F.lit(1)).alias("name_count"),
                                  F.sort_array(F.collect_list("last_name")).alias("last_names"))
             .filter(F.col("name_count") >= 2))
    return names.join(years, "cert").select("cert", "name_count", "last_names",
                                            "first_year", "last_year")


def teacher_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teachers recorded with two or more race, sex or Hispanic values in one year and school."""
    b = _builder(spark, source_dir)
    t = _matched_teachers(b)
    items = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                      for a in ("race", "sex", "hispanic")])
    values = (t.select("school_year", "last_name", "cert", "bldgn", F.inline(items))
              .filter(F.col("value").isNotNull()).distinct())
    return (values.groupBy("school_year", "last_name", "cert", "bldgn", "attribute")
            .agg(F.count(F.lit(1)).alias("value_count"),
                 F.sort_array(F.collect_list("value")).alias("values"))
            .filter(F.col("value_count") >= 2))


# ---------------------------------------------------------------- validated load

def staff_reasons(raw: DataFrame, years: DataFrame) -> DataFrame:
    """Raw staff rows with ``reasons`` (validation failures, in REASONS order) and the
    long year name ``_year_name`` their label resolves to (NULL if none)."""
    labels = (years.select(trim_label("name").alias("_label"), trim_label("name").alias("_year_name"))
              .unionByName(years.select(trim_label("abbreviated").alias("_label"),
                                        trim_label("name").alias("_year_name"))))
    with_year = raw.join(labels, trim_label("SchoolYear") == F.col("_label"), "left").drop("_label")
    race = F.upper(F.trim("race"))
    checks = [
        (REASONS[0], F.col("_year_name").isNull()),
        (REASONS[1], F.col("bldgn").isNull()),
        (REASONS[2], F.col("droot").isNull()),
        (REASONS[3], F.coalesce(race.rlike(f"[^{STAFF_RACE_LETTERS}]"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks]),
                       lambda x: x.isNotNull())
    return with_year.withColumn("reasons", reasons)


def validated_staff_load(spark: SparkSession, source_dir: str, output: str | None = None,
                         quarantine_output: str | None = None) -> DataFrame:
    """Load the staff extract with validation; return the quarantined rows with reasons.

    Valid rows are written conformed (as the staff ingest, with an abbreviated
    year rewritten to its long name); invalid rows go to a quarantine table.
    """
    from rollbook.sources.ingest import conform_personnel

    src = HeadcountSources(spark, source_dir)
    checked = staff_reasons(src.raw("personnel"), src.school_years)
    base = output or run_dir(spark, "ingest/validated_personnel")
    valid = (checked.filter(F.size("reasons") == 0)
             .withColumn("SchoolYear", F.col("_year_name")))
    conform_personnel(valid).write.parquet(base)
    bad = checked.filter(F.size("reasons") > 0).select(*PERSONNEL.fieldNames(), "reasons")
    qpath = quarantine_output or base + "_quarantine"
    bad.write.parquet(qpath)
    return spark.read.parquet(qpath)


# ---------------------------------------------------------------- summary

def data_quality_report(spark: SparkSession, source_dir: str, year: str = "2016-2017",
                        output: str | None = None) -> DataFrame:
    """Number of findings per check for one load, written next to the build."""
    b = _builder(spark, source_dir)

    def count_rows(name, df):
        return df.agg(F.count(F.lit(1)).cast("long").alias("findings")).select(
            F.lit(name).alias("check_name"), "findings")

    repeated = count_repeats(b.src.raw("personnel"), "findings").select(
        F.lit("repeated_staff_rows").alias("check_name"), "findings")
    schema = raw_schema_violations(spark, source_dir).agg(
        F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("findings")).select(
        F.lit("schema").alias("check_name"), "findings")
    totals = b.school_totals_fact.join(
        b.years.filter(F.col("name") == year).select(F.col("id").alias("school_year_id")),
        "school_year_id", "left_semi")
    missing = totals.agg(
        F.sum(F.col("total_students").isNull().cast("long")).alias("s"),
        F.sum(F.col("total_teachers").isNull().cast("long")).alias("t"))
    parts = [
        count_rows("unknown_buildings", unknown_buildings(spark, source_dir)),
        count_rows("invalid_codes", invalid_race_codes(spark, source_dir)),
        count_rows("implausible_student_counts", implausible_student_counts(spark, source_dir)),
        count_rows("duplicate_student_keys", duplicate_student_rows(spark, source_dir)),
        count_rows("duplicate_directory_codes", directory_duplicate_codes(spark, source_dir)),
        schema,
        repeated,
        missing.select(F.lit("schools_without_students").alias("check_name"),
                       F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("findings")),
        missing.select(F.lit("schools_without_teachers").alias("check_name"),
                       F.coalesce(F.col("t"), F.lit(0)).cast("long").alias("findings")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = output or run_dir(spark, "quality/data_quality_report")
    out.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)
