"""The headcount star schema: four dimensions and two facts.

Dimensions
    school_year_dim (id = start year, both label spellings), school_dim (one row
    per conformed directory row), role_type_dim (Student, Teacher) and
    demographic_dim (nine categories of three types).

Facts (keyed by dimension ids)
    demographic_fact: mixed grain.  A teacher x school x year x category row
    with count 1, or a school x year x category row holding a student count.
    school_totals_fact: one row per year and school with the teacher and the
    student total side by side.  Totals live apart from the categories because
    categories are not additive (a person may report several races or none).

Teacher rules
    A teacher is a staff row with a duty code in the teacher range whose year
    label matches a year name and whose building matches a directory school.
    Identity is (year, last_name, cert, building) with NULLs equal; a building
    held by k directory rows yields k copies.  Each attribute (race, sex,
    hispanic) is deduplicated per teacher on its own, before a race string is
    split into letters, so one teacher recorded as 'B' and 'BW' adds 2 to Black
    and 1 to the total.

All three attributes and the identity itself come from one read of the staff
table: each teacher's values are collected into sets, aggregating map-side
before the shuffle so a hot building or an identity shared by many rows stays
cheap, and then unpivoted into (attribute, value).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import trim_label
from rollbook.operators.keys import with_row_ids
from rollbook.operators.lookup import bounded_collect
from rollbook.operators.reshape import distinct_headcount, fact_union, mapped_unpivot
from rollbook.operators.upsert import column_upsert
from rollbook.plans.inputs import HeadcountSources

# Duty codes of teaching assignments (inclusive range).
TEACHER_DUTIES = (31, 34)

# Role seed rows: (id, name).
ROLES = [(1, "Student"), (2, "Teacher")]
STUDENT_ROLE_ID = 1
TEACHER_ROLE_ID = 2

# Teacher attributes and the column each comes from.
TEACHER_ATTRIBUTES = ("race", "sex", "hispanic")

# Flag value that marks a Hispanic teacher, and the category it maps to.
HISPANIC_FLAG = "Y"
HISPANIC_CODE = "H"

TEACHER_IDENTITY = ["school_year_id", "last_name", "cert", "bldgn"]
FACT_KEYS = ["school_year_id", "school_id", "role_type_id", "demographic_id"]

# Upper bound on the rows of the column-to-category mapping (it names columns
# of the enrolment table, so it can never be large).
MAX_MAPPING_ROWS = 256


# ---------------------------------------------------------------- dimensions

def school_year_dim(school_years: DataFrame) -> DataFrame:
    """id (start year), name ('2016-2017'), abbreviated ('2016-17'), year_start, year_end."""
    return school_years.select(
        F.col("id").cast("long").alias("id"),
        trim_label("name").alias("name"),
        trim_label("abbreviated").alias("abbreviated"),
        F.col("year_start").cast("int").alias("year_start"),
        F.col("year_end").cast("int").alias("year_end"),
    )


def demographic_dim(demographic_codes: DataFrame) -> DataFrame:
    """id, name, type, letter_code copied from the category table."""
    return demographic_codes.select(
        F.col("id").cast("long").alias("id"), "name", "type", "letter_code")


def role_type_dim(spark: SparkSession) -> DataFrame:
    """The two roles whose counts the build takes: Student and Teacher.

    Spark does not know that they are few, and would deal facts out by role, to two tasks.
    """
    return F.broadcast(spark.createDataFrame(ROLES, "id bigint, name string"))


def school_dim(directory: DataFrame) -> DataFrame:
    """One row per conformed directory row, repeats included, with a reproducible id."""
    schools = directory.select(
        F.col("school_name").alias("name"), "school_code", "district")
    return with_row_ids(schools, ["school_code", "name", "district"], "id").select(
        "id", "name", "school_code", "district")


def student_column_mapping(student_columns: DataFrame) -> list[tuple[str, str]]:
    """(count column, category code) pairs, in a stable order."""
    rows = bounded_collect(student_columns.select("name", "code"), MAX_MAPPING_ROWS)
    return sorted((r["name"], r["code"]) for r in rows)


# ---------------------------------------------------------------- teachers

def teacher_rows(personnel: DataFrame, years: DataFrame,
                 duties: tuple[int, int] = TEACHER_DUTIES) -> DataFrame:
    """Teaching assignments of known years, with the year id attached."""
    lo, hi = duties
    year_ids = years.select(F.col("id").alias("school_year_id"),
                            F.col("name").alias("school_year"))
    return (personnel.filter(F.col("droot").between(lo, hi))
                     .join(year_ids, "school_year")
                     .drop("school_year"))


def teacher_values(teachers: DataFrame, attributes=TEACHER_ATTRIBUTES) -> DataFrame:
    """One row per teacher with the set of values recorded for each attribute (NULLs left out)."""
    return teachers.groupBy(*TEACHER_IDENTITY).agg(*[F.collect_set(a).alias(a) for a in attributes])


def unpivot_values(values: DataFrame, attributes=TEACHER_ATTRIBUTES, include_identity: bool = False) -> DataFrame:
    """(teacher, attribute, value) rows of the sets that ``teacher_values`` gives.

    With ``include_identity`` an extra ('identity', NULL) row per teacher lets
    the totals share the same pass.
    """
    def item(attribute: str, value: Column) -> Column:
        return F.struct(F.lit(attribute).alias("attribute"), value.alias("value"))

    def items(attribute: str) -> Column:
        return F.transform(attribute, lambda value: item(attribute, value))

    found = [items(a) for a in attributes]
    if include_identity:
        found.append(F.array(item("identity", F.lit(None).cast("string"))))
    return values.select(*TEACHER_IDENTITY, F.inline(F.concat(*found)))


def teacher_attributes(teachers: DataFrame, attributes=TEACHER_ATTRIBUTES,
                       include_identity: bool = False) -> DataFrame:
    """Distinct (teacher, attribute, value) rows, without NULL values, from a single read of the staff rows.

    Each teacher's values are collected into sets, so one row per teacher is
    shuffled and held, not one per value.
    """
    return unpivot_values(teacher_values(teachers, attributes), attributes, include_identity)


def attribute_codes(attrs: DataFrame) -> DataFrame:
    """One row per (teacher, attribute, category code) implied by the attribute value.

    race: each distinct letter of the string; sex: the value itself;
    hispanic: the Hispanic code when the flag is set.  NULL and '' give nothing.
    """
    a, v = F.col("attribute"), F.col("value")
    codes = (F.when(a == "race", F.array_distinct(F.split(v, "")))
              .when(a == "sex", F.array(v))
              .when((a == "hispanic") & (v == HISPANIC_FLAG), F.array(F.lit(HISPANIC_CODE))))
    return (attrs.select(*TEACHER_IDENTITY, "attribute", F.explode(codes).alias("code"))
                 .filter(F.col("code").isNotNull() & (F.col("code") != "")))


def teacher_unit_facts(codes: DataFrame, schools: DataFrame, categories: DataFrame) -> DataFrame:
    """Keyed unit facts: a count of 1 per teacher, school and matched category."""
    cat = categories.select(F.col("id").alias("demographic_id"), F.col("letter_code"))
    sch = schools.select(F.col("id").alias("school_id"), F.col("school_code"))
    return (codes.join(cat, F.col("code") == F.col("letter_code"))
                 .join(sch, F.col("bldgn") == F.col("school_code"))
                 .select("school_year_id", "school_id",
                         F.lit(TEACHER_ROLE_ID).cast("long").alias("role_type_id"),
                         "demographic_id", F.lit(1).cast("long").alias("count")))


def teacher_totals_by_building(teachers_or_attrs: DataFrame, from_attributes: bool) -> DataFrame:
    """Distinct teachers per (school_year_id, bldgn)."""
    if from_attributes:
        ids = teachers_or_attrs.filter(F.col("attribute") == "identity")
        return ids.groupBy("school_year_id", "bldgn").agg(
            F.count(F.lit(1)).alias("total_teachers"))
    return distinct_headcount(teachers_or_attrs, ["school_year_id", "bldgn"],
                              ["last_name", "cert"], "total_teachers")


def attach_school(by_building: DataFrame, schools: DataFrame, key: str = "bldgn") -> DataFrame:
    """Replace a building code by the ids of every directory school holding it."""
    sch = schools.select(F.col("id").alias("school_id"), F.col("school_code"))
    return (by_building.join(sch, F.col(key) == F.col("school_code"))
                       .drop(key, "school_code"))


# ---------------------------------------------------------------- students

def student_rows(students: DataFrame, years: DataFrame, schools: DataFrame) -> DataFrame:
    """Enrolment rows of known years and directory schools (one copy per matching school)."""
    year_ids = years.select(F.col("id").alias("school_year_id"),
                            F.col("abbreviated").alias("school_year"))
    return attach_school(students.join(year_ids, "school_year").drop("school_year"),
                         schools, key="building_number")


def student_fact_candidates(rows: DataFrame, mapping, categories: DataFrame) -> DataFrame:
    """Nine category rows per enrolment row; count and category may be NULL."""
    long_rows = mapped_unpivot(rows, ["school_year_id", "school_id"], mapping, "code", "count")
    cat = categories.select(F.col("id").alias("demographic_id"), F.col("letter_code"))
    return (long_rows.join(cat, F.col("code") == F.col("letter_code"), "left")
                     .select("school_year_id", "school_id",
                             F.lit(STUDENT_ROLE_ID).cast("long").alias("role_type_id"),
                             "demographic_id", "count", "code"))


def student_totals_keyed(students: DataFrame, years: DataFrame, schools: DataFrame) -> DataFrame:
    """Largest non-null TotalEnrollment per (school_year_id, school_id); categories never summed."""
    year_ids = years.select(F.col("id").alias("school_year_id"),
                            F.col("abbreviated").alias("school_year"))
    per_building = (students.join(year_ids, "school_year")
                    .groupBy("school_year_id", "building_number")
                    .agg(F.max("total_enrollment").alias("total_students")))
    return attach_school(per_building, schools, key="building_number")


# ---------------------------------------------------------------- star

@dataclass
class Star:
    """Dimensions and keyed facts of one build, as DataFrames (lazy or stored)."""

    school_year_dim: DataFrame
    school_dim: DataFrame
    role_type_dim: DataFrame
    demographic_dim: DataFrame
    demographic_fact: DataFrame
    school_totals_fact: DataFrame


class StarBuilder:
    """Lazy plans of every star table over one set of sources."""

    def __init__(self, src: HeadcountSources, duties: tuple[int, int] = TEACHER_DUTIES):
        self.src = src
        self.duties = duties

    @cached_property
    def years(self) -> DataFrame:
        return school_year_dim(self.src.school_years)

    @cached_property
    def schools(self) -> DataFrame:
        return school_dim(self.src.directory)

    @cached_property
    def roles(self) -> DataFrame:
        return role_type_dim(self.src.spark)

    @cached_property
    def categories(self) -> DataFrame:
        return demographic_dim(self.src.demographic_codes)

    @cached_property
    def mapping(self) -> list[tuple[str, str]]:
        return student_column_mapping(self.src.student_columns)

    @cached_property
    def teachers(self) -> DataFrame:
        return teacher_rows(self.src.personnel, self.years, self.duties)

    @cached_property
    def teacher_values(self) -> DataFrame:
        """One row per teacher; builds that store it read the staff rows once."""
        return teacher_values(self.teachers)

    @property
    def teacher_attrs(self) -> DataFrame:
        """The shared distinct behind all teacher facts and the teacher totals."""
        return unpivot_values(self.teacher_values, include_identity=True)

    def teacher_facts(self, attributes=TEACHER_ATTRIBUTES) -> DataFrame:
        if tuple(attributes) == TEACHER_ATTRIBUTES:
            attrs = self.teacher_attrs.filter(F.col("attribute") != "identity")
        else:
            attrs = teacher_attributes(self.teachers, attributes)
        return teacher_unit_facts(attribute_codes(attrs), self.schools, self.categories)

    @cached_property
    def student_candidates(self) -> DataFrame:
        rows = student_rows(self.src.students, self.years, self.schools)
        return student_fact_candidates(rows, self.mapping, self.categories)

    @cached_property
    def student_facts(self) -> DataFrame:
        """Student category facts that pass the not-null checks."""
        return (self.student_candidates
                .filter(F.col("count").isNotNull() & F.col("demographic_id").isNotNull())
                .drop("code"))

    @cached_property
    def student_quarantine(self) -> DataFrame:
        """Student category rows rejected from the fact, with the reason."""
        c = self.student_candidates
        reason = (F.when(F.col("demographic_id").isNull(), F.lit("unknown_category"))
                   .otherwise(F.lit("null_count")))
        return (c.filter(F.col("count").isNull() | F.col("demographic_id").isNull())
                 .withColumn("reason", reason))

    @cached_property
    def demographic_fact(self) -> DataFrame:
        return fact_union(self.teacher_facts(), self.student_facts)

    @cached_property
    def teacher_totals(self) -> DataFrame:
        by_building = teacher_totals_by_building(self.teacher_attrs, from_attributes=True)
        return attach_school(by_building, self.schools)

    @cached_property
    def student_totals(self) -> DataFrame:
        return student_totals_keyed(self.src.students, self.years, self.schools)

    @cached_property
    def school_totals_fact(self) -> DataFrame:
        target = self.teacher_totals.withColumn("total_students", F.lit(None).cast("long"))
        return column_upsert(target, self.student_totals,
                             ["school_year_id", "school_id"], ["total_students"])

    def star(self) -> Star:
        return Star(self.years, self.schools, self.roles, self.categories,
                    self.demographic_fact, self.school_totals_fact)


def label_facts(fact: DataFrame, star: Star, keep=()) -> DataFrame:
    """Replace the dimension ids of fact rows by their labels.

    Output: school_year, school_code, school_name, district, role, type,
    demographic, count and the columns to ``keep``.  The dimensions are small
    and joined by id.
    """
    y = star.school_year_dim.select(F.col("id").alias("school_year_id"),
                                    F.col("name").alias("school_year"))
    s = star.school_dim.select(F.col("id").alias("school_id"), "school_code",
                               F.col("name").alias("school_name"), "district")
    r = star.role_type_dim.select(F.col("id").alias("role_type_id"), F.col("name").alias("role"))
    d = star.demographic_dim.select(F.col("id").alias("demographic_id"), "type",
                                    F.col("name").alias("demographic"))
    return (fact.join(y, "school_year_id").join(s, "school_id").join(r, "role_type_id")
                .join(d, "demographic_id", "left")
                .select("school_year", "school_code", "school_name", "district", "role",
                        "type", "demographic", F.col("count").cast("long").alias("count"), *keep))


def label_totals(totals: DataFrame, star: Star, columns, keep_types=()) -> DataFrame:
    """Attach year label and school attributes to keyed totals.

    Measures are returned as bigint, except those listed in ``keep_types``.
    """
    y = star.school_year_dim.select(F.col("id").alias("school_year_id"),
                                    F.col("name").alias("school_year"))
    s = star.school_dim.select(F.col("id").alias("school_id"), "school_code",
                               F.col("name").alias("school_name"), "district")
    return (totals.join(y, "school_year_id").join(s, "school_id")
                  .select("school_year", "school_code", "school_name", "district",
                          *[F.col(c) if c in keep_types else F.col(c).cast("long").alias(c)
                            for c in columns]))
