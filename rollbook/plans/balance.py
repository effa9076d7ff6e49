"""How evenly each category's students are spread, and whether they meet teachers like them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.shares import safe_ratio
from rollbook.functions.text import district_key
from rollbook.plans import views
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import STUDENT_ROLE_ID, TEACHER_ROLE_ID, Star, StarBuilder

# Staff race codes have no letter for people of two or more races.
STUDENT_ONLY_CODE = "2"
LEAST_DISSIMILARITY = 1e-12


def dissimilarity(star: Star) -> DataFrame:
    """Index of dissimilarity of each student category over a district's schools, by year.

    It is half the sum over the schools of |a/A - b/B|, where a counts the category's students and b
    those of the other categories of its set (the genders, or the races with Hispanics).  A school
    without the category has no row here; its share of b is taken from the sums over all schools.
    """
    counts = views.category_counts_by_school(star).select(
        "school_year", "school_year_id", "school_id", district_key("district").alias("district_key"),
        (F.col("type") == "Gender").alias("gender"), "type", "demographic", F.col("demographic_count").alias("a"))
    district = ["school_year_id", "district_key", "gender"]
    schools = counts.groupBy(*district, "school_id").agg(F.sum("a").alias("in_school"))
    sets = schools.groupBy(*district).agg(F.sum("in_school").alias("in_set"), F.sum(F.abs("in_school")).alias("size"))
    categories = counts.groupBy(*district, "type", "demographic").agg(F.sum("a").alias("students"))

    others = F.col("in_set") - F.col("students")
    apart = F.abs(safe_ratio("a", "students") - safe_ratio(F.col("in_school") - F.col("a"), others))
    absent = safe_ratio(F.col("size") - F.sum(F.abs("in_school")), F.abs(others))
    value = (F.sum(apart) + absent) / 2
    return (counts.join(schools, [*district, "school_id"]).join(categories, [*district, "type", "demographic"])
            .join(sets, district)
            .groupBy("school_year", "district_key", "type", "demographic", "students", "in_set", "size")
            .agg(value.alias("value"))
            .join(views.district_names(star), "district_key")
            .select("school_year", "district", "type", "demographic", "students",
                    F.when(F.col("value") < LEAST_DISSIMILARITY, 0.0).otherwise(F.col("value")).alias("dissimilarity")))


def student_segregation_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unevenly each category's students are spread over the schools of a district, per year."""
    b = StarBuilder(HeadcountSources(spark, source_dir))
    return dissimilarity(replace(b.star(), demographic_fact=b.student_facts))


def unmatched_students(star: Star) -> DataFrame:
    """Students of each category at schools without a teacher of it, by district and year.

    Only schools with teachers in the year count, since missing staff rows prove nothing.
    """
    role = F.col("role_type_id")
    met = (star.demographic_fact.groupBy("school_year_id", "school_id", "demographic_id")
           .agg(F.sum(F.when(role == STUDENT_ROLE_ID, F.col("count"))).alias("students"),
                F.count_if(role == TEACHER_ROLE_ID).alias("teachers"))
           .where("students is not null"))
    staffed = star.school_totals_fact.where("total_teachers > 0").select("school_year_id", "school_id")
    categories = star.demographic_dim.where(F.col("letter_code") != STUDENT_ONLY_CODE).select(
        F.col("id").alias("demographic_id"), "type", F.col("name").alias("demographic"))
    years = star.school_year_dim.select(F.col("id").alias("school_year_id"), F.col("name").alias("school_year"))
    schools = star.school_dim.select(F.col("id").alias("school_id"), district_key("district").alias("district_key"))
    unmatched = F.coalesce(F.sum(F.when(F.col("teachers") == 0, F.col("students"))), F.lit(0))
    return (met.join(staffed, ["school_year_id", "school_id"]).join(schools, "school_id")
            .join(categories, "demographic_id").join(years, "school_year_id")
            .groupBy("school_year", "district_key", "type", "demographic")
            .agg(F.sum("students").alias("students"), unmatched.alias("unmatched_students"))
            .join(views.district_names(star), "district_key")
            .select("school_year", "district", "type", "demographic", "students", "unmatched_students",
                    safe_ratio("unmatched_students", "students").alias("unmatched_share")))


def students_without_matching_teachers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of a district's students in each category attend a school without any teacher of it."""
    return unmatched_students(StarBuilder(HeadcountSources(spark, source_dir)).star())
