"""Report views over a star: category counts, totals and shares.

Every view aggregates the keyed facts first and attaches labels afterwards,
so the wide text columns never travel through a shuffle.  District grouping
ignores case (trailing spaces are already removed at ingest); the shown
spelling is the smallest one of the group.  Shares divide by the separately
stored totals of the same year, never by a sum of categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.shares import role_total, rounded_share
from rollbook.functions.text import district_key
from rollbook.plans.star import Star


def _years(star: Star) -> DataFrame:
    return star.school_year_dim.select(F.col("id").alias("school_year_id"),
                                       F.col("name").alias("school_year"))


def _roles(star: Star) -> DataFrame:
    return star.role_type_dim.select(F.col("id").alias("role_type_id"),
                                     F.col("name").alias("role"))


def _categories(star: Star) -> DataFrame:
    return star.demographic_dim.select(F.col("id").alias("demographic_id"), "type",
                                       F.col("name").alias("demographic"))


def _school_districts(star: Star) -> DataFrame:
    return star.school_dim.select(F.col("id").alias("school_id"),
                                  district_key("district").alias("district_key"))


def district_names(star: Star) -> DataFrame:
    """One shown spelling (the smallest) per district key.

    Taken from the small school dimension and joined after aggregating, so the
    fact aggregates carry only numeric buffers and stay hash aggregates.
    """
    return (star.school_dim.groupBy(district_key("district").alias("district_key"))
            .agg(F.min("district").alias("district")))


def category_counts_by_school(star: Star) -> DataFrame:
    """Sum of counts per (year, school_dim row, role, category); same-named schools stay apart."""
    keyed = (star.demographic_fact
             .groupBy("school_year_id", "school_id", "role_type_id", "demographic_id")
             .agg(F.sum("count").alias("demographic_count")))
    schools = star.school_dim.select(F.col("id").alias("school_id"), "school_code", "district",
                                     F.col("name").alias("school"))
    return (keyed.join(_years(star), "school_year_id").join(schools, "school_id")
                 .join(_roles(star), "role_type_id").join(_categories(star), "demographic_id")
                 .select("school_year", "school_id", "school_code", "district", "school",
                         "role", "type", "demographic",
                         F.col("demographic_count").cast("long").alias("demographic_count"),
                         "school_year_id"))


def category_counts_by_district(star: Star) -> DataFrame:
    """Sum of counts per (year, district ignoring case, role, category).

    One shuffle: the school dimension is joined map-side and the sum is
    partially aggregated before the exchange, so a district holding a third
    of all facts ships one partial row per map task.
    """
    keyed = (star.demographic_fact.join(_school_districts(star), "school_id")
             .groupBy("school_year_id", "district_key", "role_type_id", "demographic_id")
             .agg(F.sum("count").alias("demographic_count")))
    return (keyed.join(district_names(star), "district_key")
                 .join(_years(star), "school_year_id").join(_roles(star), "role_type_id")
                 .join(_categories(star), "demographic_id")
                 .select("school_year", "district", "role", "type", "demographic",
                         F.col("demographic_count").cast("long").alias("demographic_count"),
                         "school_year_id", "district_key"))


def school_counts(star: Star) -> DataFrame:
    """Each totals row with its school: year, school id and code, name, both totals."""
    schools = star.school_dim.select(F.col("id").alias("school_id"), "school_code", "name")
    return (star.school_totals_fact.join(_years(star), "school_year_id")
                .join(schools, "school_id")
                .select("school_year", "school_id", "school_code", "name",
                        F.col("total_teachers").cast("long").alias("total_teachers"),
                        F.col("total_students").cast("long").alias("total_students"),
                        "school_year_id"))


def district_counts(star: Star) -> DataFrame:
    """Independent sums of teacher and student totals per (year, district); all-NULL stays NULL."""
    keyed = (star.school_totals_fact.join(_school_districts(star), "school_id")
             .groupBy("school_year_id", "district_key")
             .agg(F.sum("total_teachers").alias("district_teachers"),
                  F.sum("total_students").alias("district_students")))
    return (keyed.join(district_names(star), "district_key")
                 .join(_years(star), "school_year_id")
                 .select("school_year", "district",
                         F.col("district_teachers").cast("long").alias("district_teachers"),
                         F.col("district_students").cast("long").alias("district_students"),
                         "school_year_id", "district_key"))


def category_shares_by_school(star: Star, keep=()) -> DataFrame:
    """School category counts with their share of the school's role total for that year.

    ``keep`` names further columns, such as the school's id.
    """
    counts = category_counts_by_school(star)
    totals = school_counts(star).select("school_year_id", "school_id",
                                        "total_teachers", "total_students")
    total = role_total("role", "total_teachers", "total_students")
    return (counts.join(totals, ["school_year_id", "school_id"])
                  .withColumn("total", total)
                  .select("school_year", "district", "school", "role", "type", "demographic",
                          "demographic_count",
                          rounded_share("demographic_count", "total").alias("percent"),
                          F.col("total").cast("long").alias("total"), "school_code", *keep))


def category_shares_by_district(star: Star) -> DataFrame:
    """District category counts with their share of the district's role total for that year."""
    counts = category_counts_by_district(star)
    totals = district_counts(star).select("school_year_id", "district_key",
                                          "district_teachers", "district_students")
    total = role_total("role", "district_teachers", "district_students")
    return (counts.join(totals, ["school_year_id", "district_key"])
                  .withColumn("total", total)
                  .select("school_year", "district", "role", "type", "demographic",
                          "demographic_count",
                          rounded_share("demographic_count", "total").alias("percent"),
                          F.col("total").cast("long").alias("total")))


def state_category_shares(star: Star) -> DataFrame:
    """Statewide category counts per year and role with their share of the statewide total."""
    counts = (star.demographic_fact
              .groupBy("school_year_id", "role_type_id", "demographic_id")
              .agg(F.sum("count").alias("demographic_count")))
    totals = (star.school_totals_fact.groupBy("school_year_id")
              .agg(F.sum("total_teachers").alias("state_teachers"),
                   F.sum("total_students").alias("state_students")))
    total = role_total("role", "state_teachers", "state_students")
    return (counts.join(totals, "school_year_id", "left")
                  .join(_years(star), "school_year_id").join(_roles(star), "role_type_id")
                  .join(_categories(star), "demographic_id")
                  .withColumn("total", total)
                  .select("school_year", "role", "type", "demographic",
                          F.col("demographic_count").cast("long").alias("demographic_count"),
                          rounded_share("demographic_count", "total").alias("percent"),
                          F.col("total").cast("long").alias("total")))


def register_views(star: Star, prefix: str = "") -> dict[str, DataFrame]:
    """Register the six report views as temporary views for SQL users."""
    views = {
        "category_counts_by_school": category_counts_by_school(star).drop("school_year_id"),
        "category_counts_by_district": category_counts_by_district(star).drop(
            "school_year_id", "district_key"),
        "school_counts": school_counts(star).drop("school_year_id"),
        "district_counts": district_counts(star).drop("school_year_id", "district_key"),
        "category_shares_by_school": category_shares_by_school(star),
        "category_shares_by_district": category_shares_by_district(star),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return views
