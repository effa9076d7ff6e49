"""What became of every source row: counted, repeated, or dropped and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import TEACHER_DUTIES, StarBuilder


def row_outcomes(rows: DataFrame, source: str, years: DataFrame, schools: DataFrame, building: str,
                 identity: Sequence[str] = (), left_out: Column | None = None, reason: str = "") -> DataFrame:
    """Rows of a source by school year and outcome.

    Rows for which ``left_out`` holds have the outcome ``reason``.  Of the others, those of a year not in
    ``years`` (school_year) or a building not in ``schools`` are dropped, and one row for each year,
    building and ``identity`` is counted.  ``copies`` says how many schools the counted rows reach, as
    several may share a building code.
    """
    known = years.select("school_year").distinct().withColumn("known_year", F.lit(True))
    reached = schools.groupBy(F.col("school_code").alias(building)).agg(F.count("*").alias("reached"))
    outcome = (F.when(F.lit(False) if left_out is None else left_out, reason)
               .when(F.col("known_year").isNull(), "unknown_year")
               .when(F.col("reached").isNull(), "unknown_building").otherwise("counted"))
    judged = (rows.join(known, "school_year", "left").join(reached, building, "left")
              .withColumn("outcome", outcome))
    # Dropped rows need no identity, so they shrink to one row per year and reason before the shuffle.
    is_counted = F.col("outcome") == "counted"
    keys = [F.when(is_counted, F.col(c)).alias(c) for c in (building, "reached", *identity)]
    units = judged.groupBy("school_year", "outcome", *keys).agg(F.count("*").alias("n"))
    sums = units.groupBy("school_year", "outcome").agg(
        F.sum("n").alias("n"), F.count("*").alias("units"), F.coalesce(F.sum("reached"), F.lit(0)).alias("copies"))
    first = F.when(is_counted, F.col("units")).otherwise(F.col("n"))
    parts = F.array(
        F.struct("outcome", first.alias("row_count"), "copies"),
        F.struct(F.lit("repeated").alias("outcome"), (F.col("n") - first).alias("row_count"), F.lit(0).cast("long").alias("copies")))
    return (sums.select(F.lit(source).alias("source"), "school_year", F.inline(parts))
            .where("row_count > 0"))


def headcount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staff and enrolment row by what became of it, to trace published totals back to their sources."""
    src = HeadcountSources(spark, source_dir)
    b = StarBuilder(src)
    not_teacher = ~F.coalesce(F.col("droot").between(*TEACHER_DUTIES), F.lit(False))
    staff = row_outcomes(src.personnel, "personnel", b.years.select(F.col("name").alias("school_year")), b.schools,
                         "bldgn", ["last_name", "cert"], not_teacher, "not_teacher")
    students = row_outcomes(src.students, "students", b.years.select(F.col("abbreviated").alias("school_year")),
                            b.schools, "building_number")
    return staff.unionByName(students)
