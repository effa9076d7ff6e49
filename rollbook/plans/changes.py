"""What changed among teachers: from one staff extract to the next, and from one school year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import district_key
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import TEACHER_DUTIES, StarBuilder, attribute_codes, teacher_attributes


def extract_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Teachers added, removed, renamed or recorded with other attributes in a new staff extract.

    Both extracts are conformed staff rows. A teacher is known by year, building and certificate, or
    without a certificate by the surname in its place. Each side's values are compared as sets, so
    repeated rows and row order do not matter; both sides meet in one aggregate, which collapses a
    teacher's rows before the shuffle.
    """
    cert = F.when(F.col("cert") != "", F.col("cert"))
    rows = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    rows = rows.where(F.col("droot").between(*TEACHER_DUTIES)).select(
        "school_year", "bldgn", cert.alias("cert"), F.when(cert.isNull(), F.col("last_name")).alias("known_as"),
        "is_new", "last_name", "race", "sex", "hispanic")

    def values(column: str, is_new: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("is_new") == is_new, F.col(column))))

    columns = ("last_name", "race", "sex", "hispanic")
    teachers = rows.groupBy("school_year", "bldgn", "cert", "known_as").agg(
        F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old"),
        *[values(c, side).alias(f"{c}_{side}") for c in columns for side in (False, True)])

    def letters(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.split(F.regexp_replace(F.array_join(column, ""), r"\s", ""), "")))

    def changed(name: str, column: str) -> Column:
        before, after = f"{column}_False", f"{column}_True"
        same = letters(before) == letters(after) if column == "race" else F.col(before) == F.col(after)
        return F.when(~same, F.lit(name))

    both = F.array_compact(F.array(*[changed(n, c) for n, c in zip(("name", *columns[1:]), columns, strict=True)]))
    changes = F.when(~F.col("in_old"), F.array(F.lit("added"))).when(~F.col("in_new"), F.array(F.lit("removed"))).otherwise(both)
    return teachers.withColumn("changes", changes).where(F.size("changes") > 0).select(
        "school_year", "bldgn", "cert", F.col("last_name_False").alias("old_names"), F.col("last_name_True").alias("new_names"), "changes")


def teacher_flow_makeup_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """The make-up of teachers who join, stay in and leave each district from one year to the next.

    A person is a certificate, so surname changes and moves within a district do not matter. Each person
    is one row for each pair of years and district, with all categories recorded there.
    """
    b = StarBuilder(HeadcountSources(spark, source_dir))
    people = b.teachers.where("cert != ''")
    categories = b.categories.select(F.col("id").alias("demographic_id"), "letter_code")
    codes = attribute_codes(teacher_attributes(people)).join(categories, F.col("code") == F.col("letter_code"))
    records = people.select("school_year_id", "bldgn", "cert", F.lit(None).cast("long").alias("demographic_id")).unionByName(
        codes.select("school_year_id", "bldgn", "cert", "demographic_id")).distinct()
    districts = b.schools.select("school_code", district_key("district").alias("district_key")).distinct()
    starts = b.years.select(F.col("id").alias("school_year_id"), "year_start")
    held = records.join(districts, F.col("bldgn") == F.col("school_code")).join(starts, "school_year_id").select(
        "year_start", "district_key", "cert", "demographic_id").distinct()

    # Each record counts for the pair that its year begins and for the one that it ends.
    sides = F.array(F.struct(F.col("year_start").alias("first"), F.lit(True).alias("is_first")),
                    F.struct((F.col("year_start") - 1).alias("first"), F.lit(False).alias("is_first")))
    with_people = people.join(districts, F.col("bldgn") == F.col("school_code"), "left_semi").select(
        "school_year_id").distinct().join(starts, "school_year_id").select("year_start")
    pairs = with_people.join(with_people.select((F.col("year_start") - 1).alias("year_start")), "year_start").select(
        F.col("year_start").alias("first"))
    # There are few years: dealt out by year for the join, all records would go to a few tasks.
    people = held.select("district_key", "cert", "demographic_id", F.inline(sides)).join(F.broadcast(pairs), "first").groupBy(
        "first", "district_key", "cert").agg(
        F.bool_or("is_first").alias("before"), F.bool_or(~F.col("is_first")).alias("after"),
        F.collect_set("demographic_id").alias("categories"))

    def counts(prefix: str, names: tuple[str, str, str]) -> list[Column]:
        groups = (F.col("after") & ~F.col("before"), F.col("after") & F.col("before"), F.col("before") & ~F.col("after"))
        return [F.count_if(g).alias(prefix + n) for g, n in zip(groups, names, strict=True)]

    key = ["first", "district_key"]
    totals = people.groupBy(key).agg(*counts("all_", ("joined", "stayed", "left")))
    makeup = people.withColumn("demographic_id", F.explode("categories")).groupBy(*key, "demographic_id").agg(
        *counts("", ("joined", "stayed", "left_count")))
    names = b.schools.groupBy(district_key("district").alias("district_key")).agg(F.min("district").alias("district"))
    labels = b.categories.select(F.col("id").alias("demographic_id"), "type", F.col("name").alias("demographic"))
    years = b.years.select(F.col("year_start").alias("first"), F.col("name").alias("school_year"))
    return makeup.join(totals, key).join(names, "district_key").join(labels, "demographic_id").join(years, "first").select(
        "school_year", "district", "type", "demographic", "joined", "stayed", "left_count", "all_joined", "all_stayed", "all_left")
