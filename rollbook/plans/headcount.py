"""Headcount jobs: ingest, dimensions, facts, views and reports over a source folder.

Every job takes ``(spark, source_dir)`` plus optional parameters, reads the
raw tables under ``source_dir`` with declared schemas and returns a
DataFrame.  Jobs whose purpose is to store a table (ingest, dimensions, facts)
replace the one that they stored before under ``output`` (default: the session's
warehouse, see ``rollbook.sources.warehouse``) and return the stored rows read
back; ``stored_table`` reads them later.  Reports go to a new folder each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions.shares import role_total, rounded_share
from rollbook.functions.text import district_key
from rollbook.plans import views
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import (
    STUDENT_ROLE_ID,
    StarBuilder,
    label_facts,
    label_totals,
    student_column_mapping,
)
from rollbook.operators.reshape import mapped_unpivot
from rollbook.sources.export import report_export
from rollbook.sources.ingest import directory_quarantine
from rollbook.sources.warehouse import Warehouse, new_run_id, run_dir, warehouse_root

DEFAULT_YEAR = "2016-2017"


def _builder(spark: SparkSession, source_dir: str) -> StarBuilder:
    return StarBuilder(HeadcountSources(spark, source_dir))


def _tables(spark: SparkSession, table: str, output: str | None) -> Warehouse:
    return Warehouse(spark, output, name=f"tables/{table}")


def stored_table(spark: SparkSession, table: str, output: str | None = None, part: str | None = None) -> DataFrame:
    """A table as the job of the same name stored it last; ``part`` 'quarantine' has the rows it set aside."""
    wh = _tables(spark, table, output)
    return wh.read(wh.current(), part or table)


def store_table(spark: SparkSession, df: DataFrame, table: str, output: str | None) -> DataFrame:
    """Replace the stored table and read it back."""
    return _tables(spark, table, output).replace(table, df)


# ---------------------------------------------------------------- ingest

def ingest_personnel(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Store the staff extract conformed: one row per input row, nothing filtered."""
    return store_table(spark, HeadcountSources(spark, source_dir).personnel, "ingest_personnel", output)


def ingest_students(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Store the enrolment file conformed: counts widened, subtotal and name dropped."""
    return store_table(spark, HeadcountSources(spark, source_dir).students, "ingest_students", output)


def ingest_school_directory(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Store the directory with spreadsheet prefixes stripped; unparseable codes quarantined."""
    src = HeadcountSources(spark, source_dir)
    return _tables(spark, "ingest_school_directory", output).replace(
        "ingest_school_directory", src.directory, quarantine=directory_quarantine(src.raw("school_directory")))


# ---------------------------------------------------------------- dimensions

def demographic_dim(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The nine categories with their ids, names, types and one-letter codes."""
    return store_table(spark, _builder(spark, source_dir).categories, "demographic_dim", output)


def role_type_dim(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The two roles, Student (1) and Teacher (2)."""
    return store_table(spark, _builder(spark, source_dir).roles, "role_type_dim", output)


def school_year_dim(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """School years with both label spellings and start and end years."""
    return store_table(spark, _builder(spark, source_dir).years, "school_year_dim", output)


def school_dim(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """One keyed school per conformed directory row, repeats included."""
    return store_table(spark, _builder(spark, source_dir).schools, "school_dim", output)


# ---------------------------------------------------------------- facts

def _labelled(b: StarBuilder, fact: DataFrame) -> DataFrame:
    return label_facts(fact, b.star())


def _append_facts(spark: SparkSession, facts: DataFrame, part: str, table: str | None) -> DataFrame:
    """Append labelled facts to the stored fact table as a new run of their part.

    Rows that cannot be counted (NULL count, unknown category) are stored apart and take no part in
    the fact table. All rows are returned, as stored.
    """
    path = f"{table or _appended_table(spark)}/part={part}/run={new_run_id()}"
    countable = F.expr("count is not null and demographic is not null")
    facts.withColumn("countable", countable).write.partitionBy("countable").parquet(path)
    return spark.read.schema(facts.schema).parquet(path).select(facts.columns)


def _appended_table(spark: SparkSession) -> str:
    return f"{warehouse_root(spark)}/facts/appended"


def appended_facts(spark: SparkSession, table: str | None = None) -> DataFrame:
    """The fact table that the single fact jobs fill.

    It has each part's newest run, so running a job again replaces its own rows and no others.
    """
    rows = spark.read.parquet(table or _appended_table(spark)).where("cast(countable as boolean)").drop("countable")
    newest = rows.groupBy("part").agg(F.max("run").alias("run"))
    return rows.join(newest, ["part", "run"], "left_semi").drop("part", "run")


def teacher_race_facts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Append and return a unit fact per teacher, school and race letter contained in the race string."""
    b = _builder(spark, source_dir)
    return _append_facts(spark, _labelled(b, b.teacher_facts(("race",))), "teacher_race", table)


def teacher_sex_facts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Append and return a unit fact per teacher, school and sex code."""
    b = _builder(spark, source_dir)
    return _append_facts(spark, _labelled(b, b.teacher_facts(("sex",))), "teacher_sex", table)


def teacher_hispanic_facts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Append and return a unit fact per teacher and school flagged Hispanic."""
    b = _builder(spark, source_dir)
    return _append_facts(spark, _labelled(b, b.teacher_facts(("hispanic",))), "teacher_hispanic", table)


def teacher_attribute_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All teacher race, sex and Hispanic unit facts from one read of the staff table."""
    b = _builder(spark, source_dir)
    return _labelled(b, b.teacher_facts())


def student_facts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Append the countable ones of nine category rows per matched enrolment row; return all of them."""
    b = _builder(spark, source_dir)
    return _append_facts(spark, _labelled(b, b.student_candidates.drop("code")), "student", table)


def mapped_unpivot_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """(building_number, school_year, code, count) for every mapped column of every row."""
    src = HeadcountSources(spark, source_dir)
    mapping = student_column_mapping(src.student_columns)
    raw = src.raw("students").select(
        F.col("BuildingNumber").alias("building_number"),
        F.col("SchoolYear").alias("school_year"), *[F.col(n) for n, _ in mapping])
    return mapped_unpivot(raw, ["building_number", "school_year"], mapping, "code", "count")


def teacher_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct teachers per school year and directory school."""
    b = _builder(spark, source_dir)
    return label_totals(b.teacher_totals, b.star(), ["total_teachers"])


def student_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each school's student total per year, the largest non-null one reported."""
    b = _builder(spark, source_dir)
    return label_totals(b.student_totals, b.star(), ["total_students"])


def demographic_fact(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Store the category fact (teacher and student rows, never deduplicated), by year.

    Student rows with a NULL count or an unknown category are stored in its
    quarantine with their reason instead.
    """
    b = _builder(spark, source_dir)
    return _tables(spark, "demographic_fact", output).replace(
        "demographic_fact", label_facts(b.demographic_fact, b.star()), ["school_year"],
        quarantine=label_facts(b.student_quarantine, b.star(), keep=["reason"]))


def school_totals_fact(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Store teacher and student totals side by side, one row per year and school."""
    b = _builder(spark, source_dir)
    totals = label_totals(b.school_totals_fact, b.star(), ["total_teachers", "total_students"])
    return store_table(spark, totals, "school_totals_fact", output)


# ---------------------------------------------------------------- views

def _named_view(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    out = df.select(*columns)
    out.createOrReplaceTempView(name)
    return out


def category_counts_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category counts per year, school, role and category (view category_counts_by_school)."""
    star = _builder(spark, source_dir).star()
    return _named_view(views.category_counts_by_school(star), "category_counts_by_school",
                       ["school_year", "school_id", "school_code", "district", "school",
                        "role", "type", "demographic", "demographic_count"])


def category_counts_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category counts per year, district, role and category (view category_counts_by_district)."""
    star = _builder(spark, source_dir).star()
    return _named_view(views.category_counts_by_district(star), "category_counts_by_district",
                       ["school_year", "district", "role", "type", "demographic",
                        "demographic_count"])


def school_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each school's teacher and student totals per year (view school_counts)."""
    star = _builder(spark, source_dir).star()
    return _named_view(views.school_counts(star), "school_counts",
                       ["school_year", "school_id", "school_code", "name",
                        "total_teachers", "total_students"])


def district_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teacher and student totals summed per year and district (view district_counts)."""
    star = _builder(spark, source_dir).star()
    return _named_view(views.district_counts(star), "district_counts",
                       ["school_year", "district", "district_teachers", "district_students"])


def category_shares_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """School category counts with shares of the school's role total."""
    star = _builder(spark, source_dir).star()
    df = views.category_shares_by_school(star)
    return _named_view(df, "category_shares_by_school", df.columns)


def category_shares_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """District category counts with shares of the district's role total."""
    star = _builder(spark, source_dir).star()
    df = views.category_shares_by_district(star)
    return _named_view(df, "category_shares_by_district", df.columns)


def state_category_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statewide category counts per year and role with shares of the statewide total."""
    return views.state_category_shares(_builder(spark, source_dir).star())


# ---------------------------------------------------------------- reports

def _district_filter(df: DataFrame, districts: Sequence[str] | None) -> DataFrame:
    if districts is None:
        return df
    wanted = [district_key(F.lit(d)) for d in districts]
    if not wanted:
        return df.limit(0)
    return df.filter(district_key("district").isin(*wanted))


def save_report(spark: SparkSession, df: DataFrame, kind: str, output: str | None) -> DataFrame:
    """Save an ordered report and return it as stored.

    A large report has several files, whose names give their order: no task has to hold all of it.
    """
    path = output or run_dir(spark, kind)
    report_export(df, path, single_file=False)
    return (spark.read.schema(df.schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("multiLine", "true").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def district_report_frame(star, year: str = DEFAULT_YEAR,
                          districts: Sequence[str] | None = None) -> DataFrame:
    """The district report rows for one year and chosen districts, in report order."""
    df = views.category_shares_by_district(star).filter(F.col("school_year") == year)
    return (_district_filter(df, districts)
            .orderBy(F.lower("district"), F.lower("role"), F.lower("type"),
                     F.lower("demographic")))


def school_report_frame(shares: DataFrame, year: str = DEFAULT_YEAR,
                        districts: Sequence[str] | None = None) -> DataFrame:
    """School report rows for one year and chosen districts, in report order."""
    df = shares.filter(F.col("school_year") == year)
    return (_district_filter(df, districts)
            .orderBy(F.lower("district"), F.lower("school"), F.lower("role"), F.lower("type"),
                     F.lower("demographic"), "school_code"))


def district_report(spark: SparkSession, source_dir: str, year: str = DEFAULT_YEAR,
                    districts: Sequence[str] | None = None, output: str | None = None) -> DataFrame:
    """Each district's student and teacher make-up for one year, saved as CSV in report order."""
    star = _builder(spark, source_dir).star()
    return save_report(spark, district_report_frame(star, year, districts),
                        "reports/district_report", output)


def district_report_all_years(spark: SparkSession, source_dir: str,
                              districts: Sequence[str] | None = None,
                              output: str | None = None) -> DataFrame:
    """The district report for every loaded school year in one file, ordered by year and
    then as the one-year report, so a multi-year series is published at once."""
    star = _builder(spark, source_dir).star()
    df = _district_filter(views.category_shares_by_district(star), districts)
    rows = df.orderBy("school_year", F.lower("district"), F.lower("role"), F.lower("type"),
                      F.lower("demographic"))
    return save_report(spark, rows, "reports/district_report_all_years", output)


def school_report(spark: SparkSession, source_dir: str, year: str = DEFAULT_YEAR,
                  districts: Sequence[str] | None = None, output: str | None = None) -> DataFrame:
    """Each school's student and teacher make-up for one year, saved as CSV in report order."""
    star = _builder(spark, source_dir).star()
    rows = school_report_frame(views.category_shares_by_school(star), year, districts)
    return save_report(spark, rows, "reports/school_report", output)


def merged_name_shares(star) -> DataFrame:
    """School shares where same-named schools of one district form one school.

    Counts add up over the members; the totals are those of the member with
    the smallest school code, whose code the merged school shows.
    """
    counts = views.category_counts_by_school(star)
    counts = (counts.withColumn("district_key", district_key("district"))
                    .withColumn("name_key", F.lower(F.rtrim("school"))))
    group = ["school_year_id", "district_key", "name_key"]
    members = (star.school_dim
               .select(F.col("id").alias("school_id"), "school_code",
                       district_key("district").alias("district_key"),
                       F.lower(F.rtrim("name")).alias("name_key"), "district",
                       F.col("name").alias("school")))
    # The representative member is fixed per name group and year-independent.
    rep = (members.groupBy("district_key", "name_key")
           .agg(F.min_by("school_id", F.struct("school_code", "school_id")).alias("rep_id"),
                F.min("school_code").alias("rep_code"),
                F.min("district").alias("district"), F.min("school").alias("school")))
    # The year's name goes with its id; as a key it lets the sums be hashed, not sorted.
    merged = (counts.groupBy(*group, "school_year", "role", "type", "demographic")
              .agg(F.sum("demographic_count").alias("demographic_count")))
    totals = views.school_counts(star).select(
        F.col("school_id").alias("rep_id"), "school_year_id", "total_teachers", "total_students")
    joined = (merged.join(rep, ["district_key", "name_key"])
                    .join(totals, ["rep_id", "school_year_id"], "left"))
    total = role_total("role", "total_teachers", "total_students")
    return (joined.withColumn("total", total)
                  .select("school_year", "district", "school", "role", "type", "demographic",
                          F.col("demographic_count").cast("long").alias("demographic_count"),
                          rounded_share("demographic_count", "total").alias("percent"),
                          F.col("total").cast("long").alias("total"),
                          F.col("rep_code").alias("school_code")))


def merged_name_school_report(spark: SparkSession, source_dir: str, year: str = DEFAULT_YEAR,
                              districts: Sequence[str] | None = None,
                              output: str | None = None) -> DataFrame:
    """School report in which same-named schools of a district are merged into one."""
    star = _builder(spark, source_dir).star()
    rows = school_report_frame(merged_name_shares(star), year, districts)
    return save_report(spark, rows, "reports/merged_name_school_report", output)
