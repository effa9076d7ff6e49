"""Building, publishing and maintaining the stored star.

``rebuild`` writes every dimension and fact of a new build, checks the declared
constraints, and only then publishes it and registers the six report views over
it.  A failed or stopped rebuild never touches the published build.  The values of
each teacher are written once as a staging table, one row per teacher, so the staff
table is scanned once and the facts and totals derive from the stored rows (this
also cuts the plan lineage).

Facts are partitioned by school year id.  The jobs that change a published star
(a year added or reloaded, newer staff rows, a new staff extract) write only the
years they touch, check these, and publish a build that refers to the stored
partitions of all other years.  Readers never meet a half-written year, and a
stopped run is simply repeated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.constraints import broken_constraints
from rollbook.operators.keys import assert_no_collisions, with_stable_key
from rollbook.operators.upsert import column_upsert
from rollbook.plans import views
from rollbook.plans.headcount import DEFAULT_YEAR
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import (
    STUDENT_ROLE_ID,
    TEACHER_ROLE_ID,
    Star,
    StarBuilder,
    attach_school,
    label_facts,
    label_totals,
    teacher_values,
)
from rollbook.plans.star_rules import BUILD_CONSTRAINTS, STAR_CONSTRAINTS
from rollbook.sources.ingest import directory_quarantine
from rollbook.sources.warehouse import Build, TableVersion, Warehouse, run_dir

DIMENSIONS = ("school_year_dim", "school_dim", "role_type_dim", "demographic_dim")
FACTS = ("demographic_fact", "school_totals_fact")
YEAR = "school_year_id"
STAGING = "_staging/teacher_values"
DEFAULT_CUT = "2018-06-01 00:00:00"


class BuildCheckError(RuntimeError):
    """A build broke a declared constraint and was not published."""


def check_star(star: Star) -> list[Row]:
    """The constraints that the star's tables break: table, column, rule and number of rows."""
    return broken_constraints({n: getattr(star, n) for n in DIMENSIONS + FACTS}, BUILD_CONSTRAINTS).collect()


def audit_star(wh: Warehouse, build: Build | None = None) -> DataFrame:
    """Rows of a stored star, by default the current one, that break what its tables declare.

    Gives (table_name, column_name, rule, violations) from one read of each table.
    """
    star = read_star(wh, build)
    return broken_constraints({n: getattr(star, n) for n in DIMENSIONS + FACTS}, STAR_CONSTRAINTS)


def read_star(wh: Warehouse, build: Build | None = None) -> Star:
    """The stored star of a build, by default the current one."""
    build = build or wh.current()
    if build is None:
        raise RuntimeError("no star was published yet")
    return _star(wh, build.tables)


def _star(wh: Warehouse, tables: Mapping[str, TableVersion]) -> Star:
    return Star(*(wh.read_version(name, tables[name]) for name in DIMENSIONS + FACTS))


def _publish(wh: Warehouse, kind: str, tables: dict[str, TableVersion], written: dict[str, TableVersion],
             high_mark: int | None, enforce_widths: bool = False) -> Build:
    """Publish ``tables`` if what was newly ``written`` of them breaks no constraint.

    Texts that are too long are recorded with the build as warnings, unless ``enforce_widths``.
    """
    failures, warnings = [], []
    for r in check_star(_star(wh, tables | written)):
        message = f"{r['table_name']}.{r['column_name']}: {r['rule']} broken by {r['violations']} rows"
        (warnings if r["rule"] == "too_long" and not enforce_widths else failures).append(message)
    if failures:
        raise BuildCheckError("; ".join(failures))
    return wh.publish(tables, kind, high_mark, warnings)


def _write_facts(wh: Warehouse, b: StarBuilder) -> dict[str, TableVersion]:
    """Write both facts of a builder by year, from one read of the staff rows."""
    b.teacher_values = wh.read_version(STAGING, wh.write(b.teacher_values, STAGING))
    return {name: wh.write(getattr(b, name), name, [YEAR]) for name in FACTS}


def write_build(wh: Warehouse, b: StarBuilder) -> dict[str, TableVersion]:
    """Write dimensions, facts and set-aside rows of a new build; nothing is published here."""
    tables = {name: wh.write(df, name) for name, df in (
        ("school_year_dim", b.years), ("school_dim", b.schools), ("role_type_dim", b.roles),
        ("demographic_dim", b.categories))}
    # Later plans read the stored dimensions, not their recomputed plans.
    b.years, b.schools, b.roles, b.categories = (wh.read_version(n, tables[n]) for n in DIMENSIONS)
    tables |= _write_facts(wh, b)
    quarantine = (directory_quarantine(b.src.raw("school_directory"))
                  .select(F.lit("school_directory").alias("source"), "reason",
                          F.to_json(F.struct("school_name", "raw_school_code", "district"))
                          .alias("row"))
                  .unionByName(b.student_quarantine.select(
                      F.lit("student_facts").alias("source"), "reason",
                      F.to_json(F.struct("school_year_id", "school_id", "code", "count"))
                      .alias("row"))))
    return tables | {"quarantine": wh.write(quarantine, "quarantine")}


def _latest_extraction(staff: DataFrame) -> int | None:
    """The latest extraction time, in microseconds, so that no time zone takes part."""
    return staff.agg(F.max(F.unix_micros("extracted_at"))).first()[0]


def rebuild(spark: SparkSession, source_dir: str, root: str | None = None,
            sources: HeadcountSources | None = None, enforce_widths: bool = False) -> Build:
    """Build, check and publish a new star from all tables in ``source_dir``, or from ``sources``."""
    wh = Warehouse(spark, root)
    src = sources or HeadcountSources(spark, source_dir)
    tables = write_build(wh, StarBuilder(src))
    build = _publish(wh, "rebuild", tables, {}, _latest_extraction(src.personnel), enforce_widths)
    views.register_views(read_star(wh, build))
    return build


def rebuild_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the whole star from the raw tables; one row per stored table with its rows."""
    counts = rebuild(spark, source_dir, root).row_counts()
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def restore(wh: Warehouse, name: str) -> Build:
    """Make an earlier build, given by its name, the current one again; no table is copied or read."""
    current = wh.current()
    earlier = next((b for b in wh.builds() if b.name == name), None)
    if earlier is None:
        raise ValueError(f"no build {name}")
    if current.tables == earlier.tables:
        return current
    return wh.publish(earlier.tables, "restore", earlier.high_mark, earlier.warnings)


# ---------------------------------------------------------------- changed years

def _partitions(ids: Sequence[int]) -> list[str]:
    return [f"{YEAR}={i}" for i in ids]


def _change_years(wh: Warehouse, build: Build, kind: str, ids: Sequence[int], written: dict[str, TableVersion],
                  high_mark: int | None, **dimensions: TableVersion) -> Build:
    """Publish ``build`` with the facts of some years replaced by those newly written."""
    tables = build.tables | dimensions
    for name in FACTS:
        tables[name] = tables[name].split(_partitions(ids))[1].plus(written[name])
    return _publish(wh, kind, tables, written, high_mark)


def _use_dimensions(b: StarBuilder, stored: Star, year: Column) -> None:
    """Let a builder count for the stored schools, roles and categories, in some of the stored years."""
    b.years = stored.school_year_dim.where(year)
    b.schools, b.roles, b.categories = stored.school_dim, stored.role_type_dim, stored.demographic_dim


def replace_year(b: StarBuilder, wh: Warehouse, year: str) -> Build:
    """Replace the current build's facts of ``year`` by those that ``b``'s sources give.

    If the sources hold nothing for the year, no facts of it are left. A year without a row in the
    year dimension changes nothing.
    """
    build = wh.current()
    _use_dimensions(b, read_star(wh, build), F.col("name") == year)
    ids = [r["id"] for r in b.years.select("id").collect()]
    if not ids:
        return build
    return _change_years(wh, build, "reload", ids, _write_facts(wh, b), build.high_mark)


def reload_school_year(spark: SparkSession, source_dir: str, cut: str = DEFAULT_CUT,
                       year: str = DEFAULT_YEAR, root: str | None = None) -> DataFrame:
    """Build from staff rows extracted up to ``cut``, then reload ``year`` from all rows.

    Returns the stored category fact afterwards (labelled).
    """
    root = root or run_dir(spark, "reload")
    early = HeadcountSources(spark, source_dir, staff_filter=F.col("extracted_at") <= F.lit(cut).cast("timestamp"))
    rebuild(spark, source_dir, root, sources=early)
    wh = Warehouse(spark, root)
    star = read_star(wh, replace_year(StarBuilder(HeadcountSources(spark, source_dir)), wh, year))
    return label_facts(star.demographic_fact, star)


def add_year(b: StarBuilder, wh: Warehouse, year: str) -> Build:
    """Add a school year to the current build: its row in the year dimension, its facts and totals.

    Nothing changes if the build has the year already, or if ``b``'s sources do not name it.
    """
    build = wh.current()
    stored = read_star(wh, build)
    added = b.years.where(F.col("name") == year)
    ids = [r["id"] for r in added.select("id").collect()]
    if not ids or not stored.school_year_dim.where(F.col("name") == year).isEmpty():
        return build
    row = wh.write(added, "school_year_dim")
    years = build.tables["school_year_dim"].plus(row)
    stored.school_year_dim = wh.read_version("school_year_dim", years)
    _use_dimensions(b, stored, F.col("name") == year)
    return _change_years(wh, build, "add_year", ids, _write_facts(wh, b), build.high_mark, school_year_dim=years)


def add_school_year(spark: SparkSession, source_dir: str, year: str = "2017-2018",
                    root: str | None = None) -> DataFrame:
    """Add ``year`` to the stored star from the raw tables; returns its district shares of all years."""
    wh = Warehouse(spark, root)
    build = add_year(StarBuilder(HeadcountSources(spark, source_dir)), wh, year)
    return views.category_shares_by_district(read_star(wh, build))


# ---------------------------------------------------------------- upsert

def student_totals_upsert(spark: SparkSession, source_dir: str,
                          output: str | None = None) -> DataFrame:
    """Upsert student totals into a stored teacher-totals table; returns the merged table."""
    b = StarBuilder(HeadcountSources(spark, source_dir))
    base = output or run_dir(spark, "upserts/school_totals")
    target = b.teacher_totals.withColumn("total_students", F.lit(None).cast("long"))
    target.write.parquet(base + "/target")
    stored = spark.read.parquet(base + "/target")
    merged = column_upsert(stored, b.student_totals, ["school_year_id", "school_id"],
                           ["total_students"])
    merged.write.parquet(base + "/merged")
    return label_totals(spark.read.parquet(base + "/merged"), b.star(),
                        ["total_teachers", "total_students"])


# ---------------------------------------------------------------- newer staff rows

def refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> Build:
    """Apply staff rows extracted after the published build's high mark.

    Teacher facts and totals are counted anew, from all rows, for every (year, building) that has new
    rows, and take the place of the stored ones.  The new build is published last, with the new high
    mark, so a failed run is simply run again.
    """
    wh = Warehouse(spark, root)
    build = wh.current()
    if build is None:
        raise RuntimeError("no published build to refresh")
    extracted = F.col("extracted_at")
    newer = F.lit(True) if build.high_mark is None else extracted > F.timestamp_micros(F.lit(build.high_mark))
    mark = _latest_extraction(HeadcountSources(spark, source_dir).raw("personnel").where(newer))
    if mark is None:
        return build
    upto = extracted <= F.timestamp_micros(F.lit(mark))
    stored = read_star(wh, build)
    b, late = (StarBuilder(HeadcountSources(spark, source_dir, staff_filter=f)) for f in (upto, newer & upto))
    for builder in (b, late):
        _use_dimensions(builder, stored, F.lit(True))
    touched = late.teachers.select(YEAR, "bldgn").distinct()
    values = teacher_values(b.teachers.join(touched, [YEAR, "bldgn"], "left_semi"))
    staged = wh.write(values, STAGING, [YEAR])
    b.teacher_values = wh.read_version(STAGING, staged)
    ids = [int(f.rsplit("=", 1)[1]) for f in staged.folders]
    if not ids:  # the new rows hold no teachers
        return wh.publish(build.tables, "refresh", mark, build.warnings)

    schools = attach_school(b.teacher_values.select(YEAR, "bldgn").distinct(), b.schools)
    facts, totals = (wh.read_version(name, build.tables[name].split(_partitions(ids))[0]) for name in FACTS)
    is_teacher = F.col("role_type_id") == TEACHER_ROLE_ID
    facts = (facts.where(~is_teacher)
             .unionByName(facts.where(is_teacher).join(schools, [YEAR, "school_id"], "left_anti"))
             .unionByName(b.teacher_facts()))
    totals = column_upsert(totals, b.teacher_totals, [YEAR, "school_id"], ["total_teachers"])
    written = {name: wh.write(df, name, [YEAR]) for name, df in zip(FACTS, (facts, totals), strict=True)}
    return _change_years(wh, build, "refresh", ids, written, mark)


def incremental_star_refresh(spark: SparkSession, source_dir: str, cut: str = DEFAULT_CUT,
                             root: str | None = None) -> DataFrame:
    """Build from staff rows up to ``cut``, apply the later rows incrementally, and return
    the district category counts of the refreshed star."""
    root = root or run_dir(spark, "incremental")
    early = HeadcountSources(spark, source_dir, staff_filter=F.col("extracted_at") <= F.lit(cut).cast("timestamp"))
    rebuild(spark, source_dir, root, sources=early)
    build = refresh(spark, source_dir, root)
    return views.category_counts_by_district(read_star(Warehouse(spark, root), build)).select(
        "school_year", "district", "role", "type", "demographic", "demographic_count")


# ---------------------------------------------------------------- a new staff extract

def _year_prints(facts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per year, a number that changes with any teacher fact or teacher total."""
    rows = facts.where(F.col("role_type_id") == TEACHER_ROLE_ID).select(
        YEAR, F.xxhash64("school_id", "demographic_id").alias("print")).unionAll(
        totals.where("total_teachers is not null").select(YEAR, F.xxhash64("school_id", F.lit(-1), "total_teachers")))
    return rows.groupBy(YEAR).agg(F.sum(F.col("print").cast("decimal(38,0)")).alias("print"), F.count("*").alias("n"))


def apply_extract(b: StarBuilder, wh: Warehouse) -> Build:
    """Let a new full staff extract take the place of the one that the current build was made from.

    ``b`` has the new extract as its staff rows.  Teachers missing in it leave the star, and new names,
    buildings and attributes take effect, as no stable identifier would allow row by row.  Only the
    years whose teacher facts or totals differ are written; student facts and totals stay as stored.
    """
    build = wh.current()
    stored = read_star(wh, build)
    _use_dimensions(b, stored, F.lit(True))
    b.teacher_values = wh.read_version(STAGING, wh.write(b.teacher_values, STAGING, [YEAR]))
    mark = _latest_extraction(b.src.personnel)
    before = _year_prints(stored.demographic_fact, stored.school_totals_fact)
    after = _year_prints(b.teacher_facts(), b.teacher_totals)
    ids = sorted({r[YEAR] for r in before.exceptAll(after).unionAll(after.exceptAll(before)).collect()})
    if not ids:
        return build

    in_years = F.col(YEAR).isin(ids)
    students = stored.demographic_fact.where(in_years & (F.col("role_type_id") == STUDENT_ROLE_ID))
    facts = students.unionByName(b.teacher_facts().where(in_years))
    # A school that lost its teachers stays in the totals if it has students.
    enrolled = students.select(YEAR, "school_id", F.lit(True).alias("enrolled")).distinct()
    totals = (stored.school_totals_fact.where(in_years).join(enrolled, [YEAR, "school_id"], "left")
              .where("enrolled or total_students is not null")
              .select(YEAR, "school_id", F.lit(None).cast("long").alias("total_teachers"), "total_students"))
    totals = column_upsert(totals, b.teacher_totals.where(in_years), [YEAR, "school_id"], ["total_teachers"])
    written = {name: wh.write(df, name, [YEAR]) for name, df in zip(FACTS, (facts, totals), strict=True)}
    return _change_years(wh, build, "extract", ids, written, mark)


# ---------------------------------------------------------------- keys

def stable_school_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """School keys that are a function of (school_code, name, district) alone.

    Fails when two different triples would share a key.
    """
    schools = HeadcountSources(spark, source_dir).directory.select(
        "school_code", F.col("school_name").alias("name"), "district")
    keyed = with_stable_key(schools, ["school_code", "name", "district"], "key")
    assert_no_collisions(keyed, "key", ["school_code", "name", "district"])
    return keyed
