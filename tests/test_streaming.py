"""Streaming jobs survive a stop and restart and end equal to their batch versions."""

import datetime as dt

from pyspark.sql import functions as F

from rollbook.plans.quality import staff_reasons
from rollbook.plans.star import label_totals, attach_school, \
    teacher_totals_by_building, teacher_rows
from rollbook.plans.star import Star
from rollbook.sources.ingest import conform_personnel
from rollbook.sources.schemas import PERSONNEL
from rollbook.sources.warehouse import run_dir
from rollbook.streaming import staff as streams
from tests.support import assert_same_rows

YEARS = [(2016, "2016-2017", "2016-17", 2016, 2017), (2017, "2017-2018", "2017-18", 2017, 2018)]


def _row(year, last, cert, bldgn, droot, race, when):
    # Made-up staff rows for the test.
    return (year, last, cert, bldgn, droot, race, "F", "N", "Ann", "001", 100.0, 3.0, when)


def _batches():
    t0 = dt.datetime(2017, 10, 1, 8, 0, 0)
    first = [_row("2016-2017", "Ames", "c1", 101, 31, "W", t0),
             _row("2016-2017", "Ames", "c1", 101, 32, "W", t0),
             _row("2016-2017", "Bell", None, 101, 33, "X", t0),
             _row("2016-17", "Cruz", "c3", None, None, "B", t0)]
    second = [_row("2016-2017", "Ames", "c1", 101, 31, "W", t0 + dt.timedelta(days=1)),
              _row("2017-2018", "Dorn", "c4", 102, 34, "A", t0 + dt.timedelta(days=365))]
    # A correction for an earlier year, extracted much later.
    late = [_row("2016-2017", "Eddy", "c5", 102, 31, "WA", t0 + dt.timedelta(days=500)),
            _row("2016-2017", "Bell", None, 101, 33, "X", t0 + dt.timedelta(days=500))]
    return [first, second, late]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, PERSONNEL).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_resumes_without_loss_or_repeats(spark):
    base = run_dir(spark, "test-stream-ingest")
    landing, sink, ck = base + "/landing", base + "/sink", base + "/ck"
    everything = []
    for rows in _batches():
        _land(spark, landing, rows)
        everything += rows
        streams.ingest_staff_stream(spark, landing, sink, ck, max_files_per_trigger=1)
    # A restart with nothing new adds nothing.
    streams.ingest_staff_stream(spark, landing, sink, ck)
    expected = conform_personnel(spark.createDataFrame(everything, PERSONNEL)).collect()
    assert_same_rows(streams.read_ingested_staff(spark, sink).collect(), expected)


def test_teacher_totals_count_late_rows_once(spark):
    base = run_dir(spark, "test-stream-totals")
    landing, sink, ck = base + "/landing", base + "/sink", base + "/ck"
    years = spark.createDataFrame(YEARS, "id long, name string, abbreviated string, "
                                         "year_start int, year_end int")
    schools = spark.createDataFrame([(1, "Alder", 101, "North"), (2, "Birch", 102, "North"),
                                     (3, "Birch copy", 102, "North")],
                                    "id long, name string, school_code long, district string")
    star = Star(years, schools, None, None, None, None)
    everything = []
    for rows in _batches():
        _land(spark, landing, rows)
        everything += rows
        streams.teacher_totals_stream(spark, landing, years, sink, ck, max_files_per_trigger=1)
    got = streams.read_teacher_totals(spark, sink, star).collect()
    staff = conform_personnel(spark.createDataFrame(everything, PERSONNEL))
    batch = attach_school(teacher_totals_by_building(teacher_rows(staff, years), False), schools)
    expected = label_totals(batch, star, ["total_teachers"]).collect()
    assert_same_rows(got, expected)
    by_school = {(r["school_year"], r["school_name"]): r["total_teachers"] for r in got}
    assert by_school[("2016-2017", "Alder")] == 2
    assert by_school[("2016-2017", "Birch")] == 1
    assert by_school[("2016-2017", "Birch copy")] == 1


def test_quality_monitor_matches_batch_validation(spark):
    base = run_dir(spark, "test-stream-quality")
    landing, sink, ck = base + "/landing", base + "/sink", base + "/ck"
    years = spark.createDataFrame(YEARS, "id long, name string, abbreviated string, "
                                         "year_start int, year_end int")
    everything = []
    for rows in _batches():
        _land(spark, landing, rows)
        everything += rows
        streams.quality_monitor_stream(spark, landing, years, sink, ck, max_files_per_trigger=1)
    streams.quality_monitor_stream(spark, landing, years, sink, ck)
    checked = staff_reasons(spark.createDataFrame(everything, PERSONNEL), years)
    expected = (checked.groupBy(F.to_date("extracted_at").alias("d"))
                .agg(F.count(F.lit(1)), F.sum((F.size("reasons") > 0).cast("long")),
                     *[F.sum(F.array_contains("reasons", r).cast("long"))
                       for r in ("bad_year", "no_building", "no_duty", "bad_race")]))
    assert_same_rows(streams.read_quality_counts(spark, sink).collect(), expected.collect())
    quarantined = streams.read_quarantine(spark, sink).collect()
    assert len(quarantined) == checked.filter(F.size("reasons") > 0).count()


def test_quality_monitor_keeps_no_batch_in_memory(spark, monkeypatch):
    base = run_dir(spark, "test-stream-memory")
    years = spark.createDataFrame(YEARS, "id long, name string, abbreviated string, "
                                         "year_start int, year_end int")
    kept = []
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(years), name, lambda df, *level: kept.append(df) or df)
    _land(spark, base + "/landing", _batches()[0])
    streams.quality_monitor_stream(spark, base + "/landing", years, base + "/sink", base + "/ck")
    assert [r["rows"] for r in streams.read_quality_counts(spark, base + "/sink").collect()] == [4]
    assert not kept
