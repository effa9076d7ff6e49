"""The raw inputs of one headcount build, read with declared schemas and conformed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.sources.ingest import conform_directory, conform_personnel, conform_students
from rollbook.sources.raw import read_raw


class HeadcountSources:
    """Lazily built DataFrames over the six raw tables under ``source_dir``.

    Each property is a plan, not data: nothing is read until an action runs,
    and Catalyst prunes the columns and pushes the filters each job needs down
    to the parquet scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 staff_filter: Column | None = None):
        """``staff_filter`` restricts the raw staff rows (e.g. to an extraction window)."""
        self.spark = spark
        self.source_dir = source_dir
        self.staff_filter = staff_filter

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @cached_property
    def personnel(self) -> DataFrame:
        """Conformed staff assignments (see ``conform_personnel``)."""
        raw = self.raw("personnel")
        if self.staff_filter is not None:
            raw = raw.filter(self.staff_filter)
        return conform_personnel(raw)

    @cached_property
    def students(self) -> DataFrame:
        """Conformed enrolment rows (see ``conform_students``)."""
        return conform_students(self.raw("students"))

    @cached_property
    def directory(self) -> DataFrame:
        """Conformed directory rows whose school code parses."""
        return conform_directory(self.raw("school_directory"))

    @cached_property
    def school_years(self) -> DataFrame:
        return self.raw("school_years")

    @cached_property
    def demographic_codes(self) -> DataFrame:
        return self.raw("demographic_codes")

    @cached_property
    def student_columns(self) -> DataFrame:
        return self.raw("student_demographic_columns")
