"""Conformed ingest of the three raw sources.

Ingest only renames, trims and widens; it never filters, deduplicates or
matches (except the directory, whose unparseable codes are quarantined).
Conforming happens once so that later joins and groupings compare plain
values and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import conform_code, parse_school_code, trim_label
from rollbook.sources.schemas import STUDENT_COUNT_COLUMNS

CONFORMED_PERSONNEL_COLUMNS = [
    "school_year", "last_name", "cert", "bldgn", "droot",
    "race", "sex", "hispanic", "extracted_at",
]


def conform_personnel(personnel: DataFrame) -> DataFrame:
    """Staff assignments with trimmed year labels and conformed identity and code columns."""
    return personnel.select(
        trim_label("SchoolYear").alias("school_year"),
        conform_code("LastName").alias("last_name"),
        conform_code("cert").alias("cert"),
        F.col("bldgn").cast("long").alias("bldgn"),
        F.col("droot").cast("int").alias("droot"),
        conform_code("race").alias("race"),
        conform_code("sex").alias("sex"),
        conform_code("hispanic").alias("hispanic"),
        F.col("extracted_at"),
    )


def conform_students(students: DataFrame) -> DataFrame:
    """Enrolment rows with snake-case keys and counts widened to bigint."""
    return students.select(
        F.col("BuildingNumber").cast("long").alias("building_number"),
        trim_label("SchoolYear").alias("school_year"),
        F.col("TotalEnrollment").cast("long").alias("total_enrollment"),
        *[F.col(c).cast("long").alias(c) for c in STUDENT_COUNT_COLUMNS],
    )


def parse_directory(directory: DataFrame) -> DataFrame:
    """Directory rows with the parsed code; ``school_code`` is NULL where it does not parse."""
    return directory.select(
        F.rtrim("SchoolName").alias("school_name"),
        parse_school_code("SchoolCode").alias("school_code"),
        F.rtrim("LEAName").alias("district"),
        F.col("SchoolCode").alias("raw_school_code"),
    )


def conform_directory(directory: DataFrame) -> DataFrame:
    """Directory rows whose code parses: school_name, school_code, district."""
    return (parse_directory(directory)
            .filter(F.col("school_code").isNotNull())
            .select("school_name", "school_code", "district"))


def directory_quarantine(directory: DataFrame) -> DataFrame:
    """Directory rows whose code does not parse, with the reason."""
    return (parse_directory(directory)
            .filter(F.col("school_code").isNull())
            .select("school_name", "raw_school_code", "district",
                    F.lit("school_code_not_integer").alias("reason")))
