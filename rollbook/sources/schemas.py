"""Declared schemas of the raw inputs.

Raw tables are read with these schemas instead of inferring types, so a file
with extra columns still loads (the extra columns are not read) and a type
change in the source fails loudly rather than silently shifting results.
"""

from __future__ import annotations

from pyspark.sql import types as T

PERSONNEL = T.StructType([
    T.StructField("SchoolYear", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("cert", T.StringType()),
    T.StructField("bldgn", T.LongType()),
    T.StructField("droot", T.IntegerType()),
    T.StructField("race", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("hispanic", T.StringType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("codist", T.StringType()),
    T.StructField("asspct", T.DoubleType()),
    T.StructField("exp", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampType()),
])

# The nine per-category student count columns, then the subtotal that is not
# a category of its own.
STUDENT_COUNT_COLUMNS = [
    "NumberAsian",
    "NumberPacificIslander",
    "NumberAmericanIndianorAlaskanNative",
    "NumberBlack",
    "NumberHispanic",
    "NumberWhite",
    "NumberTwoOrMoreRaces",
    "NumberMales",
    "NumberFemales",
]
STUDENT_SUBTOTAL_COLUMN = "NumberAsianPacificIslander"

STUDENTS = T.StructType(
    [
        T.StructField("BuildingNumber", T.LongType()),
        T.StructField("SchoolYear", T.StringType()),
        T.StructField("SchoolName", T.StringType()),
        T.StructField("TotalEnrollment", T.IntegerType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in STUDENT_COUNT_COLUMNS[:2]]
    + [T.StructField(STUDENT_SUBTOTAL_COLUMN, T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in STUDENT_COUNT_COLUMNS[2:]]
)

SCHOOL_DIRECTORY = T.StructType([
    T.StructField("SchoolName", T.StringType()),
    T.StructField("SchoolCode", T.StringType()),
    T.StructField("LEAName", T.StringType()),
    T.StructField("LEACode", T.StringType()),
    T.StructField("County", T.StringType()),
    T.StructField("Address", T.StringType()),
    T.StructField("GradeBand", T.StringType()),
])

STUDENT_DEMOGRAPHIC_COLUMNS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
])

DEMOGRAPHIC_CODES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("letter_code", T.StringType()),
])

SCHOOL_YEARS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("abbreviated", T.StringType()),
    T.StructField("year_start", T.IntegerType()),
    T.StructField("year_end", T.IntegerType()),
])

RAW_SCHEMAS = {
    "personnel": PERSONNEL,
    "students": STUDENTS,
    "school_directory": SCHOOL_DIRECTORY,
    "student_demographic_columns": STUDENT_DEMOGRAPHIC_COLUMNS,
    "demographic_codes": DEMOGRAPHIC_CODES,
    "school_years": SCHOOL_YEARS,
}

# Text widths declared by the star schema (characters).
NAME_WIDTH = 50
CODE_WIDTH = 1
