"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from rollbook.plans.headcount_sql import INGEST_PERSONNEL_SQL, TEACHER_TOTALS_SQL

STREAMING_STAFF_INGEST_SQL = INGEST_PERSONNEL_SQL
STREAMING_TEACHER_TOTALS_SQL = TEACHER_TOTALS_SQL

STREAMING_QUALITY_MONITOR_SQL = """
WITH labels AS (SELECT trim(name) AS label FROM school_years
                UNION SELECT trim(abbreviated) FROM school_years),
r AS (
  SELECT CAST(extracted_at AS DATE) AS extract_date,
         trim(SchoolYear) NOT IN (SELECT label FROM labels) AS bad_year,
         bldgn IS NULL AS no_building, droot IS NULL AS no_duty,
         coalesce(regexp_matches(upper(trim(race)), '[^WBIAP]'), false) AS bad_race
  FROM personnel)
SELECT extract_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE bad_year OR no_building OR no_duty OR bad_race) AS BIGINT)
         AS bad_rows,
       CAST(count(*) FILTER (WHERE bad_year) AS BIGINT) AS bad_year,
       CAST(count(*) FILTER (WHERE no_building) AS BIGINT) AS no_building,
       CAST(count(*) FILTER (WHERE no_duty) AS BIGINT) AS no_duty,
       CAST(count(*) FILTER (WHERE bad_race) AS BIGINT) AS bad_race
FROM r GROUP BY extract_date
"""
