"""Reference SQL (DuckDB dialect) for the reconciliation of source rows, used to test it."""

from rollbook.plans.headcount_sql import STAR_CTES

HEADCOUNT_RECONCILIATION_SQL = STAR_CTES + """,
staff AS (
  SELECT 'personnel' AS source, school_year, bldgn AS building,
         coalesce(droot BETWEEN 31 AND 34, false) AS is_teacher,
         school_year IN (SELECT name FROM years WHERE name IS NOT NULL) AS known_year,
         row_number() OVER (PARTITION BY school_year, bldgn, last_name, cert,
                            coalesce(droot BETWEEN 31 AND 34, false)) AS place
  FROM p),
enrolled AS (
  SELECT 'students' AS source, trim(SchoolYear) AS school_year, BuildingNumber AS building,
         true AS is_teacher,
         trim(SchoolYear) IN (SELECT abbreviated FROM years WHERE abbreviated IS NOT NULL) AS known_year,
         row_number() OVER (PARTITION BY trim(SchoolYear), BuildingNumber) AS place
  FROM students),
judged AS (
  SELECT r.*, (SELECT count(*) FROM dir WHERE dir.school_code = r.building) AS reached
  FROM (SELECT * FROM staff UNION ALL SELECT * FROM enrolled) r),
named AS (
  SELECT *, CASE WHEN NOT is_teacher THEN 'not_teacher' WHEN known_year IS NOT TRUE THEN 'unknown_year'
                 WHEN reached = 0 THEN 'unknown_building' WHEN place = 1 THEN 'counted'
                 ELSE 'repeated' END AS outcome
  FROM judged)
SELECT source, school_year, outcome, count(*) AS row_count,
       CAST(coalesce(sum(reached) FILTER (outcome = 'counted'), 0) AS BIGINT) AS copies
FROM named GROUP BY source, school_year, outcome
"""
