"""Reference SQL (DuckDB dialect) for the jobs on names and codes of schools, used to test them."""

from rollbook.plans.headcount_sql import STAR_CTES

# Spellings are shown in lower case, as any spelling of a name may be stored.
SCHOOL_MASTER_SQL = STAR_CTES + """,
stu AS (SELECT DISTINCT BuildingNumber AS code, lower(rtrim(SchoolName)) AS name FROM students),
listed AS (
  SELECT school_code AS code, lower(school_name) AS name, lower(district) AS district,
         EXISTS (SELECT 1 FROM stu WHERE stu.code = school_code AND stu.name = lower(school_name)) AS confirmed FROM dir),
best AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY confirmed DESC, name, district) AS r,
         (SELECT count(DISTINCT name) FROM listed o WHERE o.code = listed.code) AS names FROM listed),
votes AS (
  SELECT s.bldgn, l.lea, count(*) AS n FROM (SELECT DISTINCT * FROM personnel) s
  JOIN (SELECT DISTINCT LEACode, lower(rtrim(LEAName)) AS lea FROM school_directory) l ON l.LEACode = s.codist GROUP BY ALL),
guess AS (SELECT bldgn, lea, row_number() OVER (PARTITION BY bldgn ORDER BY n DESC, lea) AS r FROM votes)
SELECT code, name, district, names, code IN (SELECT code FROM stu) FROM best WHERE r = 1
UNION ALL
SELECT code, min(name), (SELECT lea FROM guess WHERE bldgn = code AND r = 1), 0, true
FROM stu WHERE code NOT IN (SELECT code FROM listed) GROUP BY code
"""
