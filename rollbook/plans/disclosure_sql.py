"""Reference SQL (DuckDB dialect) for the publishable school report, used to test it."""

from rollbook.plans.headcount_sql import STAR_CTES, share_sql

PUBLISHABLE_SCHOOL_REPORT_SQL = STAR_CTES + f""",
s AS (
  SELECT c.*, CASE WHEN c.role = 'Teacher' THEN t.total_teachers ELSE t.total_students END AS total, c.type = 'Gender' AS part
  FROM by_school c JOIN totals t ON c.school_year = t.school_year AND c.sid = t.sid),
h AS (SELECT *, total IS NULL OR total < 10 AS closed, total IS NULL OR total < 10 OR demographic_count BETWEEN 1 AND 9 AS small FROM s),
one AS (SELECT school_year, sid, role, part FROM h GROUP BY ALL HAVING count(*) FILTER (small) = 1),
other AS (
  SELECT school_year, sid, role, part, arg_min(demographic, (demographic_count, demographic)) AS demographic
  FROM h JOIN one USING (school_year, sid, role, part) WHERE NOT small AND demographic_count > 0 GROUP BY ALL),
f AS (
  SELECT h.*, small OR o.demographic IS NOT NULL AS hidden
  FROM h LEFT JOIN other o USING (school_year, sid, role, part, demographic))
SELECT school_year, district, school, role, type, demographic, CASE WHEN NOT hidden THEN demographic_count END,
  CASE WHEN NOT hidden THEN {share_sql('demographic_count', 'total')} END, CASE WHEN NOT closed THEN total END, school_code, hidden
FROM f
"""
