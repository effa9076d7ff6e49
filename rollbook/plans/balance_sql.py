"""Reference SQL (DuckDB dialect) for the jobs on the spread of students, used to test them."""

from rollbook.plans.headcount_sql import STAR_CTES

STUDENT_SEGREGATION_BY_DISTRICT_SQL = STAR_CTES + """,
a AS (
  SELECT school_year, sid, lower(district) AS dkey, type, demographic, demographic_count AS n,
         type = 'Gender' AS gender
  FROM by_school WHERE role = 'Student'),
schools AS (SELECT DISTINCT school_year, dkey, sid FROM a),
categories AS (SELECT DISTINCT school_year, dkey, gender, type, demographic FROM a),
cells AS (
  SELECT c.*, s.sid,
         coalesce((SELECT sum(n) FROM a WHERE a.school_year = c.school_year AND a.sid = s.sid
                   AND a.type = c.type AND a.demographic = c.demographic), 0) AS own,
         coalesce((SELECT sum(n) FROM a WHERE a.school_year = c.school_year AND a.sid = s.sid
                   AND a.gender = c.gender), 0) AS every
  FROM categories c JOIN schools s ON c.school_year = s.school_year AND c.dkey = s.dkey),
sums AS (
  SELECT school_year, dkey, type, demographic, sum(own) AS own_sum, sum(every - own) AS other_sum
  FROM cells GROUP BY ALL)
SELECT c.school_year, d.district, c.type, c.demographic, CAST(s.own_sum AS BIGINT) AS students,
       sum(abs(CAST(c.own AS DOUBLE) / nullif(s.own_sum, 0)
               - CAST(c.every - c.own AS DOUBLE) / nullif(s.other_sum, 0))) / 2 AS dissimilarity
FROM cells c JOIN sums s ON c.school_year = s.school_year AND c.dkey = s.dkey AND c.type = s.type
     AND c.demographic = s.demographic
JOIN dnames d ON d.dkey = c.dkey
GROUP BY ALL
"""

STUDENTS_WITHOUT_MATCHING_TEACHERS_SQL = STAR_CTES + """,
met AS (
  SELECT s.school_year, lower(s.district) AS dkey, s.type, s.demographic, s.demographic_count AS n,
         EXISTS (SELECT 1 FROM by_school t WHERE t.role = 'Teacher' AND t.school_year = s.school_year
                 AND t.sid = s.sid AND t.type = s.type AND t.demographic = s.demographic) AS matched
  FROM by_school s JOIN totals x ON x.school_year = s.school_year AND x.sid = s.sid
  WHERE s.role = 'Student' AND x.total_teachers > 0
    AND s.demographic NOT IN (SELECT name FROM demographic_codes WHERE letter_code = '2'))
SELECT m.school_year, d.district, m.type, m.demographic, CAST(sum(n) AS BIGINT) AS students,
       CAST(coalesce(sum(n) FILTER (NOT matched), 0) AS BIGINT) AS unmatched_students,
       CAST(coalesce(sum(n) FILTER (NOT matched), 0) AS DOUBLE) / nullif(sum(n), 0) AS unmatched_share
FROM met m JOIN dnames d ON d.dkey = m.dkey
GROUP BY ALL
"""
