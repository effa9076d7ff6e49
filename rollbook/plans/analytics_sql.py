"""Reference SQL (DuckDB dialect) for the exact analyses, used to test them."""

from rollbook.plans.headcount_sql import STAR_CTES, share_sql

_RATIO = """,
ratio AS (
  SELECT school_year, school_code, school_name, district, total_students, total_teachers,
         CAST(total_students AS DOUBLE) / total_teachers AS students_per_teacher
  FROM totals WHERE total_teachers > 0 AND total_students IS NOT NULL)
"""

TEACHER_STUDENT_RATIO_BY_SCHOOL_SQL = STAR_CTES + _RATIO + "SELECT * FROM ratio"

RATIO_OUTLIER_SCHOOLS_SQL = STAR_CTES + _RATIO + """,
g AS (SELECT school_year, lower(district) AS dk, median(students_per_teacher) AS m,
             count(*) AS n FROM ratio GROUP BY 1, 2),
dev AS (SELECT r.*, g.m, abs(r.students_per_teacher - g.m) AS a
        FROM ratio r JOIN g ON r.school_year = g.school_year AND lower(r.district) = g.dk
        WHERE g.n >= 5),
mad AS (SELECT school_year, lower(district) AS dk, median(a) AS d FROM dev GROUP BY 1, 2)
SELECT dev.school_year, dev.district, dev.school_code, dev.school_name, dev.students_per_teacher,
       dev.m AS district_median, (dev.students_per_teacher - dev.m) / mad.d AS deviations
FROM dev JOIN mad ON dev.school_year = mad.school_year AND lower(dev.district) = mad.dk
WHERE mad.d > 0 AND dev.a > 3 * mad.d
"""

_GAP_DISTRICT = """,
gap_d AS (
  SELECT s.school_year, s.district, s.type, s.demographic,
         CASE WHEN t.district_students IS NULL OR t.district_students = 0 THEN NULL
              ELSE CAST(s.demographic_count AS DOUBLE) / t.district_students END AS student_share,
         CASE WHEN t.district_teachers IS NULL OR t.district_teachers = 0 THEN NULL
              ELSE CAST(coalesce(te.demographic_count, 0) AS DOUBLE) / t.district_teachers
         END AS teacher_share
  FROM by_district s
  LEFT JOIN by_district te ON te.role = 'Teacher' AND te.school_year = s.school_year
       AND te.dkey = s.dkey AND te.type = s.type AND te.demographic = s.demographic
  LEFT JOIN district_tot t ON t.school_year = s.school_year AND t.dkey = s.dkey
  WHERE s.role = 'Student')
"""

REPRESENTATION_GAP_BY_DISTRICT_SQL = STAR_CTES + _GAP_DISTRICT + """
SELECT *, teacher_share - student_share AS gap FROM gap_d
"""

REPRESENTATION_GAP_BY_SCHOOL_SQL = STAR_CTES + """,
gap_s AS (
  SELECT s.school_year, s.school_code, s.school, s.district, s.type, s.demographic,
         CASE WHEN t.total_students IS NULL OR t.total_students = 0 THEN NULL
              ELSE CAST(s.demographic_count AS DOUBLE) / t.total_students END AS student_share,
         CASE WHEN t.total_teachers IS NULL OR t.total_teachers = 0 THEN NULL
              ELSE CAST(coalesce(te.demographic_count, 0) AS DOUBLE) / t.total_teachers
         END AS teacher_share
  FROM by_school s
  LEFT JOIN by_school te ON te.role = 'Teacher' AND te.school_year = s.school_year
       AND te.sid = s.sid AND te.type = s.type AND te.demographic = s.demographic
  LEFT JOIN totals t ON t.school_year = s.school_year AND t.sid = s.sid
  WHERE s.role = 'Student')
SELECT *, teacher_share - student_share AS gap FROM gap_s
"""

TOP_GAP_DISTRICTS_SQL = STAR_CTES + _GAP_DISTRICT + """,
g AS (SELECT *, teacher_share - student_share AS gap FROM gap_d),
r AS (SELECT school_year, type, demographic,
             CAST(row_number() OVER (PARTITION BY school_year, type, demographic
                                     ORDER BY abs(gap) DESC, district COLLATE "C" ASC) AS INTEGER)
               AS rank,
             district, gap
      FROM g WHERE gap IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

MULTI_YEAR_DISTRICT_TREND_SQL = STAR_CTES + """,
sh AS (
  SELECT d.school_year, y.year_start, d.district, lower(d.district) AS dkey, d.role, d.type,
         d.demographic, """ + """CAST(CASE WHEN total IS NULL OR total = 0 THEN NULL
  ELSE CAST(sign(demographic_count) * sign(total) * ((200 * abs(demographic_count) + abs(total))
       // (2 * abs(total))) AS DECIMAL(20,0)) / 100 END AS DECIMAL(12,2)) AS percent
  FROM district_shares d JOIN years y ON y.name = d.school_year)
SELECT c.school_year, c.district, c.role, c.type, c.demographic, c.percent,
       p.percent AS prev_percent, CAST(c.percent - p.percent AS DECIMAL(12,2)) AS change
FROM sh c LEFT JOIN sh p ON p.dkey = c.dkey AND p.role = c.role AND p.type = c.type
     AND p.demographic = c.demographic AND p.year_start = c.year_start - 1
"""

SCHOOL_YEAR_OVER_YEAR_CHANGE_SQL = STAR_CTES + """,
pc AS (
  SELECT t.school_code, y.year_start, CAST(sum(total_teachers) AS BIGINT) AS tt,
         CAST(sum(total_students) AS BIGINT) AS ts
  FROM totals t JOIN years y ON y.name = t.school_year GROUP BY 1, 2),
span AS (SELECT school_code, min(year_start) AS lo, max(year_start) AS hi FROM pc GROUP BY 1),
grid AS (SELECT s.school_code, y.year_start, y.name AS school_year
         FROM span s JOIN years y ON y.year_start BETWEEN s.lo AND s.hi)
SELECT g.school_year, g.school_code, c.tt AS total_teachers, p.tt AS prev_teachers,
       c.ts AS total_students, p.ts AS prev_students
FROM grid g
LEFT JOIN pc c ON c.school_code = g.school_code AND c.year_start = g.year_start
LEFT JOIN pc p ON p.school_code = g.school_code AND p.year_start = g.year_start - 1
"""

COVERAGE_GAPS_BY_SCHOOL_SQL = STAR_CTES + """
SELECT d.school_code, d.school_name AS name, d.district,
       t.total_students IS NOT NULL AS has_students, t.total_teachers IS NOT NULL AS has_teachers
FROM dir d LEFT JOIN (SELECT * FROM totals WHERE school_year = '2016-2017') t ON t.sid = d.sid
WHERE t.total_students IS NULL OR t.total_teachers IS NULL
"""

TEACHER_TURNOVER_BY_SCHOOL_SQL = STAR_CTES + """,
ppl AS (
  SELECT DISTINCT y.year_start, t.bldgn AS school_code, t.last_name, t.cert
  FROM t JOIN years y ON y.name = t.school_year
  WHERE t.cert IS NOT NULL AND EXISTS (SELECT 1 FROM dir WHERE dir.school_code = t.bldgn)),
cur AS (SELECT * FROM ppl WHERE year_start + 1 IN (SELECT year_start FROM years)),
agg AS (
  SELECT c.year_start, c.school_code, CAST(count(*) AS BIGINT) AS teachers,
         CAST(count(n.cert) AS BIGINT) AS stayed
  FROM cur c LEFT JOIN ppl n ON n.year_start = c.year_start + 1
       AND n.school_code = c.school_code AND n.last_name IS NOT DISTINCT FROM c.last_name
       AND n.cert = c.cert
  GROUP BY 1, 2)
SELECT y.name AS school_year, a.school_code, a.teachers, a.stayed,
       a.teachers - a.stayed AS left_count
FROM agg a JOIN years y ON y.year_start = a.year_start
"""

TEACHER_FTE_BY_SCHOOL_SQL = STAR_CTES + """,
dr AS (SELECT DISTINCT * FROM personnel
       WHERE droot BETWEEN 31 AND 34 AND trim(SchoolYear) IN (SELECT name FROM years)),
f AS (SELECT trim(SchoolYear) AS school_year, bldgn,
             sum(coalesce(asspct, 0) / 100.0) AS fte,
             CAST(count(*) FILTER (WHERE asspct IS NULL) AS BIGINT) AS unknown_pct_rows
      FROM dr GROUP BY 1, 2)
SELECT tt.school_year, tt.school_code, tt.school_name, tt.district, tt.total_teachers,
       CAST(f.fte AS DOUBLE) AS fte, f.unknown_pct_rows
FROM ttot tt LEFT JOIN f ON f.school_year = tt.school_year AND f.bldgn = tt.school_code
"""

LATE_EXTRACT_CORRECTIONS_SQL = STAR_CTES + """,
snap_t AS (SELECT DISTINCT school_year, last_name, cert, bldgn FROM t
           WHERE extracted_at <= TIMESTAMP '2018-06-01 00:00:00'),
snap AS (
  SELECT x.school_year, s.sid, s.school_code, s.school_name, s.district,
         CAST(count(*) AS BIGINT) AS n
  FROM snap_t x JOIN dir s ON x.bldgn = s.school_code GROUP BY 1, 2, 3, 4, 5)
SELECT coalesce(a.school_year, b.school_year) AS school_year,
       coalesce(a.school_code, b.school_code) AS school_code,
       coalesce(a.school_name, b.school_name) AS school_name,
       coalesce(a.district, b.district) AS district,
       coalesce(a.n, 0) AS snapshot_teachers, coalesce(b.total_teachers, 0) AS final_teachers
FROM snap a FULL OUTER JOIN ttot b ON a.school_year = b.school_year AND a.sid = b.sid
WHERE coalesce(a.n, 0) <> coalesce(b.total_teachers, 0)
"""

# Exact distinct teachers per district and year, the quantity the sketch estimates.
EXACT_TEACHER_HEADCOUNT_BY_DISTRICT_SQL = STAR_CTES + """
SELECT t.school_year, min(s.district) AS district,
       CAST(count(DISTINCT (t.last_name, t.cert)) AS BIGINT) AS teachers
FROM t JOIN dir s ON s.school_code = t.bldgn
GROUP BY t.school_year, lower(s.district)
"""

TEACHER_EXPERIENCE_BY_DISTRICT_SQL = STAR_CTES + """,
te AS (
  SELECT trim(SchoolYear) AS school_year, upper(rtrim(LastName)) AS last_name,
         upper(rtrim(cert)) AS cert, bldgn, exp
  FROM personnel
  WHERE droot BETWEEN 31 AND 34 AND trim(SchoolYear) IN (SELECT name FROM years)),
pe AS (
  SELECT te.school_year, lower(s.district) AS dkey, te.last_name, te.cert,
         max(te.exp) AS experience
  FROM te JOIN dir s ON s.school_code = te.bldgn
  GROUP BY te.school_year, lower(s.district), te.last_name, te.cert),
banded AS (
  SELECT school_year, dkey,
         CASE WHEN experience IS NULL OR experience < 0 THEN 'unknown'
              WHEN experience < 5 THEN '0-4' WHEN experience < 10 THEN '5-9'
              WHEN experience < 20 THEN '10-19' ELSE '20+' END AS experience_band,
         CASE WHEN experience IS NULL OR experience < 0 THEN NULL
              WHEN experience < 5 THEN 0 WHEN experience < 10 THEN 5
              WHEN experience < 20 THEN 10 ELSE 20 END AS min_years
  FROM pe),
cnt AS (
  SELECT school_year, dkey, experience_band, min_years, CAST(count(*) AS BIGINT) AS teachers,
         CAST(sum(count(*)) OVER (PARTITION BY school_year, dkey) AS BIGINT) AS district_teachers
  FROM banded GROUP BY school_year, dkey, experience_band, min_years)
SELECT c.school_year, n.district, c.experience_band, CAST(c.min_years AS INTEGER) AS min_years,
       c.teachers, c.district_teachers,
       """ + share_sql("c.teachers", "c.district_teachers") + """ AS percent
FROM cnt c JOIN dnames n ON n.dkey = c.dkey
"""
