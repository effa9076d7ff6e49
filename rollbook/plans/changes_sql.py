"""Reference SQL (DuckDB dialect) for the jobs on changes among teachers, used to test them."""

from rollbook.plans.headcount_sql import STAR_CTES

# Compares the staff rows extracted before minute 50 of an hour with those from minute 10 on.
EXTRACT_CHANGES_SQL = STAR_CTES + r""",
x AS (
  SELECT school_year, bldgn, nullif(cert, '') AS cert, CASE WHEN nullif(cert, '') IS NULL THEN last_name END AS known_as,
         last_name, race, sex, hispanic, minute(extracted_at) < 50 AS o, minute(extracted_at) >= 10 AS n
  FROM p WHERE droot BETWEEN 31 AND 34),
k AS (
  SELECT school_year, bldgn, cert, known_as, bool_or(o) AS in_old, bool_or(n) AS in_new,
    coalesce(list_sort(list(DISTINCT last_name) FILTER (o AND last_name IS NOT NULL)), []) AS old_names,
    coalesce(list_sort(list(DISTINCT last_name) FILTER (n AND last_name IS NOT NULL)), []) AS new_names,
    coalesce(list_sort(list_distinct(string_split(regexp_replace(string_agg(race, '') FILTER (o), '\s', '', 'g'), ''))), []) AS r1,
    coalesce(list_sort(list_distinct(string_split(regexp_replace(string_agg(race, '') FILTER (n), '\s', '', 'g'), ''))), []) AS r2,
    coalesce(list_sort(list(DISTINCT sex) FILTER (o AND sex IS NOT NULL)), []) AS s1,
    coalesce(list_sort(list(DISTINCT sex) FILTER (n AND sex IS NOT NULL)), []) AS s2,
    coalesce(list_sort(list(DISTINCT hispanic) FILTER (o AND hispanic IS NOT NULL)), []) AS h1,
    coalesce(list_sort(list(DISTINCT hispanic) FILTER (n AND hispanic IS NOT NULL)), []) AS h2
  FROM x GROUP BY ALL),
c AS (
  SELECT *, CASE WHEN NOT in_old THEN ['added'] WHEN NOT in_new THEN ['removed'] ELSE list_filter([
    CASE WHEN old_names <> new_names THEN 'name' END,
    CASE WHEN list_filter(r1, lambda v: v <> '') <> list_filter(r2, lambda v: v <> '') THEN 'race' END,
    CASE WHEN s1 <> s2 THEN 'sex' END, CASE WHEN h1 <> h2 THEN 'hispanic' END], lambda v: v IS NOT NULL) END AS changes
  FROM k)
SELECT school_year, bldgn, cert, old_names, new_names, changes FROM c WHERE len(changes) > 0
"""

TEACHER_FLOW_MAKEUP_BY_DISTRICT_SQL = STAR_CTES + """,
held AS (
  SELECT DISTINCT y.year_start AS y, lower(s.district) AS dkey, t.cert, t.race, t.sex, t.hispanic
  FROM t JOIN years y ON y.name = t.school_year JOIN dir s ON s.school_code = t.bldgn WHERE t.cert <> ''),
cats AS (
  SELECT DISTINCT h.y, h.dkey, h.cert, d.id AS did FROM held h JOIN demographic_codes d
    ON contains(h.race, d.letter_code) OR h.sex = d.letter_code OR (h.hispanic = 'Y' AND d.letter_code = 'H')),
pairs AS (SELECT DISTINCT a.y FROM held a JOIN held b ON b.y = a.y + 1),
person AS (
  SELECT p.y, h.dkey, h.cert, bool_or(h.y = p.y) AS before, bool_or(h.y = p.y + 1) AS after
  FROM pairs p JOIN held h ON h.y IN (p.y, p.y + 1) GROUP BY ALL),
alls AS (
  SELECT y, dkey, count(*) FILTER (after AND NOT before) AS j, count(*) FILTER (after AND before) AS s,
         count(*) FILTER (before AND NOT after) AS l FROM person GROUP BY ALL),
mine AS (
  SELECT DISTINCT p.*, c.did FROM person p JOIN cats c ON c.dkey = p.dkey AND c.cert = p.cert AND c.y IN (p.y, p.y + 1)),
makeup AS (
  SELECT y, dkey, did, count(*) FILTER (after AND NOT before) AS j, count(*) FILTER (after AND before) AS s,
         count(*) FILTER (before AND NOT after) AS l FROM mine GROUP BY ALL)
SELECT years.name, n.district, d.type, d.name, makeup.j, makeup.s, makeup.l, alls.j, alls.s, alls.l
FROM makeup JOIN alls USING (y, dkey) JOIN dnames n USING (dkey) JOIN demographic_codes d ON d.id = makeup.did
JOIN years ON years.year_start = makeup.y
"""
