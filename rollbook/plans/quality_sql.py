"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them."""

from rollbook.plans.headcount_sql import STAR_CTES

FACT_NOT_NULL_VIOLATIONS_SQL = STAR_CTES + """
SELECT * FROM (
  SELECT 'student_facts' AS table_name, 'count' AS column_name,
         CAST(count(*) AS BIGINT) AS violations FROM stu_f WHERE count IS NULL
  UNION ALL
  SELECT 'student_facts', 'demographic', CAST(count(*) AS BIGINT) FROM stu_f WHERE demographic IS NULL
  UNION ALL
  SELECT 'school_dim', 'name', CAST(count(*) AS BIGINT) FROM dir WHERE school_name IS NULL
  UNION ALL
  SELECT 'school_dim', 'district', CAST(count(*) AS BIGINT) FROM dir WHERE district IS NULL
) WHERE violations > 0
"""

TOTALS_KEY_VIOLATIONS_SQL = STAR_CTES + """
SELECT 'student_input' AS check_name, trim(x.SchoolYear) AS school_year,
       CAST(x.BuildingNumber AS BIGINT) AS school_code, CAST(count(*) AS BIGINT) AS occurrences
FROM students x
WHERE trim(x.SchoolYear) IN (SELECT abbreviated FROM years)
  AND x.BuildingNumber IN (SELECT school_code FROM dir)
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'school_totals_fact', school_year, school_code, CAST(count(*) AS BIGINT)
FROM totals GROUP BY school_year, sid, school_code HAVING count(*) > 1
"""

ORPHAN_FACT_ROWS_SQL = STAR_CTES + """
SELECT * FROM (
  SELECT 'demographic_fact' AS table_name, 'school_year_dim' AS dimension,
         CAST(count(*) AS BIGINT) AS violations
  FROM fact WHERE school_year NOT IN (SELECT name FROM years)
  UNION ALL SELECT 'demographic_fact', 'school_dim', CAST(count(*) AS BIGINT)
  FROM fact WHERE sid NOT IN (SELECT sid FROM dir)
  UNION ALL SELECT 'demographic_fact', 'role_type_dim', CAST(count(*) AS BIGINT)
  FROM fact WHERE role NOT IN ('Student', 'Teacher')
  UNION ALL SELECT 'demographic_fact', 'demographic_dim', CAST(count(*) AS BIGINT)
  FROM fact f WHERE NOT EXISTS (SELECT 1 FROM demographic_codes d
                                WHERE d.type = f.type AND d.name = f.demographic)
  UNION ALL SELECT 'school_totals_fact', 'school_year_dim', CAST(count(*) AS BIGINT)
  FROM totals WHERE school_year NOT IN (SELECT name FROM years)
  UNION ALL SELECT 'school_totals_fact', 'school_dim', CAST(count(*) AS BIGINT)
  FROM totals WHERE sid NOT IN (SELECT sid FROM dir)
) WHERE violations > 0
"""

_RAW_SCHEMA_BODY = """
SELECT * FROM (
  SELECT 'school_directory' AS table_name, 'SchoolCode' AS column_name, 'not_integer' AS rule,
         CAST(count(*) AS BIGINT) AS violations, min(SchoolCode) AS example
  FROM school_directory
  WHERE NOT regexp_full_match(
      regexp_replace(regexp_replace(SchoolCode, '^=', ''), '^"(.*)"$', '\\1'), '[+-]?[0-9]+')
  UNION ALL
  SELECT 'school_directory', 'SchoolName', 'too_long', CAST(count(*) AS BIGINT), min(SchoolName)
  FROM school_directory WHERE length(rtrim(SchoolName)) > 50
  UNION ALL
  SELECT 'school_directory', 'LEAName', 'too_long', CAST(count(*) AS BIGINT), min(LEAName)
  FROM school_directory WHERE length(rtrim(LEAName)) > 50
  UNION ALL
  SELECT 'personnel', 'SchoolYear', 'unknown_year', CAST(count(*) AS BIGINT), min(SchoolYear)
  FROM personnel WHERE trim(SchoolYear) NOT IN (SELECT name FROM years)
  UNION ALL
  SELECT 'students', 'SchoolYear', 'unknown_year', CAST(count(*) AS BIGINT), min(SchoolYear)
  FROM students WHERE trim(SchoolYear) NOT IN (SELECT abbreviated FROM years)
) WHERE violations > 0
"""

_UNKNOWN_BUILDINGS_BODY = """
SELECT 'personnel' AS source, bldgn AS building_code, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN droot BETWEEN 31 AND 34 THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS teacher_rows
FROM personnel x WHERE NOT EXISTS (SELECT 1 FROM dir WHERE dir.school_code = x.bldgn)
GROUP BY bldgn
UNION ALL
SELECT 'students', BuildingNumber, CAST(count(*) AS BIGINT), CAST(0 AS BIGINT)
FROM students x WHERE NOT EXISTS (SELECT 1 FROM dir WHERE dir.school_code = x.BuildingNumber)
GROUP BY BuildingNumber
"""

_INVALID_CODES_BODY = """
WITH vals AS (
  SELECT 'race' AS attribute, race AS value, droot FROM p
  UNION ALL SELECT 'sex', sex, droot FROM p
  UNION ALL SELECT 'hispanic', hispanic, droot FROM p),
agg AS (
  SELECT attribute, value, CAST(count(*) AS BIGINT) AS rows,
         CAST(coalesce(sum(CASE WHEN droot BETWEEN 31 AND 34 THEN 1 ELSE 0 END), 0) AS BIGINT)
           AS teacher_rows
  FROM vals WHERE value IS NOT NULL AND value <> '' GROUP BY attribute, value),
race_letters AS (SELECT string_agg(letter_code, '') AS letters FROM demographic_codes
                 WHERE type = 'Race')
SELECT attribute, value, rows, teacher_rows FROM agg, race_letters
WHERE (attribute = 'race' AND
       length(regexp_replace(value, '[' || letters || ']', '', 'g')) > 0)
   OR (attribute = 'sex' AND value NOT IN ('M', 'F'))
   OR (attribute = 'hispanic' AND value NOT IN ('Y', 'N'))
"""

INVALID_RACE_CODES_SQL = STAR_CTES + "SELECT * FROM (" + _INVALID_CODES_BODY + ")"

IMPLAUSIBLE_STUDENT_COUNTS_SQL = """
WITH s AS (
  SELECT CAST(BuildingNumber AS BIGINT) AS building_number, trim(SchoolYear) AS school_year,
         CAST(TotalEnrollment AS BIGINT) AS total,
         CAST(NumberMales AS BIGINT) + NumberFemales AS gender,
         CAST(NumberAsian AS BIGINT) + NumberPacificIslander + NumberAmericanIndianorAlaskanNative
           + NumberBlack + NumberWhite + NumberTwoOrMoreRaces + NumberHispanic AS race,
         CAST(NumberAsianPacificIslander AS BIGINT) AS subtotal,
         CAST(NumberAsian AS BIGINT) + NumberPacificIslander AS parts,
         (NumberAsian IS NULL OR NumberPacificIslander IS NULL OR NumberAsianPacificIslander IS NULL
          OR NumberAmericanIndianorAlaskanNative IS NULL OR NumberBlack IS NULL
          OR NumberHispanic IS NULL OR NumberWhite IS NULL OR NumberTwoOrMoreRaces IS NULL
          OR NumberMales IS NULL OR NumberFemales IS NULL) AS counts_null,
         least(NumberAsian, NumberPacificIslander, NumberAsianPacificIslander,
               NumberAmericanIndianorAlaskanNative, NumberBlack, NumberHispanic, NumberWhite,
               NumberTwoOrMoreRaces, NumberMales, NumberFemales) < 0 AS negative
  FROM students)
SELECT building_number, school_year, 'gender_sum' AS rule, total AS expected, gender AS actual
FROM s WHERE gender <> total
UNION ALL SELECT building_number, school_year, 'race_sum', total, race FROM s WHERE race <> total
UNION ALL SELECT building_number, school_year, 'subtotal', parts, subtotal FROM s
WHERE subtotal <> parts
UNION ALL SELECT building_number, school_year, 'negative', NULL, NULL FROM s
WHERE NOT counts_null AND negative
UNION ALL SELECT building_number, school_year, 'null_count', NULL, NULL FROM s
WHERE counts_null OR total IS NULL
"""

DUPLICATE_STUDENT_ROWS_SQL = """
SELECT CAST(BuildingNumber AS BIGINT) AS building_number, trim(SchoolYear) AS school_year,
       CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT students) AS BIGINT) AS distinct_versions,
       CAST(min(TotalEnrollment) AS BIGINT) AS min_total,
       CAST(max(TotalEnrollment) AS BIGINT) AS max_total
FROM students GROUP BY 1, 2 HAVING count(*) >= 2
"""

_DIRECTORY_DUPLICATES_BODY = """
SELECT school_code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT lower(school_name)) AS BIGINT) AS distinct_names,
       list_sort(list_distinct(list(school_name))) AS names
FROM dir GROUP BY school_code HAVING count(*) >= 2
"""

DUPLICATE_STAFF_ROWS_SQL = """
SELECT SchoolYear, LastName, cert, bldgn, droot, race, sex, hispanic, FirstName, codist, asspct,
       exp, extracted_at, CAST(count(*) AS BIGINT) AS copies
FROM personnel GROUP BY ALL HAVING count(*) > 1
"""

SAME_NAME_SCHOOLS_SQL = STAR_CTES + """
SELECT min(district) AS district, min(school_name) AS name, CAST(count(*) AS BIGINT) AS school_count,
       list_sort(list_distinct(list(school_code))) AS school_codes
FROM dir GROUP BY lower(district), lower(rtrim(school_name)) HAVING count(*) >= 2
"""

DUTY_CODE_PROFILE_SQL = STAR_CTES + """
SELECT school_year, droot, CAST(count(*) AS BIGINT) AS assignments,
       CAST(count(DISTINCT (last_name, cert)) AS BIGINT) AS staff,
       CAST(count(DISTINCT bldgn) AS BIGINT) AS buildings,
       droot BETWEEN 31 AND 34 AS is_teacher
FROM p GROUP BY school_year, droot
"""

_MATCHED_TEACHERS = """,
mt AS (SELECT t.*, t.school_year AS year_name FROM t
       WHERE EXISTS (SELECT 1 FROM dir WHERE dir.school_code = t.bldgn))"""

MULTI_SCHOOL_TEACHERS_SQL = STAR_CTES + _MATCHED_TEACHERS + """
SELECT school_year, last_name, cert, CAST(count(DISTINCT bldgn) AS BIGINT) AS school_count,
       list_sort(list_distinct(list(bldgn))) AS school_codes
FROM mt WHERE cert IS NOT NULL GROUP BY school_year, last_name, cert
HAVING count(DISTINCT bldgn) >= 2
"""

CERT_IDENTITY_CONFLICTS_SQL = STAR_CTES + """
SELECT cert, CAST(count(DISTINCT last_name) AS BIGINT) AS name_count,
       list_sort(list_distinct(list(last_name))) AS last_names,
       min(school_year) AS first_year, max(school_year) AS last_year
FROM p WHERE cert IS NOT NULL AND last_name IS NOT NULL
GROUP BY cert HAVING count(DISTINCT last_name) >= 2
"""

TEACHER_ATTRIBUTE_CONFLICTS_SQL = STAR_CTES + _MATCHED_TEACHERS + """,
v AS (
  SELECT school_year, last_name, cert, bldgn, 'race' AS attribute, race AS value FROM mt
  UNION ALL SELECT school_year, last_name, cert, bldgn, 'sex', sex FROM mt
  UNION ALL SELECT school_year, last_name, cert, bldgn, 'hispanic', hispanic FROM mt)
SELECT school_year, last_name, cert, bldgn, attribute,
       CAST(count(DISTINCT value) AS BIGINT) AS value_count,
       list_sort(list_distinct(list(value))) AS values
FROM v WHERE value IS NOT NULL
GROUP BY school_year, last_name, cert, bldgn, attribute HAVING count(DISTINCT value) >= 2
"""

VALIDATED_STAFF_LOAD_SQL = """
WITH labels AS (SELECT trim(name) AS label FROM school_years
                UNION SELECT trim(abbreviated) FROM school_years),
r AS (
  SELECT x.*, list_filter([
      CASE WHEN trim(x.SchoolYear) NOT IN (SELECT label FROM labels) THEN 'bad_year' END,
      CASE WHEN x.bldgn IS NULL THEN 'no_building' END,
      CASE WHEN x.droot IS NULL THEN 'no_duty' END,
      CASE WHEN regexp_matches(upper(trim(x.race)), '[^WBIAP]') THEN 'bad_race' END],
      lambda e: e IS NOT NULL) AS reasons
  FROM personnel x)
SELECT * FROM r WHERE len(reasons) > 0
"""

UNKNOWN_BUILDINGS_SQL = STAR_CTES + _UNKNOWN_BUILDINGS_BODY
RAW_SCHEMA_VIOLATIONS_SQL = STAR_CTES + _RAW_SCHEMA_BODY
DIRECTORY_DUPLICATE_CODES_SQL = STAR_CTES + _DIRECTORY_DUPLICATES_BODY

DATA_QUALITY_REPORT_SQL = STAR_CTES + """
SELECT 'unknown_buildings' AS check_name, CAST(count(*) AS BIGINT) AS findings
FROM (""" + _UNKNOWN_BUILDINGS_BODY + """)
UNION ALL
SELECT 'invalid_codes', CAST(count(*) AS BIGINT) FROM (""" + _INVALID_CODES_BODY + """)
UNION ALL
SELECT 'implausible_student_counts', CAST(count(*) AS BIGINT)
FROM (""" + IMPLAUSIBLE_STUDENT_COUNTS_SQL + """)
UNION ALL
SELECT 'duplicate_student_keys', CAST(count(*) AS BIGINT)
FROM (""" + DUPLICATE_STUDENT_ROWS_SQL + """)
UNION ALL
SELECT 'duplicate_directory_codes', CAST(count(*) AS BIGINT)
FROM (""" + _DIRECTORY_DUPLICATES_BODY + """)
UNION ALL
SELECT 'schema', CAST(coalesce(sum(violations), 0) AS BIGINT) FROM (""" + _RAW_SCHEMA_BODY + """)
UNION ALL
SELECT 'repeated_staff_rows',
       CAST((SELECT count(*) FROM personnel)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM personnel)) AS BIGINT)
UNION ALL
SELECT 'schools_without_students',
       CAST(count(*) FILTER (WHERE total_students IS NULL) AS BIGINT)
FROM totals WHERE school_year = '2016-2017'
UNION ALL
SELECT 'schools_without_teachers',
       CAST(count(*) FILTER (WHERE total_teachers IS NULL) AS BIGINT)
FROM totals WHERE school_year = '2016-2017'
"""
