"""Reference SQL (DuckDB dialect) for the headcount jobs, used to test them.

Each constant computes what the job of the same name returns, straight from
the raw tables registered as views under their own names.  The SQL states
the rules independently of the DataFrame plans: directory rows are numbered
(``sid``) so that repeated directory rows stay separate schools, NULLs
group together, and rounded shares use integer arithmetic
(``((200*|n| + |d|) // (2*|d|)) / 100`` with the sign of n/d), which is
round-half-up without floating-point error.
"""

# Conformed inputs, dimensions, facts and totals shared by the queries below.
STAR_CTES = """
WITH
years AS (
  SELECT CAST(id AS BIGINT) AS id, trim(name) AS name, trim(abbreviated) AS abbreviated,
         year_start, year_end
  FROM school_years),
dir_raw AS (
  SELECT rtrim(SchoolName) AS school_name, rtrim(LEAName) AS district,
         regexp_replace(regexp_replace(SchoolCode, '^=', ''), '^"(.*)"$', '\\1') AS code_text
  FROM school_directory),
dir AS (
  SELECT row_number() OVER () AS sid, school_name, district,
         CAST(code_text AS BIGINT) AS school_code
  FROM dir_raw WHERE regexp_full_match(code_text, '[+-]?[0-9]+')),
p AS (
  SELECT trim(SchoolYear) AS school_year, upper(rtrim(LastName)) AS last_name,
         upper(rtrim(cert)) AS cert, bldgn, droot, upper(rtrim(race)) AS race,
         upper(rtrim(sex)) AS sex, upper(rtrim(hispanic)) AS hispanic, extracted_at
  FROM personnel),
t AS (
  SELECT p.* FROM p JOIN years y ON p.school_year = y.name
  WHERE p.droot BETWEEN 31 AND 34),
t_race AS (SELECT DISTINCT school_year, last_name, cert, bldgn, race FROM t),
t_sex AS (SELECT DISTINCT school_year, last_name, cert, bldgn, sex FROM t),
t_hisp AS (SELECT DISTINCT school_year, last_name, cert, bldgn, hispanic FROM t),
t_id AS (SELECT DISTINCT school_year, last_name, cert, bldgn FROM t),
race_f AS (
  SELECT x.school_year, s.sid, s.school_code, s.school_name, s.district, 'Teacher' AS role,
         d.type, d.name AS demographic, CAST(1 AS BIGINT) AS count
  FROM t_race x JOIN dir s ON x.bldgn = s.school_code
  JOIN demographic_codes d ON contains(x.race, d.letter_code)),
sex_f AS (
  SELECT x.school_year, s.sid, s.school_code, s.school_name, s.district, 'Teacher' AS role,
         d.type, d.name AS demographic, CAST(1 AS BIGINT) AS count
  FROM t_sex x JOIN dir s ON x.bldgn = s.school_code
  JOIN demographic_codes d ON x.sex = d.letter_code),
hisp_f AS (
  SELECT x.school_year, s.sid, s.school_code, s.school_name, s.district, 'Teacher' AS role,
         d.type, d.name AS demographic, CAST(1 AS BIGINT) AS count
  FROM t_hisp x JOIN dir s ON x.bldgn = s.school_code
  JOIN demographic_codes d ON d.letter_code = 'H'
  WHERE x.hispanic = 'Y'),
st AS (
  SELECT CAST(BuildingNumber AS BIGINT) AS building_number, y.name AS school_year,
         CAST(TotalEnrollment AS BIGINT) AS total_enrollment, x.*
  FROM students x JOIN years y ON trim(x.SchoolYear) = y.abbreviated),
stu_c AS (
  SELECT st.school_year, s.sid, s.school_code, s.school_name, s.district, m.code,
         CAST(CASE m.name
           WHEN 'NumberAsian' THEN st.NumberAsian
           WHEN 'NumberPacificIslander' THEN st.NumberPacificIslander
           WHEN 'NumberAmericanIndianorAlaskanNative' THEN st.NumberAmericanIndianorAlaskanNative
           WHEN 'NumberBlack' THEN st.NumberBlack
           WHEN 'NumberHispanic' THEN st.NumberHispanic
           WHEN 'NumberWhite' THEN st.NumberWhite
           WHEN 'NumberTwoOrMoreRaces' THEN st.NumberTwoOrMoreRaces
           WHEN 'NumberMales' THEN st.NumberMales
           WHEN 'NumberFemales' THEN st.NumberFemales
           WHEN 'NumberAsianPacificIslander' THEN st.NumberAsianPacificIslander
         END AS BIGINT) AS count
  FROM st JOIN dir s ON st.building_number = s.school_code
  CROSS JOIN student_demographic_columns m),
stu_f AS (
  SELECT c.school_year, c.sid, c.school_code, c.school_name, c.district, 'Student' AS role,
         d.type, d.name AS demographic, c.count
  FROM stu_c c LEFT JOIN demographic_codes d ON d.letter_code = c.code),
fact AS (
  SELECT * FROM race_f UNION ALL SELECT * FROM sex_f UNION ALL SELECT * FROM hisp_f
  UNION ALL SELECT * FROM stu_f WHERE count IS NOT NULL AND demographic IS NOT NULL),
ttot AS (
  SELECT x.school_year, s.sid, s.school_code, s.school_name, s.district,
         CAST(count(*) AS BIGINT) AS total_teachers
  FROM t_id x JOIN dir s ON x.bldgn = s.school_code
  GROUP BY x.school_year, s.sid, s.school_code, s.school_name, s.district),
stot AS (
  SELECT st.school_year, s.sid, s.school_code, s.school_name, s.district,
         CAST(max(st.total_enrollment) AS BIGINT) AS total_students
  FROM st JOIN dir s ON st.building_number = s.school_code
  GROUP BY st.school_year, s.sid, s.school_code, s.school_name, s.district),
totals AS (
  SELECT coalesce(a.school_year, b.school_year) AS school_year, coalesce(a.sid, b.sid) AS sid,
         coalesce(a.school_code, b.school_code) AS school_code,
         coalesce(a.school_name, b.school_name) AS school_name,
         coalesce(a.district, b.district) AS district,
         a.total_teachers, b.total_students
  FROM ttot a FULL OUTER JOIN stot b ON a.school_year = b.school_year AND a.sid = b.sid),
by_school AS (
  SELECT school_year, sid, school_code, district, school_name AS school, role, type, demographic,
         CAST(sum(count) AS BIGINT) AS demographic_count
  FROM fact GROUP BY ALL),
dnames AS (SELECT lower(district) AS dkey, min(district) AS district FROM dir GROUP BY 1),
by_district AS (
  SELECT x.*, n.district FROM (
    SELECT school_year, lower(district) AS dkey, role, type, demographic,
           CAST(sum(count) AS BIGINT) AS demographic_count
    FROM fact GROUP BY school_year, lower(district), role, type, demographic) x
  JOIN dnames n ON n.dkey = x.dkey),
district_tot AS (
  SELECT x.*, n.district FROM (
    SELECT school_year, lower(district) AS dkey,
           CAST(sum(total_teachers) AS BIGINT) AS district_teachers,
           CAST(sum(total_students) AS BIGINT) AS district_students
    FROM totals GROUP BY school_year, lower(district)) x
  JOIN dnames n ON n.dkey = x.dkey),
school_shares AS (
  SELECT c.school_year, c.district, c.school, c.role, c.type, c.demographic, c.demographic_count,
         CASE WHEN c.role = 'Teacher' THEN t.total_teachers ELSE t.total_students END AS total,
         c.school_code
  FROM by_school c JOIN totals t ON c.school_year = t.school_year AND c.sid = t.sid),
district_shares AS (
  SELECT c.school_year, c.district, c.role, c.type, c.demographic, c.demographic_count,
         CASE WHEN c.role = 'Teacher' THEN t.district_teachers ELSE t.district_students END AS total
  FROM by_district c JOIN district_tot t ON c.school_year = t.school_year AND c.dkey = t.dkey)
"""

# Exact round-half-up share of n over d as DECIMAL(12,2); NULL for a NULL or zero d.
_SHARE = """CAST(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL
  ELSE CAST(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(20,0)) / 100
  END AS DECIMAL(12,2))"""


def share_sql(n: str, d: str) -> str:
    """SQL expression for the rounded share of column ``n`` over column ``d``."""
    return _SHARE.format(n=n, d=d)


_FACT_COLS = "school_year, school_code, school_name, district, role, type, demographic, count"

TEACHER_RACE_FACTS_SQL = STAR_CTES + f"SELECT {_FACT_COLS} FROM race_f"
TEACHER_SEX_FACTS_SQL = STAR_CTES + f"SELECT {_FACT_COLS} FROM sex_f"
TEACHER_HISPANIC_FACTS_SQL = STAR_CTES + f"SELECT {_FACT_COLS} FROM hisp_f"
TEACHER_ATTRIBUTE_FACTS_SQL = STAR_CTES + (
    f"SELECT {_FACT_COLS} FROM race_f UNION ALL SELECT {_FACT_COLS} FROM sex_f "
    f"UNION ALL SELECT {_FACT_COLS} FROM hisp_f")
STUDENT_FACTS_SQL = STAR_CTES + f"SELECT {_FACT_COLS} FROM stu_f"
DEMOGRAPHIC_FACT_SQL = STAR_CTES + f"SELECT {_FACT_COLS} FROM fact"

TEACHER_TOTALS_SQL = STAR_CTES + (
    "SELECT school_year, school_code, school_name, district, total_teachers FROM ttot")
STUDENT_TOTALS_SQL = STAR_CTES + (
    "SELECT school_year, school_code, school_name, district, total_students FROM stot")
SCHOOL_TOTALS_FACT_SQL = STAR_CTES + (
    "SELECT school_year, school_code, school_name, district, total_teachers, total_students "
    "FROM totals")

CATEGORY_COUNTS_BY_DISTRICT_SQL = STAR_CTES + (
    "SELECT school_year, district, role, type, demographic, demographic_count FROM by_district")
DISTRICT_COUNTS_SQL = STAR_CTES + (
    "SELECT school_year, district, district_teachers, district_students FROM district_tot")
CATEGORY_SHARES_BY_SCHOOL_SQL = STAR_CTES + (
    "SELECT school_year, district, school, role, type, demographic, demographic_count, "
    f"{share_sql('demographic_count', 'total')} AS percent, total, school_code FROM school_shares")
CATEGORY_SHARES_BY_DISTRICT_SQL = STAR_CTES + (
    "SELECT school_year, district, role, type, demographic, demographic_count, "
    f"{share_sql('demographic_count', 'total')} AS percent, total FROM district_shares")

DISTRICT_REPORT_SQL = STAR_CTES + (
    "SELECT school_year, district, role, type, demographic, demographic_count, "
    f"{share_sql('demographic_count', 'total')} AS percent, total FROM district_shares "
    "WHERE school_year = '2016-2017' "
    "ORDER BY lower(district), lower(role), lower(type), lower(demographic)")
SCHOOL_REPORT_SQL = STAR_CTES + (
    "SELECT school_year, district, school, role, type, demographic, demographic_count, "
    f"{share_sql('demographic_count', 'total')} AS percent, total, school_code "
    "FROM school_shares WHERE school_year = '2016-2017' "
    "ORDER BY lower(district), lower(school), lower(role), lower(type), lower(demographic), "
    "school_code")

MERGED_NAME_SCHOOL_REPORT_SQL = STAR_CTES + """,
members AS (
  SELECT sid, school_code, lower(district) AS dkey, lower(rtrim(school_name)) AS nkey,
         district, school_name FROM dir),
rep AS (
  SELECT dkey, nkey, arg_min(sid, school_code) AS rep_sid, min(school_code) AS rep_code,
         min(district) AS district, min(school_name) AS school
  FROM members GROUP BY dkey, nkey),
merged AS (
  SELECT c.school_year, lower(c.district) AS dkey, lower(rtrim(c.school)) AS nkey,
         c.role, c.type, c.demographic, CAST(sum(c.demographic_count) AS BIGINT) AS demographic_count
  FROM by_school c GROUP BY ALL),
joined AS (
  SELECT m.school_year, r.district, r.school, m.role, m.type, m.demographic, m.demographic_count,
         CASE WHEN m.role = 'Teacher' THEN t.total_teachers ELSE t.total_students END AS total,
         r.rep_code AS school_code
  FROM merged m JOIN rep r ON m.dkey = r.dkey AND m.nkey = r.nkey
  LEFT JOIN totals t ON t.sid = r.rep_sid AND t.school_year = m.school_year)
SELECT school_year, district, school, role, type, demographic, demographic_count,
       """ + share_sql("demographic_count", "total") + """ AS percent, total, school_code
FROM joined WHERE school_year = '2016-2017'
ORDER BY lower(district), lower(school), lower(role), lower(type), lower(demographic), school_code
"""

STATE_CATEGORY_SHARES_SQL = STAR_CTES + """,
state_c AS (
  SELECT school_year, role, type, demographic, CAST(sum(count) AS BIGINT) AS demographic_count
  FROM fact GROUP BY ALL),
state_t AS (
  SELECT school_year, CAST(sum(total_teachers) AS BIGINT) AS st,
         CAST(sum(total_students) AS BIGINT) AS ss FROM totals GROUP BY school_year),
j AS (
  SELECT c.*, CASE WHEN c.role = 'Teacher' THEN t.st ELSE t.ss END AS total
  FROM state_c c LEFT JOIN state_t t ON c.school_year = t.school_year)
SELECT school_year, role, type, demographic, demographic_count,
       """ + share_sql("demographic_count", "total") + """ AS percent, total FROM j
"""

MAPPED_UNPIVOT_SQL = """
SELECT CAST(x.BuildingNumber AS BIGINT) AS building_number, x.SchoolYear AS school_year, m.code,
       CAST(CASE m.name
         WHEN 'NumberAsian' THEN x.NumberAsian
         WHEN 'NumberPacificIslander' THEN x.NumberPacificIslander
         WHEN 'NumberAmericanIndianorAlaskanNative' THEN x.NumberAmericanIndianorAlaskanNative
         WHEN 'NumberBlack' THEN x.NumberBlack
         WHEN 'NumberHispanic' THEN x.NumberHispanic
         WHEN 'NumberWhite' THEN x.NumberWhite
         WHEN 'NumberTwoOrMoreRaces' THEN x.NumberTwoOrMoreRaces
         WHEN 'NumberMales' THEN x.NumberMales
         WHEN 'NumberFemales' THEN x.NumberFemales
         WHEN 'NumberAsianPacificIslander' THEN x.NumberAsianPacificIslander
       END AS BIGINT) AS count
FROM students x CROSS JOIN student_demographic_columns m
"""

INGEST_PERSONNEL_SQL = """
SELECT trim(SchoolYear) AS school_year, upper(rtrim(LastName)) AS last_name,
       upper(rtrim(cert)) AS cert, CAST(bldgn AS BIGINT) AS bldgn, CAST(droot AS INTEGER) AS droot,
       upper(rtrim(race)) AS race, upper(rtrim(sex)) AS sex, upper(rtrim(hispanic)) AS hispanic,
       extracted_at
FROM personnel
"""

INGEST_STUDENTS_SQL = """
SELECT CAST(BuildingNumber AS BIGINT) AS building_number, trim(SchoolYear) AS school_year,
       CAST(TotalEnrollment AS BIGINT) AS total_enrollment,
       CAST(NumberAsian AS BIGINT) AS NumberAsian,
       CAST(NumberPacificIslander AS BIGINT) AS NumberPacificIslander,
       CAST(NumberAmericanIndianorAlaskanNative AS BIGINT) AS NumberAmericanIndianorAlaskanNative,
       CAST(NumberBlack AS BIGINT) AS NumberBlack, CAST(NumberHispanic AS BIGINT) AS NumberHispanic,
       CAST(NumberWhite AS BIGINT) AS NumberWhite,
       CAST(NumberTwoOrMoreRaces AS BIGINT) AS NumberTwoOrMoreRaces,
       CAST(NumberMales AS BIGINT) AS NumberMales, CAST(NumberFemales AS BIGINT) AS NumberFemales
FROM students
"""

INGEST_SCHOOL_DIRECTORY_SQL = STAR_CTES + "SELECT school_name, school_code, district FROM dir"

DEMOGRAPHIC_DIM_SQL = (
    "SELECT CAST(id AS BIGINT) AS id, name, type, letter_code FROM demographic_codes")
ROLE_TYPE_DIM_SQL = (
    "SELECT * FROM (VALUES (CAST(1 AS BIGINT), 'Student'), (CAST(2 AS BIGINT), 'Teacher')) "
    "AS r(id, name)")
SCHOOL_YEAR_DIM_SQL = STAR_CTES + "SELECT id, name, abbreviated, year_start, year_end FROM years"

DISTRICT_REPORT_ALL_YEARS_SQL = STAR_CTES + (
    "SELECT school_year, district, role, type, demographic, demographic_count, "
    f"{share_sql('demographic_count', 'total')} AS percent, total FROM district_shares "
    "ORDER BY school_year, lower(district), lower(role), lower(type), lower(demographic)")
