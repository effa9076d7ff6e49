"""Reference SQL (DuckDB dialect) for the warehouse jobs, used to test them."""

from rollbook.plans.headcount_sql import (
    CATEGORY_COUNTS_BY_DISTRICT_SQL,
    DEMOGRAPHIC_FACT_SQL,
    SCHOOL_TOTALS_FACT_SQL,
    STAR_CTES,
)

REBUILD_WAREHOUSE_SQL = STAR_CTES + """
SELECT 'school_year_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM years
UNION ALL SELECT 'school_dim', CAST(count(*) AS BIGINT) FROM dir
UNION ALL SELECT 'role_type_dim', CAST(2 AS BIGINT)
UNION ALL SELECT 'demographic_dim', CAST(count(*) AS BIGINT) FROM demographic_codes
UNION ALL SELECT 'demographic_fact', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'school_totals_fact', CAST(count(*) AS BIGINT) FROM totals
UNION ALL SELECT 'quarantine', CAST(
    (SELECT count(*) FROM stu_f WHERE count IS NULL OR demographic IS NULL)
  + (SELECT count(*) FROM dir_raw
     WHERE NOT regexp_full_match(code_text, '[+-]?[0-9]+')) AS BIGINT)
"""

# Facts of a build from staff rows extracted up to 2018-06-01, with 2016-2017
# then reloaded from all rows.
_EARLY_FACT_SQL = DEMOGRAPHIC_FACT_SQL.replace(
    "  FROM personnel),",
    "  FROM personnel WHERE extracted_at <= TIMESTAMP '2018-06-01 00:00:00'),", 1)

RELOAD_SCHOOL_YEAR_SQL = (
    "SELECT * FROM (" + DEMOGRAPHIC_FACT_SQL + ") WHERE school_year = '2016-2017' "
    "UNION ALL SELECT * FROM (" + _EARLY_FACT_SQL + ") WHERE school_year <> '2016-2017'")

STUDENT_TOTALS_UPSERT_SQL = SCHOOL_TOTALS_FACT_SQL
INCREMENTAL_STAR_REFRESH_SQL = CATEGORY_COUNTS_BY_DISTRICT_SQL
