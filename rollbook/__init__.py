"""rollbook: school headcount analytics on Spark.

The package turns raw staff-assignment extracts and per-school enrolment
counts into a star schema of category facts and per-school totals, then
reports each category's count and share of the total by school, district
and state.  Every job is a DataFrame plan; the work runs on executors.

Subpackages:

* ``sources``   -- declared raw schemas, conformed ingest, CSV/JDBC/gzip I/O,
                   and the build warehouse (write, publish, read back).
* ``functions`` -- column expressions (text conforming, code parsing,
                   exact rounded shares).
* ``operators`` -- schema-agnostic DataFrame operators (unpivot, multi-valued
                   code expansion, distinct headcounts, lookups, upserts,
                   integrity checks, stable keys, sampling, linking).
* ``plans``     -- the headcount build, its views, reports, quality checks
                   and analyses.
* ``streaming`` -- Structured Streaming ingest and running totals.
"""

__version__ = "0.1.0"
