"""School figures made fit for publication: no small count can be read or worked out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.plans import views
from rollbook.plans.headcount import save_report
from rollbook.plans.inputs import HeadcountSources
from rollbook.plans.star import StarBuilder

LEAST_COUNT = 10


def suppress_small_counts(shares: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Hide counts from 1 to ``least`` - 1, and all figures of schools with a smaller total or none.

    ``shares`` are school shares with their ``school_id``. If a single count of a school's genders, or of
    its races and Hispanics, were hidden, it would follow from the total and the others. So the smallest
    other count above 0 is hidden with it; of equal ones, that of the first category name. Hidden figures
    are NULL, and ``hidden`` says where the count is.
    """
    count = F.col("demographic_count")
    closed = F.coalesce(F.col("total") < least, F.lit(True))
    small = closed | count.between(1, least - 1)
    parts = Window.partitionBy("school_id", "school_year", "role", F.col("type") == "Gender")
    next_one = F.row_number().over(parts.orderBy(F.col("small") | (count <= 0), count, "demographic"))
    rows = shares.withColumn("closed", closed).withColumn("small", small)
    rows = rows.withColumn("n_hidden", F.count_if("small").over(parts)).withColumn("place", next_one)
    also = (F.col("n_hidden") == 1) & (F.col("place") == 1) & (count > 0)
    rows = rows.withColumn("hidden", F.coalesce(F.col("small") | also, F.lit(False)))
    return rows.select(
        "school_year", "district", "school", "role", "type", "demographic",
        *[F.when(~F.col("hidden"), F.col(c)).alias(c) for c in ("demographic_count", "percent")],
        F.when(~F.col("closed"), F.col("total")).alias("total"), "school_code", "hidden")


def publishable_school_report(spark: SparkSession, source_dir: str, least: int = LEAST_COUNT,
                              output: str | None = None) -> DataFrame:
    """The make-up of all schools in all years with small counts hidden, saved as CSV in the school report's order."""
    star = StarBuilder(HeadcountSources(spark, source_dir)).star()
    rows = suppress_small_counts(views.category_shares_by_school(star, keep=["school_id"]), least)
    ordered = rows.orderBy(*[F.lower(c) for c in ("district", "school", "role", "type", "demographic")], "school_code", "school_year")
    return save_report(spark, ordered, "reports/publishable_school_report", output)
