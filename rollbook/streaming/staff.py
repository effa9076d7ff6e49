"""Structured Streaming jobs over the staff extract as it lands.

The extract arrives as files in a landing folder (any batching, in
extraction order).  Every job keeps its progress in a checkpoint folder, so
a stopped job restarts where it left off: the parquet file sink is
exactly-once through its commit log, and ``foreachBatch`` sinks write each
micro-batch to a folder named by its batch id (overwrite), so a batch that is
re-run after a failure replaces its own output instead of adding to it.

Late rows (corrections extracted long after their school year) are never
dropped: no watermark discards them.  The only state kept is the set of
teacher identities already counted, which grows with distinct teachers, not
with rows; a RocksDB state store keeps it on disk at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.plans.quality import REASONS, staff_reasons
from rollbook.plans.star import TEACHER_IDENTITY, label_totals, attach_school, teacher_rows
from rollbook.sources.ingest import conform_personnel
from rollbook.sources.schemas import PERSONNEL


def staff_stream(spark: SparkSession, landing_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw staff rows streaming in from parquet files in ``landing_dir`` (declared schema)."""
    reader = spark.readStream.schema(PERSONNEL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(writer, available_now: bool = True) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- ingest

def ingest_staff_stream(spark: SparkSession, landing_dir: str, sink_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None
                        ) -> StreamingQuery:
    """Append conformed staff rows to a parquet sink until the landing folder is drained."""
    rows = conform_personnel(staff_stream(spark, landing_dir, max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return _run(writer)


def read_ingested_staff(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows committed to the ingest sink (the sink's log hides uncommitted files)."""
    return spark.read.parquet(sink_dir)


# ---------------------------------------------------------------- teacher totals

def teacher_totals_stream(spark: SparkSession, landing_dir: str, years: DataFrame,
                          sink_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep distinct-teacher counts per (year, building) current as staff rows arrive.

    Each new teacher identity (year, last_name, cert, building; NULLs equal)
    is counted once, however many rows repeat it or however late it comes.
    Every batch writes the count of identities it saw for the first time per
    (year, building); totals are the sums of those increments.
    """
    staff = conform_personnel(staff_stream(spark, landing_dir, max_files_per_trigger))
    first_seen = teacher_rows(staff, years).select(*TEACHER_IDENTITY).dropDuplicates(
        TEACHER_IDENTITY)

    def write_increments(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("school_year_id", "bldgn").agg(F.count(F.lit(1)).alias("new_teachers"))
         .write.mode("overwrite").parquet(f"{sink_dir}/increments/batch_id={batch_id}"))

    writer = (first_seen.writeStream.outputMode("append").foreachBatch(write_increments)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer)


def read_teacher_totals(spark: SparkSession, sink_dir: str, star) -> DataFrame:
    """Current teacher totals per year and directory school from the increments."""
    inc = spark.read.parquet(f"{sink_dir}/increments")
    per_building = inc.groupBy("school_year_id", "bldgn").agg(
        F.sum("new_teachers").alias("total_teachers"))
    return label_totals(attach_school(per_building, star.school_dim), star, ["total_teachers"])


# ---------------------------------------------------------------- quality monitor

def quality_monitor_stream(spark: SparkSession, landing_dir: str, years: DataFrame,
                           sink_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count rows and validation failures per extraction date as the extract streams in.

    Each batch writes its quarantined rows (with reasons) and its per-date
    partial counts under its batch id; daily results are sums of the partials.
    """
    raw = staff_stream(spark, landing_dir, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch's files: rows kept in memory take far more room than these.
        checked = staff_reasons(batch, years)
        (checked.filter(F.size("reasons") > 0).select(*PERSONNEL.fieldNames(), "reasons")
         .write.mode("overwrite").parquet(f"{sink_dir}/quarantine/batch_id={batch_id}"))
        counts = [F.sum((F.size("reasons") > 0).cast("long")).alias("bad_rows")]
        counts += [F.sum(F.array_contains("reasons", r).cast("long")).alias(r)
                   for r in REASONS]
        (checked.groupBy(F.to_date("extracted_at").alias("extract_date"))
         .agg(F.count(F.lit(1)).alias("rows"), *counts)
         .write.mode("overwrite").parquet(f"{sink_dir}/daily/batch_id={batch_id}"))

    writer = (raw.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer)


def read_quality_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows, bad rows and per-reason counts per extraction date."""
    daily = spark.read.parquet(f"{sink_dir}/daily")
    return (daily.groupBy("extract_date")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.sum("bad_rows").cast("long").alias("bad_rows"),
                 *[F.sum(r).cast("long").alias(r) for r in REASONS]))


def read_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Quarantined staff rows written by the monitor, with their reasons."""
    return spark.read.parquet(f"{sink_dir}/quarantine").drop("batch_id")
