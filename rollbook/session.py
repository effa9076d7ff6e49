"""Session settings for running rollbook jobs.

On a cluster, pass your own session; the jobs need nothing beyond adaptive
query execution (on by default) and a shared ``spark.checkpoint.dir``.
``local_session`` is for development and tests on one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Settings every rollbook job relies on.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins whose
# runtime side is small into broadcast joins; UTC keeps extraction
# timestamps and their calendar dates independent of the machine's zone.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Target bytes per scan split and per shuffle partition after adaptive coalescing.
SPLIT_BYTES = 256 * 1024 * 1024
# Raw input bytes per initial shuffle partition: column pruning, the teacher duty filter and
# map-side combining shrink what a build shuffles far below its raw input.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 2 * 1024 ** 3


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Suggested settings, on top of ``JOB_CONF``, for a run over ``input_bytes`` of raw
    tables on ``total_cores`` executor cores.

    Scans split into 256 MB pieces.  The initial shuffle partition count gives about 2 GB
    of raw input per reducer, but at least two waves of tasks; adaptive execution then
    coalesces partitions towards 256 MB and splits skewed ones, so a hot building or
    district does not leave one task holding a third of the rows.
    """
    if input_bytes < 0 or total_cores < 1:
        raise ValueError("input_bytes must be >= 0 and total_cores >= 1")
    by_size = math.ceil(input_bytes / INPUT_BYTES_PER_SHUFFLE_PARTITION)
    partitions = max(2 * total_cores, by_size)
    return {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SPLIT_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * SPLIT_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "rollbook") -> SparkSession:
    """A local session sized for one machine, with the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.driver.memory", "8g"))
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
