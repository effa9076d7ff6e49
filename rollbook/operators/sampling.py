"""Exact stratified sampling without replacement, without sorting a whole stratum.

Every row gets a reproducible uniform number from a hash of its content, its
ordinal among exact repeats and the seed.  A stratum's sample is its k rows
with the smallest numbers: a uniform sample without replacement.  A row among
them is also among the k smallest of any part of its stratum, so each task
first passes on at most k rows of a stratum, and only these are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)
# Large samples are drawn from this many parts of each stratum first.
PARTS = 256


def stratified_sample(df: DataFrame, strata: Sequence[str | F.Column], k: int,
                      seed: int = 0) -> DataFrame:
    """min(k, n) rows of each stratum, uniformly without replacement, same rows per seed."""
    cols = df.columns
    keys = [F.col(s) if isinstance(s, str) else s for s in strata]
    everything = F.to_json(F.struct(*[F.col(c) for c in cols]))
    w_dup = Window.partitionBy(*[F.col(c) for c in cols]).orderBy(F.lit(1))
    numbered = (df.withColumn("_stratum", F.to_json(F.struct(*keys)))
                  .withColumn("_dup", F.row_number().over(w_dup))
                  .withColumn("_u", (F.abs(F.xxhash64(everything, F.col("_dup"), F.lit(seed)))
                                     .cast("double") / _TWO_63)))

    def smallest(rows: DataFrame, *group: str | F.Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("_u"))
        return rows.withColumn("_r", rank).filter(F.col("_r") <= k).drop("_r")

    # Spark itself limits each task's rows of a stratum before the shuffle, up to some k.
    if k > int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        numbered = smallest(numbered, "_stratum", F.floor(F.col("_u") * PARTS))
    return smallest(numbered, "_stratum").select(*cols)
