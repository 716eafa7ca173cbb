"""Incidents: flagged buckets in a row, as one row to follow up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import bucket_index
from tallyspark.schemas import BUCKET_MINUTES


def incidents(verdicts: DataFrame, by: str, minutes: int = BUCKET_MINUTES, chunk_buckets: int = 2880) -> DataFrame:
    """Longest runs of consecutive flagged buckets per group.

    ``verdicts`` is what :meth:`SeasonalModel.verdicts` returns.  ``observed``
    and ``expected`` add up value and profile, ``silent_buckets`` counts buckets
    without any stored row, and ``peak_residual`` is the largest residual.

    Runs are found within chunks of ``chunk_buckets`` (a month) and then merged
    where one ends with the last bucket before another, so a task holds the
    buckets of a chunk or the runs of a group, never all its buckets.
    """
    origin = F.lit("1970-01-01").cast("timestamp_ntz")
    flagged = (verdicts.where("is_anomaly").withColumn("first", bucket_index("start_time", origin, minutes))
               .select(by, "first", F.col("first").alias("last"), F.floor(F.col("first") / chunk_buckets).alias("chunk"),
                       F.lit(1).cast("long").alias("buckets"), F.when(F.col("has_rows"), 0).otherwise(1).alias("silent"),
                       F.col("value").alias("observed"), F.col("profile").alias("expected"), "residual", "start_time"))
    runs = flagged
    for keys in ([by, "chunk"], [by]):
        line = Window.partitionBy(*keys).orderBy("first")
        starts = F.coalesce(F.col("first") != F.lag("last").over(line) + 1, F.lit(True))
        runs = (runs.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(line))
                .groupBy(*keys, "run").agg(
                    F.min("first").alias("first"), F.max("last").alias("last"), F.min("start_time").alias("start_time"),
                    F.sum("buckets").alias("buckets"), F.sum("silent").alias("silent"), F.sum("observed").alias("observed"),
                    F.sum("expected").alias("expected"), F.max("residual").alias("residual")))
    end = F.timestamp_add("MINUTE", (F.col("buckets") * minutes).cast("int"), "start_time")
    return runs.select(by, "start_time", end.alias("end_time"), "buckets", F.col("silent").cast("long").alias("silent_buckets"),
                       "observed", "expected", F.col("residual").alias("peak_residual"))
