"""Shared thresholds: one quantile over all groups, and labels against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import ensure_checkpoint_dir, stored

DEFAULT_ACCURACY = 100000


def approx_quantile(scores: DataFrame, col: str, q: float, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """The ``q`` quantile of ``col`` as a scalar subquery, from a sketch of bounded size.

    NULL and NaN are left out; the rank is off by about ``1 / accuracy`` of all rows.
    """
    clean = scores.where(F.col(col).isNotNull() & ~F.isnan(col))
    return clean.agg(F.percentile_approx(col, F.lit(q), F.lit(accuracy)).alias("q")).scalar()


def exact_quantile(scores: DataFrame, col: str, q: float, weight: str | None = None) -> float | None:
    """The ``q`` quantile of ``col``, linear between the values beside position ``(n - 1) * q``.

    Distinct values are counted and laid out in ranges.  The driver gets one
    total per range, which tells the ranges that hold the two ranks, and only
    those are searched.  ``weight`` names a column that says how often a row
    counts.  NULL and NaN are left out; without other values the result is None.
    """
    ensure_checkpoint_dir(scores.sparkSession)
    counted = (scores.where(F.col(col).isNotNull() & ~F.isnan(col)).groupBy(F.col(col).cast("double").alias("value"))
               .agg(F.sum(weight or F.lit(1)).alias("times")))
    ranges = counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("part").agg(F.sum("times").alias("times")).orderBy("part").collect()
    n = sum(r["times"] for r in totals)
    if not n:
        return None
    rank, rest = divmod((n - 1) * q, 1)
    found = []
    for wanted in (int(rank), min(int(rank) + 1, n - 1)):
        before = 0
        for part, times in totals:
            if wanted < before + times:
                break
            before += times
        upto = F.sum("times").over(Window.partitionBy("part").orderBy("value"))
        found.append(ranges.where(F.col("part") == part).withColumn("upto", upto)
                     .where(F.col("upto") > wanted - before).agg(F.min("value")).first()[0])
    return found[0] + rest * (found[1] - found[0])


def group_quantiles(df: DataFrame, by: str, col: str, qs: list[float], weight: str | None = None) -> DataFrame:
    """``by, quantiles``: the quantiles ``qs`` of ``col`` in each group, linear between neighbours.

    The search of :func:`exact_quantile` for all groups at once: distinct
    values are counted and laid out in ranges, each group's totals per range
    tell where its ranks lie, and only those ranges are searched.  No task
    holds the values of a group.  NULL and NaN are left out, and groups
    without other values are missing.
    """
    counted = (df.where(F.col(col).isNotNull() & ~F.isnan(col)).groupBy(by, F.col(col).alias("value"))
               .agg(F.sum(weight or F.lit(1)).alias("times")))
    ranges = stored(counted.repartitionByRange(by, "value").withColumn("part", F.spark_partition_id()), "value-ranges")
    group = Window.partitionBy(by)
    totals = (ranges.groupBy(by, "part").agg(F.sum("times").alias("times"))
              .withColumn("reached", F.sum("times").over(group.orderBy("part")))
              .withColumn("n", F.sum("times").over(group)))
    places = totals.select(by, "part", "times", "reached", F.posexplode(
        F.array(*[(F.col("n") - 1) * F.lit(float(q)) for q in qs])).alias("q", "place"))
    ranks = places.withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place"))))).where(
        (F.col("rank") < F.col("reached")) & (F.col("rank") >= F.col("reached") - F.col("times")))
    ranks = ranks.select(by, "part", "q", "place", (F.col("rank") - F.col("reached") + F.col("times")).alias("rank"))
    line = Window.partitionBy(by, "part", "q", "rank").orderBy("value")
    found = ranges.join(ranks, [by, "part"]).withColumn("upto", F.sum("times").over(line)).where(
        (F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("times")))
    share = F.col("place") - F.floor("place")
    return (found.groupBy(by, "q", "place").agg(F.min("value").alias("low"), F.max("value").alias("high"))
            .withColumn("value", F.when(F.col("low") == F.col("high"), F.col("low"))
                        .otherwise((1 - share) * F.col("low") + share * F.col("high")))
            .groupBy(by).agg(F.transform(F.array_sort(F.collect_list(F.struct("q", "value"))),
                                         lambda v: v["value"]).alias("quantiles")))


def label_against(col: Column | str, threshold: Column) -> Column:
    """Flag ``col >= threshold``; nothing is flagged when the threshold is <= 0 or NULL.

    NaN scores are never flagged (Spark orders NaN above every number).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((threshold > 0) & ~F.isnan(c) & (c >= threshold), F.lit(False))
