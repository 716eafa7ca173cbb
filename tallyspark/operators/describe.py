"""Descriptive aggregates over a count table: the data behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import clean_direction, short_label
from tallyspark.operators.series import number_rows

def _total():
    """Sum of ``count`` with NULL as 0 (an all-NULL group sums to 0)."""
    return F.coalesce(F.sum(F.coalesce(F.col("count"), F.lit(0))), F.lit(0)).cast("long")


def total_series(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Total count per start time, in time order, without gap filling."""
    return (df.where(F.col(ts).isNotNull()).groupBy(ts).agg(_total().alias("total"))
            .orderBy(ts))


def facet_column(df: DataFrame, by: str) -> DataFrame:
    """``df`` with the facet column ready to group on (directions cleaned)."""
    if by == "direction":
        return df.withColumn("direction", clean_direction("direction"))
    return df


def facet_only_series(df: DataFrame, by: str = "category", ts: str = "start_time") -> DataFrame:
    """Total count per non-NULL facet value and start time, ordered by facet then time."""
    src = facet_column(df, by)
    return (src.where(F.col(by).isNotNull() & F.col(ts).isNotNull())
            .groupBy(by, ts).agg(_total().alias("total")).orderBy(by, ts))


def facet_series(df: DataFrame, by: str = "category", ts: str = "start_time") -> DataFrame:
    """Total count per facet value and start time, ordered by facet then time.

    Without any facet value (or without the column) it is the total series
    with a NULL facet.

    The fallback is planned as a union guarded by an EXISTS subquery, so the
    decision is taken inside the one job and nothing is collected.
    """
    if by not in df.columns:
        return total_series(df, ts).select(F.lit(None).cast("string").alias(by), ts, "total")
    faceted = facet_only_series(df, by, ts)
    has_values = facet_column(df, by).where(F.col(by).isNotNull()).select(F.lit(1).alias("one")).limit(1)
    fallback = (total_series(df, ts).select(F.lit(None).cast("string").alias(by), ts, "total")
                .where(~has_values.exists()))
    return faceted.unionByName(fallback).orderBy(F.col(by).asc_nulls_first(), ts)


def category_totals(df: DataFrame, by: str = "category") -> DataFrame:
    """Total count per category, largest first, with its rank."""
    totals = df.where(F.col(by).isNotNull()).groupBy(by).agg(_total().alias("total"))
    # One row per category: the ranking window runs over a small table.
    w = Window.orderBy(F.col("total").desc(), F.col(by).asc())
    return totals.withColumn("rank", F.row_number().over(w)).orderBy("rank")


def weekday_hour_matrix(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Summed count by weekday (Monday 0, rows) and hour of day (columns h0..h23).

    Always seven rows and twenty-four columns; empty cells are 0.
    """
    cells = (df.where(F.col(ts).isNotNull())
             .groupBy(F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour"))
             .agg(_total().alias("total")))
    grid = cells.groupBy("weekday").pivot("hour", list(range(24))).agg(F.first("total"))
    days = df.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
    full = days.join(grid, "weekday", "left")
    return full.select("weekday", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h}")
                                    for h in range(24)]).orderBy("weekday")


def facet_values(df: DataFrame, by: str = "category") -> DataFrame:
    """Distinct non-NULL facet values in string order, with a 1-based position.

    Spark compares strings by UTF-8 bytes, which is the order of Unicode code
    points.  An absent column gives no rows.
    """
    if by not in df.columns:
        return df.sparkSession.createDataFrame([], f"`{by}` string, position int")
    vals = df.where(F.col(by).isNotNull()).select(F.col(by).cast("string").alias(by)).distinct()
    return number_rows(vals, [by]).select(by, (F.col("pos") + 1).cast("int").alias("position")).orderBy("position")


def top_directions(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` directions with the largest total; ties go to the first in string order.

    Directions are taken as stored: NULL is left out, ``""`` is a direction.
    ``orderBy(...).limit(n)`` plans as a map-side top-k (TakeOrderedAndProject).
    """
    totals = df.where(F.col("direction").isNotNull()).groupBy("direction").agg(_total().alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("direction").asc()).limit(n)
    w = Window.orderBy(F.col("total").desc(), F.col("direction").asc())
    return top.withColumn("rank", F.row_number().over(w)).orderBy("rank")


def short_direction_labels(df: DataFrame, n: int = 30) -> DataFrame:
    """Display label for every distinct direction: the first ``n`` characters plus ``...``."""
    d = df.where(F.col("direction").isNotNull()).select("direction").distinct()
    return d.select("direction", short_label("direction", n).alias("label"),
                    F.length("direction").alias("chars"))


def top_direction_series(df: DataFrame, n: int = 5, ts: str = "start_time") -> DataFrame:
    """Total per start time for each of the ``n`` busiest directions, with a label.

    The top-``n`` table has at most ``n`` rows, so it is broadcast for the semi
    join and the fact rows are not shuffled for it.
    """
    top = top_directions(df, n).select("direction")
    rows = df.join(F.broadcast(top), "direction", "left_semi")
    series = (rows.where(F.col(ts).isNotNull()).groupBy("direction", ts).agg(_total().alias("total")))
    return series.withColumn("label", short_label("direction")).orderBy("direction", ts)


def peak_hours(df: DataFrame) -> DataFrame:
    """Volume, busiest hour and peak-hour factor of each cleaned direction and date.

    The hour is the four quarters in a row with the largest sum, within the
    date and the earliest of equals; quarters without rows count 0.  The factor
    compares it with four times its largest quarter and is NULL if that is 0
    or less.  Rows without a time are left out.
    """
    quarter = F.hour("start_time") * 4 + F.floor(F.minute("start_time") / 15)
    quarters = (df.where(F.col("start_time").isNotNull())
                .groupBy(clean_direction("direction").alias("direction"), F.to_date("start_time").alias("date"),
                         quarter.cast("int").alias("quarter"))
                .agg(F.sum(F.coalesce("count", F.lit(0))).alias("n")))
    days = quarters.groupBy("direction", "date").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("quarter", "n"))).alias("found"))
    filled = days.withColumn("day", F.transform(F.sequence(F.lit(0), F.lit(95)), lambda i: F.coalesce(
        F.try_element_at("found", i), F.lit(0).cast("long"))))
    # Among equal sums the largest struct is the one with the smallest place.
    hours = filled.withColumn("hour", F.expr(
        "array_max(transform(sequence(0, 92), i -> struct(day[i] + day[i + 1] + day[i + 2] + day[i + 3] as n, -i as place)))"))
    largest = F.array_max(F.slice("day", 1 - F.col("hour.place"), 4))
    start = F.col("date").cast("timestamp_ntz") - F.col("hour.place") * F.expr("INTERVAL '15' MINUTE")
    return hours.select("direction", "date", "total", start.alias("peak_start"), F.col("hour.n").alias("peak_count"),
                        F.when(largest > 0, F.col("hour.n") / (4 * largest)).alias("peak_hour_factor"))
