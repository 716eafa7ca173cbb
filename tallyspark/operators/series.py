"""Regular series, scaling and window construction.

Long groups are the hard case: a handful of categories can hold all rows, so
a window partitioned by category alone would run in a handful of tasks.  The
window operators here number the rows of each group, cut the numbered rows
into fixed-size chunks, and copy the last rows of every chunk into the next
one as a halo.  A window partitioned by (group, chunk) then sees every row it
needs, and each task holds at most one chunk plus its halo.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import bucket_index, clean_direction, time_bucket
from tallyspark.schemas import BUCKET_MINUTES
from tallyspark.session import stored

CHUNK_ROWS = 8192


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_partitions(df: DataFrame) -> int:
    """Partitions for a stage whose cost is compute, not bytes.

    AQE coalesces shuffle partitions by size, which would put a few MB of
    rows that each need a 96-step network (or a sorted 256-value context)
    into one task.  An explicit partition count is left alone by AQE.
    """
    sc = df.sparkSession.sparkContext
    return max(_shuffle_partitions(df), 8 * sc.defaultParallelism)


def spread_chunks(df: DataFrame, by: str) -> DataFrame:
    """Range-partition halo chunks over :func:`compute_partitions` tasks.

    Chunks hold equal numbers of rows, and range partitioning gives every task
    about the same number of rows, so tasks do about the same work; a chunk is
    never split, because its rows share one key.
    """
    return df.repartitionByRange(compute_partitions(df), by, "chunk")


def group_column(df: DataFrame, by: str) -> DataFrame:
    """``df`` with its grouping column ready: directions are cleaned first."""
    if by == "direction":
        return df.withColumn("direction", clean_direction("direction"))
    return df


def bucket_sums(df: DataFrame, by: str = "category", ts: str = "start_time", value: str = "count",
                minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Sum of ``value`` (NULL as 0) per group and floored bucket."""
    src = group_column(df, by)
    return (src.where(F.col(by).isNotNull() & F.col(ts).isNotNull())
            .groupBy(by, time_bucket(ts, minutes).alias("start_time"))
            .agg(F.sum(F.coalesce(F.col(value), F.lit(0))).cast("double").alias("value")))


def series_bounds(sums: DataFrame, by: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """First bucket, last bucket and length of each group's regular series."""
    b = sums.groupBy(by).agg(F.min("start_time").alias("first_bucket"), F.max("start_time").alias("last_bucket"))
    return b.withColumn("buckets", bucket_index("last_bucket", "first_bucket", minutes) + 1)


def bucket_grid(bounds: DataFrame, by: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Every bucket from each group's first to last bucket, with its index.

    Days are expanded first and spread over the cluster, then the slots of
    each day, so that a long range (a clock reset to 1970, say) is generated
    by many tasks instead of one.
    """
    days = bounds.select(
        by, "first_bucket", "last_bucket", "buckets",
        F.explode(F.sequence(F.to_date("first_bucket"), F.to_date("last_bucket"),
                             F.make_interval(days=F.lit(1)))).alias("day"),
    ).repartition(_shuffle_partitions(bounds), by, "day")
    day_start = F.col("day").cast("timestamp_ntz")
    slots = days.select(
        by, "first_bucket", "last_bucket", "buckets",
        F.explode(F.sequence(day_start, day_start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1440 - minutes)),
                             F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))).alias("start_time"),
    ).where(F.col("start_time").between(F.col("first_bucket"), F.col("last_bucket")))
    return slots.withColumn("idx", bucket_index("start_time", "first_bucket", minutes)).drop("last_bucket")


def fill_series(sums: DataFrame, by: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Gap-free series per group from its bucket sums, with bookkeeping columns.

    Columns: group, ``start_time``, ``value`` (double, gaps 0.0), ``idx``
    (bucket position from the group's first bucket), ``first_bucket``,
    ``buckets`` (series length) and ``has_rows`` (false for gap buckets).
    """
    grid = bucket_grid(series_bounds(sums, by, minutes), by, minutes)
    joined = grid.join(sums.withColumn("has_rows", F.lit(True)), [by, "start_time"], "left")
    return joined.select(
        by, "start_time", F.coalesce("value", F.lit(0.0)).alias("value"), "idx",
        "first_bucket", "buckets", F.coalesce("has_rows", F.lit(False)).alias("has_rows"),
    )


def regular_series(df: DataFrame, by: str = "category", ts: str = "start_time", value: str = "count",
                   minutes: int = BUCKET_MINUTES) -> DataFrame:
    """The :func:`fill_series` of ``df``, whose rows are read once."""
    return fill_series(stored(bucket_sums(df, by, ts, value, minutes), "bucket-sums"), by, minutes)


def regularize(df: DataFrame, by: str = "category", ts: str = "start_time", value: str = "count",
               minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Gap-free 15-minute series per group: ``(group, start_time, value)``."""
    return regular_series(df, by, ts, value, minutes).select(by, "start_time", "value")


def minmax_scale(df: DataFrame, by: str = "category", value: str = "count", out: str = "scaled") -> DataFrame:
    """Scale ``value`` (NULL as 0) to [0, 1] within each group over its raw rows.

    The per-group minimum and maximum are stored as a table with one row per
    group, which is broadcast to the rows.  A constant group scales to 0.0.
    """
    src = group_column(df, by).where(F.col(by).isNotNull())
    c = F.coalesce(F.col(value), F.lit(0)).cast("double")
    stats = stored(src.groupBy(by).agg(F.min(c).alias("_lo"), F.max(c).alias("_hi")), "group-ranges")
    joined = src.join(stats, by)
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (c - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return joined.withColumn(out, scaled).drop("_lo", "_hi")


def _other_order_column(by: str) -> Column:
    return F.col("category") if by == "direction" else clean_direction("direction")


def sequence_order(by: str) -> list[Column]:
    """Row order of a group for the sequence detector.

    Start time first (NULL last), then the other grouping column, the device,
    the count (NULL as 0) and the id, all ascending with NULL last.
    """
    other = _other_order_column(by)
    return [F.col("start_time").asc_nulls_last(), other.asc_nulls_last(),
            F.col("device_id").asc_nulls_last(), F.coalesce("count", F.lit(0)).asc_nulls_last(),
            F.col("id").asc_nulls_last()]


def number_rows(df: DataFrame, order: list[Column | str], by: str | None = None, out: str = "pos") -> DataFrame:
    """Add ``out``, the 0-based position of each row in ``order``, within its group if ``by`` is given.

    The rows are sorted in ranges, one per task, and stored with their place
    in it; the sizes of the ranges then say where each begins.  No task holds
    a whole group, however it is made up.
    """
    keys = [by] if by else []
    place = F.monotonically_increasing_id()  # range in the upper 31 bits, row in the lower 33
    ranges = stored(df.orderBy(*keys, *order).withColumn("_at", place), "numbered")
    ranges = ranges.withColumns({"_part": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND((1 << 33) - 1)})
    sizes = ranges.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select(*keys, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
                                 .alias("_shift")), "range-starts")
    return (ranges.join(starts, [*keys, "_part"]).withColumn(out, F.col("_at") + F.col("_shift"))
            .select(*df.columns, out))


def row_positions(df: DataFrame, by: str) -> DataFrame:
    """Add ``pos``, the 0-based position of each row in its group's :func:`sequence_order`."""
    return number_rows(df, sequence_order(by), by)


def with_halo(df: DataFrame, pos: str, halo: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``chunk`` and ``is_halo``; rows within ``halo`` of a chunk's end are copied forward."""
    if halo >= chunk_rows:
        raise ValueError("chunk_rows must exceed the halo")
    chunk = F.floor(F.col(pos) / chunk_rows).cast("long")
    in_halo = (F.col(pos) % chunk_rows) >= (chunk_rows - halo)
    targets = F.when(in_halo, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    out = df.withColumn("_home", chunk).withColumn("chunk", F.explode(targets))
    return out.withColumn("is_halo", F.col("chunk") != F.col("_home")).drop("_home")


def sliding_windows(df: DataFrame, by: str = "category", length: int = 96,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For each row, the ``length`` scaled counts of its group ending at that row.

    Rows with fewer than ``length - 1`` predecessors get no window.  Output:
    ``id``, group, ``start_time``, ``window`` (array<float>, oldest first).
    """
    scaled = minmax_scale(df, by)
    positioned = row_positions(scaled, by)
    haloed = spread_chunks(with_halo(positioned, "pos", length - 1, chunk_rows), by)
    w = Window.partitionBy(by, "chunk").orderBy("pos").rowsBetween(-(length - 1), 0)
    win = haloed.withColumn("window", F.collect_list(F.col("scaled").cast("float")).over(w))
    return (win.where(~F.col("is_halo") & (F.col("pos") >= length - 1))
            .select("id", by, "start_time", "window"))


def forecast_contexts(series: DataFrame, by: str = "category", length: int = 256,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For each bucket with ``length`` earlier buckets, those values, oldest first.

    ``series`` is a :func:`regular_series` result.  Output: group,
    ``start_time``, ``value``, ``context`` (array<double>).
    """
    haloed = spread_chunks(with_halo(series, "idx", length, chunk_rows), by)
    w = Window.partitionBy(by, "chunk").orderBy("idx").rowsBetween(-length, -1)
    ctx = haloed.withColumn("context", F.collect_list("value").over(w))
    return (ctx.where(~F.col("is_halo") & (F.col("idx") >= length))
            .select(by, "start_time", "value", "context"))


def series_coverage(df: DataFrame, by: str = "category", context: int = 256, window: int = 96,
                    minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Per group: raw rows, series points, usable windows and whether detectors skip it."""
    bucket = time_bucket("start_time", minutes)
    joined = (group_column(df, by).where(F.col(by).isNotNull()).groupBy(by)
              .agg(F.count(F.lit(1)).alias("rows"), F.min(bucket).alias("first"), F.max(bucket).alias("last"))
              .withColumn("points", F.coalesce(bucket_index("last", "first", minutes) + 1, F.lit(0)).cast("long")))
    return joined.select(
        by, "rows", "points",
        F.greatest(F.col("points") - context, F.lit(0)).cast("long").alias("forecast_windows"),
        (F.col("points") <= context).alias("forecast_skipped"),
        F.greatest(F.col("rows") - (window - 1), F.lit(0)).cast("long").alias("sequence_windows"),
        (F.col("rows") < window).alias("sequence_skipped"),
    )
