"""Feed rollups: raw feed rows into 15-minute count rows.

Both rollups are one hash aggregation each; Spark aggregates partially on the
map side, so the shuffle carries at most one row per key and input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import bucket_end, device_identity, direction_label, time_bucket
from tallyspark.schemas import BUCKET_MINUTES, KEY_COLUMNS, ROLLUP_COLUMNS


def _finish(keyed: DataFrame, count_col, minutes: int) -> DataFrame:
    agg = keyed.groupBy(*KEY_COLUMNS).agg(count_col.alias("count"))
    return agg.select(
        "direction", "category", "start_time",
        bucket_end("start_time", minutes).alias("end_time"),
        F.lit(float(minutes)).alias("interval"),
        "device_id", "count",
    )


def od_keys(od: DataFrame, minutes: int = BUCKET_MINUTES, keep: list[str] | None = None) -> DataFrame:
    """Usable OD rows mapped to their count-table key and whole count (plus ``keep`` columns)."""
    # Counts are truncated toward zero before they are summed; one that is no whole number then is unusable.
    whole = F.col("Count").try_cast("long")
    usable = od.where(F.col("Category").isNotNull() & F.col("StartTime").isNotNull() & whole.isNotNull())
    port = "port" if "port" in od.columns else None
    return usable.select(
        *(keep or []),
        direction_label("Origin", "Destination").alias("direction"),
        F.col("Category").alias("category"),
        time_bucket("StartTime", minutes).alias("start_time"),
        device_identity("DeviceID", port).alias("device_id"),
        whole.alias("count"),
    )


def gate_keys(gate: DataFrame, minutes: int = BUCKET_MINUTES, keep: list[str] | None = None) -> DataFrame:
    """Usable gate crossings mapped to their count-table key (plus ``keep`` columns)."""
    usable = gate.where(F.col("category").isNotNull() & F.col("trajectory_start_time").isNotNull())
    port = "port" if "port" in gate.columns else None
    return usable.select(
        *(keep or []),
        F.coalesce(F.col("name").cast("string"), F.lit("unknown")).alias("direction"),
        F.col("category"),
        time_bucket("trajectory_start_time", minutes).alias("start_time"),
        device_identity("device_id", port).alias("device_id"),
    )


def rollup_od(od: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Sum OD counts per direction, category, bucket and device."""
    return _finish(od_keys(od, minutes), F.sum("count"), minutes)


def rollup_gate(gate: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Count gate crossings per gate, category, bucket and device."""
    return _finish(gate_keys(gate, minutes), F.count(F.lit(1)), minutes)


def combine_feeds(od_counts: DataFrame, gate_counts: DataFrame) -> DataFrame:
    """UNION ALL of both rollups; equal keys of the two feeds stay two rows."""
    return od_counts.select(*ROLLUP_COLUMNS).unionByName(gate_counts.select(*ROLLUP_COLUMNS))


def device_identities(od: DataFrame, gate: DataFrame) -> DataFrame:
    """Every raw (device, port) pair of both feeds with the identity stored for it."""
    def pairs(df: DataFrame, dev: str) -> DataFrame:
        port = F.col("port") if "port" in df.columns else F.lit(None).cast("string")
        return df.select(F.col(dev).alias("raw_device"), port.alias("raw_port"))
    both = pairs(od, "DeviceID").unionByName(pairs(gate, "device_id"))
    # Aggregating first means the identity is computed once per distinct pair.
    agg = both.groupBy("raw_device", "raw_port").agg(F.count(F.lit(1)).alias("rows"))
    return agg.select("raw_device", "raw_port",
                      device_identity("raw_device", "raw_port").alias("device_identity"), "rows")


def site_category_totals(od: DataFrame, gate: DataFrame, sites: DataFrame,
                         minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Vehicles per registered site and category in the freshly rolled-up feeds.

    The rollup's bucket and device keys do not change a site's category
    total, so the totals are taken from the keyed feed rows directly: one
    aggregation per feed instead of a rollup followed by a second grouping.
    """
    registered = sites.select("site").distinct()
    # The registry is small; AQE turns these semi joins into broadcasts.
    od_rows = od.join(registered, "site", "left_semi")
    gate_rows = gate.join(registered, "site", "left_semi")
    od_sum = (od_rows.where(F.col("Category").isNotNull() & F.col("StartTime").isNotNull()
                            & F.col("Count").isNotNull() & ~F.isnan("Count"))
              .groupBy("site", F.col("Category").alias("category"))
              .agg(F.sum(F.col("Count").cast("long")).alias("od_count")))
    gate_sum = (gate_rows.where(F.col("category").isNotNull() & F.col("trajectory_start_time").isNotNull())
                .groupBy("site", "category").agg(F.count(F.lit(1)).alias("gate_count")))
    joined = od_sum.join(gate_sum, ["site", "category"], "full_outer")
    return joined.select(
        "site", "category",
        F.coalesce("od_count", F.lit(0)).cast("long").alias("od_count"),
        F.coalesce("gate_count", F.lit(0)).cast("long").alias("gate_count"),
        (F.coalesce("od_count", F.lit(0)) + F.coalesce("gate_count", F.lit(0))).cast("long").alias("total"),
    )
