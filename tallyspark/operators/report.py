"""Anomaly reports and the small tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import anomaly_reason
from tallyspark.schemas import REPORT_COLUMNS


def anomaly_report(scored: DataFrame, label: str = "is_anomaly", score: str = "anomaly_score") -> DataFrame:
    """Flagged rows with all their columns, ``anomaly_score`` and ``reason``.

    The reason comes from the row's own count and weekday, not the bucket total.
    """
    weekday = "weekday" if "weekday" in scored.columns else None
    flagged = scored.where(F.col(label) == 1) if dict(scored.dtypes)[label] != "boolean" else scored.where(label)
    out = flagged.withColumn("reason", anomaly_reason("count", weekday))
    cols = [c for c in REPORT_COLUMNS if c in out.columns and c not in (score, "reason")]
    return out.select(*cols, F.col(score).cast("double").alias("anomaly_score"), "reason")


def bucket_flags(scored: DataFrame, by: str | None = "category", ts: str = "start_time") -> DataFrame:
    """Per stored time (and facet): total count and whether any row there is flagged."""
    keys = ([by] if by else []) + [ts]
    cond = F.col(ts).isNotNull()
    if by:
        cond = cond & F.col(by).isNotNull()
    return (scored.where(cond).groupBy(*keys).agg(
        F.coalesce(F.sum(F.coalesce(F.col("count"), F.lit(0))), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.bool_or(F.col("is_anomaly") == 1), F.lit(False)).alias("is_anomaly"),
    ))


def reason_counts(report: DataFrame, by: str | None = "category") -> DataFrame:
    """Flagged rows per facet value and reason."""
    keys = ([by] if by else []) + ["reason"]
    return report.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def detection_summary(scored: DataFrame, by: str, group_mode: str | None = None) -> DataFrame:
    """Rows scored, distinct non-NULL groups and rows flagged, in one aggregation."""
    mode = group_mode or by
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(by)).alias("groups"),
        F.coalesce(F.sum(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("flagged"),
    ).select(F.lit(mode).alias("group_mode"), "rows", "groups", "flagged")


def report_preview(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` report rows first in load order (smallest ids), not ordered by score."""
    return report.orderBy("id").limit(n).select("id", "count", "anomaly_score", "reason")


def anomaly_overlay(flags: DataFrame, report: DataFrame, by: str = "category", ts: str = "start_time") -> DataFrame:
    """Bucket series beside the flagged rows of each bucket.

    Each bucket of ``flags`` gives one row per report row in it, or one row
    with NULL id, count and reason when none is flagged there.
    """
    points = report.select(by, ts, "id", "count", "reason")
    return flags.join(points, [by, ts], "left").select(by, ts, "total", "is_anomaly", "id", "count", "reason")
