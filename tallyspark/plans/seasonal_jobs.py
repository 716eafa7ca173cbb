"""Seasonal detection jobs over the stored count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import report
from tallyspark.operators.incidents import incidents
from tallyspark.operators.seasonal import (
    DAILY_PERIOD,
    WEEKLY_PERIOD,
    SeasonalModel,
    detect_seasonal,
    fit_seasonal,
)
from tallyspark.plans import inputs
from tallyspark.schemas import REPORT_COLUMNS
from tallyspark.sources.counts import feature_table

GROUP_MODES = {"category": "category", "direction": "direction", "origin": "direction"}


def group_modes(mode: str | None) -> list[str]:
    """Groupings to run for a mode: category, direction (alias origin) or both.

    The mode is trimmed and lower-cased; anything unknown means category.
    """
    m = (mode or "").strip().lower()
    if m == "both":
        return ["category", "direction"]
    return [GROUP_MODES.get(m, "category")]


def seasonal_report_of(features: DataFrame, by: str = "category", period: int = DAILY_PERIOD,
                       model: SeasonalModel | None = None) -> DataFrame:
    """Flagged rows of ``features`` with score 1.0 and reason, for one grouping."""
    model = model or fit_seasonal(features, by, period)
    scored = detect_seasonal(model, features)
    return report.anomaly_report(scored).select(*REPORT_COLUMNS)


def scored_features(spark: SparkSession, data_dir: str, by: str = "category",
                    period: int = DAILY_PERIOD) -> DataFrame:
    """Feature rows with seasonal verdicts for one grouping."""
    features = feature_table(inputs.counts(spark, data_dir))
    return detect_seasonal(fit_seasonal(features, by, period), features)


def seasonal_profile(spark: SparkSession, data_dir: str, by: str = "category",
                     period: int = DAILY_PERIOD) -> DataFrame:
    """Mean count per phase of each category's regular series."""
    m = fit_seasonal(inputs.counts(spark, data_dir), by, period)
    return m.profile.select(by, "phase", "profile", F.col("buckets").cast("long").alias("buckets"))


def seasonal_bounds(spark: SparkSession, data_dir: str, by: str = "category",
                    period: int = DAILY_PERIOD) -> DataFrame:
    """Interquartile residual fence of each category."""
    return fit_seasonal(inputs.counts(spark, data_dir), by, period).bounds


def approx_seasonal_bounds(spark: SparkSession, data_dir: str, by: str = "category",
                           period: int = DAILY_PERIOD) -> DataFrame:
    """Residual fences from approximate quartiles (bounded memory per category)."""
    b = fit_seasonal(inputs.counts(spark, data_dir), by, period, exact=False).bounds
    return b.select(by, "q1", "q3", "bound")


def detect_seasonal_job(spark: SparkSession, data_dir: str, by: str = "category",
                        period: int = DAILY_PERIOD) -> DataFrame:
    """Every stored row scored 1 or 0 by its category bucket's seasonal verdict."""
    rows = inputs.counts(spark, data_dir)
    scored = detect_seasonal(fit_seasonal(rows, by, period), rows)
    return scored.select("id", by, "start_time", "anomaly_score", "is_anomaly")


def weekly_seasonal_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal verdicts against a weekly (672-bucket) profile."""
    return detect_seasonal_job(spark, data_dir, "category", WEEKLY_PERIOD)


def seasonal_bucket_verdicts(spark: SparkSession, data_dir: str, by: str = "category") -> DataFrame:
    """Verdict for every bucket of every fitted category's series, gaps included."""
    return fit_seasonal(inputs.counts(spark, data_dir), by).verdicts()


def seasonal_outage_buckets(spark: SparkSession, data_dir: str, by: str = "category") -> DataFrame:
    """Flagged buckets with no stored row: outages the row report cannot show."""
    m = fit_seasonal(inputs.counts(spark, data_dir), by)
    v = m.verdicts().where(F.col("is_anomaly") & ~F.col("has_rows"))
    return v.join(m.bounds.select(by, "bound"), by).select(by, "start_time", "profile", "bound")


def seasonal_outage_buckets_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged buckets in which a direction has no stored row: corridors whose sensors went silent."""
    return seasonal_outage_buckets(spark, data_dir, "direction")


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged buckets in a row as one incident per direction, with missing or surplus traffic."""
    return incidents(seasonal_bucket_verdicts(spark, data_dir, "direction"), "direction")


def seasonal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows in buckets that break their category's daily pattern, with reasons."""
    return seasonal_report_of(feature_table(inputs.counts(spark, data_dir)), "category")


def seasonal_report_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal report with one series per cleaned direction."""
    return seasonal_report_of(feature_table(inputs.counts(spark, data_dir)), "direction")


def seasonal_report_modes(features: DataFrame, mode: str = "both") -> DataFrame:
    """Seasonal reports for the groupings of ``mode``, labelled by ``group_mode``."""
    out = None
    for by in group_modes(mode):
        r = seasonal_report_of(features, by).select(F.lit(by).alias("group_mode"), *REPORT_COLUMNS)
        out = r if out is None else out.unionByName(r)
    return out


def seasonal_report_both_modes(spark: SparkSession, data_dir: str, mode: str = "both") -> DataFrame:
    """Seasonal report by category and by direction in one job."""
    features = feature_table(inputs.counts(spark, data_dir))
    return seasonal_report_modes(features, mode)


def bucket_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and stored time: total count and whether any row is flagged."""
    return report.bucket_flags(scored_features(spark, data_dir), "category")


def reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows per category and reason, from the seasonal report."""
    return report.reason_counts(seasonal_report(spark, data_dir), "category")


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, groups and flagged rows of the seasonal detector, per grouping."""
    features = feature_table(inputs.counts(spark, data_dir))
    out = None
    for by in ("category", "direction"):
        scored = detect_seasonal(fit_seasonal(features, by), features)
        s = report.detection_summary(scored, by)
        out = s if out is None else out.unionByName(s)
    return out


def report_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first report rows in load order, as a run prints them."""
    return report.report_preview(seasonal_report(spark, data_dir), n)


def anomaly_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's bucket series beside its flagged rows and their reasons."""
    scored = scored_features(spark, data_dir)
    flags = report.bucket_flags(scored, "category")
    rep = report.anomaly_report(scored)
    return report.anomaly_overlay(flags, rep, "category")
