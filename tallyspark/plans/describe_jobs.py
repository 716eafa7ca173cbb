"""Descriptive jobs over the stored count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import describe, series
from tallyspark.plans import inputs
from tallyspark.sources.counts import feature_table, filter_counts


def total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total vehicles per stored start time, in time order."""
    return describe.total_series(inputs.counts(spark, data_dir))


def facet_series(spark: SparkSession, data_dir: str, by: str = "category") -> DataFrame:
    """Total vehicles per facet value and start time."""
    return describe.facet_series(inputs.counts(spark, data_dir), by)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total vehicles per category, largest first."""
    return describe.category_totals(inputs.counts(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven by twenty-four heat map of total vehicles."""
    return describe.weekday_hour_matrix(inputs.counts(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str, by: str = "category") -> DataFrame:
    """Distinct facet values in string order."""
    return describe.facet_values(inputs.counts(spark, data_dir), by)


def top_directions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The busiest directions by total count."""
    return describe.top_directions(inputs.counts(spark, data_dir), n)


def top_direction_series(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Time series of the busiest directions."""
    return describe.top_direction_series(inputs.counts(spark, data_dir), n)


def short_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of every stored direction."""
    return describe.short_direction_labels(inputs.counts(spark, data_dir))


def read_counts_window(spark: SparkSession, data_dir: str, category: str | None = "car",
                       start: str | None = "2025-03-10 00:00:00",
                       end: str | None = "2025-03-16 23:45:00") -> DataFrame:
    """Stored rows of one category in an inclusive time range."""
    return filter_counts(inputs.counts(spark, data_dir), category, start, end)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with calendar features and a cleaned direction."""
    return feature_table(inputs.counts(spark, data_dir))


def regularize_series(spark: SparkSession, data_dir: str, by: str = "category") -> DataFrame:
    """Gap-free 15-minute series per category."""
    return series.regularize(inputs.counts(spark, data_dir), by)


def minmax_scale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts scaled to 0..1 within each category."""
    scaled = series.minmax_scale(inputs.counts(spark, data_dir), "category")
    return scaled.select("id", "category", "start_time", "count", "scaled")


def sliding_windows(spark: SparkSession, data_dir: str, length: int = 96) -> DataFrame:
    """The window of scaled counts ending at each stored row."""
    return series.sliding_windows(inputs.counts(spark, data_dir), "category", length)


def forecast_contexts(spark: SparkSession, data_dir: str, length: int = 256) -> DataFrame:
    """The values before each bucket of each category's regular series."""
    s = series.regular_series(inputs.counts(spark, data_dir), "category")
    ctx = series.forecast_contexts(s, "category", length)
    return ctx.withColumn("context", ctx["context"].cast("array<float>"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, series points and usable windows per category."""
    return series.series_coverage(inputs.counts(spark, data_dir), "category")


def peak_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, busiest hour and peak-hour factor per direction, as traffic studies report them."""
    return describe.peak_hours(inputs.counts(spark, data_dir))
