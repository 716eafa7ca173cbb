"""Forecast-error detection jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import forecast, report
from tallyspark.plans import inputs
from tallyspark.plans.seasonal_jobs import group_modes
from tallyspark.schemas import REPORT_COLUMNS
from tallyspark.session import ensure_checkpoint_dir
from tallyspark.sources.counts import feature_table


def forecast_report_of(features: DataFrame, by: str = "category", length: int = 256, q: float = 0.99,
                       forecaster: forecast.Forecaster = forecast.context_median,
                       exact: bool = True) -> DataFrame:
    """Feature rows in buckets with the largest forecast errors, with reasons."""
    scored = forecast.detect_forecast(features, by, length, q, forecaster, exact)
    return report.anomaly_report(scored).select(*REPORT_COLUMNS)


def forecast_errors(spark: SparkSession, data_dir: str, length: int = 256) -> DataFrame:
    """Context-median forecast error of every scored category bucket, with its flag."""
    ensure_checkpoint_dir(spark)
    errors = forecast.forecast_errors(inputs.counts(spark, data_dir), "category", length).checkpoint()
    return forecast.label_errors(errors)


def forecast_threshold(spark: SparkSession, data_dir: str, length: int = 256) -> DataFrame:
    """The shared 0.99 threshold over all scored category buckets."""
    ensure_checkpoint_dir(spark)
    errors = forecast.forecast_errors(inputs.counts(spark, data_dir), "category", length).checkpoint()
    return forecast.threshold_summary(errors)


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly report from context-median forecast errors per category."""
    return forecast_report_of(feature_table(inputs.counts(spark, data_dir)), "category")


def forecast_report_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly report from forecast errors per cleaned direction."""
    return forecast_report_of(feature_table(inputs.counts(spark, data_dir)), "direction")


def seasonal_naive_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly report where each bucket is forecast by the same slot a day earlier."""
    return forecast_report_of(feature_table(inputs.counts(spark, data_dir)), "category",
                              forecaster=forecast.seasonal_naive(96))


def approx_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast-error report with an approximate shared threshold (bounded memory)."""
    return forecast_report_of(feature_table(inputs.counts(spark, data_dir)), "category", exact=False)


def pretrained_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly report from the errors of a pretrained quantile network per category."""
    network = forecast.network_forecaster(inputs.forecast_weights(spark, data_dir))
    return forecast_report_of(feature_table(inputs.counts(spark, data_dir)), "category", forecaster=network)


def forecast_report_both_modes(spark: SparkSession, data_dir: str, mode: str = "both") -> DataFrame:
    """Forecast-error reports for the groupings of ``mode``, labelled by ``group_mode``."""
    features = feature_table(inputs.counts(spark, data_dir))
    return reduce(DataFrame.unionByName, [
        forecast_report_of(features, by).select(F.lit(by).alias("group_mode"), *REPORT_COLUMNS)
        for by in group_modes(mode)])


def forecaster_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three forecasters compared per category, over all stored buckets with a full context."""
    return forecast.backtest(inputs.counts(spark, data_dir), {
        "context_median": forecast.context_median,
        "seasonal_naive": forecast.seasonal_naive(96),
        "pretrained": forecast.network_forecaster(inputs.forecast_weights(spark, data_dir))})
