"""Sequence-reconstruction detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import reconstruction, report
from tallyspark.plans import inputs
from tallyspark.schemas import REPORT_COLUMNS
from tallyspark.sources.counts import feature_table


def _weights(spark: SparkSession, data_dir: str) -> reconstruction.LstmWeights:
    return reconstruction.load_lstm_weights(inputs.lstm_weights(spark, data_dir))


def reconstruction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error of the window ending at each stored row, with labels."""
    rows = inputs.counts(spark, data_dir)
    scored = reconstruction.reconstruction_scores(rows, _weights(spark, data_dir), "category")
    return scored.select("id", "category", "anomaly_score", "is_anomaly")


def reconstruction_report_of(features: DataFrame, weights: reconstruction.LstmWeights, by: str) -> DataFrame:
    scored = reconstruction.reconstruction_scores(features, weights, by)
    return report.anomaly_report(scored).select(*REPORT_COLUMNS)


def reconstruction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly report from sequence-reconstruction error per category."""
    return reconstruction_report_of(feature_table(inputs.counts(spark, data_dir)), _weights(spark, data_dir), "category")


def reconstruction_report_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly report from sequence-reconstruction error per cleaned direction."""
    return reconstruction_report_of(feature_table(inputs.counts(spark, data_dir)), _weights(spark, data_dir), "direction")
