"""Isolation forest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import forest, report
from tallyspark.plans import inputs
from tallyspark.plans.ingest_jobs import staged_rollups
from tallyspark.schemas import REPORT_COLUMNS
from tallyspark.sources.counts import feature_table

SEED = 42
CONTAMINATION = 0.05


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the count of every stored row; returns its nodes and cut."""
    return forest.fit_isolation_forest(inputs.counts(spark, data_dir), ["count"], seed=SEED,
                                       contamination=CONTAMINATION).nodes(spark)


def detect_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every stored row by how easily its count is isolated."""
    rows = inputs.counts(spark, data_dir)
    model = forest.fit_isolation_forest(rows, ["count"], seed=SEED, contamination=CONTAMINATION)
    return forest.detect_isolation_forest(model, rows).select("id", "count", "anomaly_score", "is_anomaly")


def forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly report from the isolation forest, with calendar features and reasons."""
    rows = feature_table(inputs.counts(spark, data_dir))
    model = forest.fit_isolation_forest(rows, ["count"], seed=SEED, contamination=CONTAMINATION)
    return report.anomaly_report(forest.detect_isolation_forest(model, rows)).select(*REPORT_COLUMNS)


def score_new_feeds_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on stored counts, then score freshly rolled-up feed rows with the fixed cut."""
    model = forest.fit_isolation_forest(inputs.counts(spark, data_dir), ["count"], seed=SEED,
                                        contamination=CONTAMINATION)
    fresh = staged_rollups(spark, data_dir)
    scored = forest.detect_isolation_forest(model, fresh)
    return scored.select("direction", "category", "start_time", "device_id", "count", "anomaly_score", "is_anomaly")
