"""Loading the project tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.counts import read_counts
from tallyspark.sources.feeds import FeedRead, read_gate_feed, read_od_feed
from tallyspark.sources.sites import read_sites


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count table ``traffic_counts``."""
    return read_counts(spark, table_path(data_dir, "traffic_counts"))


def od_feed(spark: SparkSession, data_dir: str) -> FeedRead:
    """The origin-destination feed, split into usable and rejected rows."""
    return read_od_feed(spark, table_path(data_dir, "od_feed"))


def gate_feed(spark: SparkSession, data_dir: str) -> FeedRead:
    """The gate-crossing feed, split into usable and rejected rows."""
    return read_gate_feed(spark, table_path(data_dir, "gate_crossings"))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site registry."""
    return read_sites(spark, table_path(data_dir, "sites"))


def lstm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the pretrained sequence network, one row per parameter."""
    return spark.read.parquet(table_path(data_dir, "lstm_weights"))


def forecast_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the pretrained forecast network, one row per parameter."""
    return spark.read.parquet(table_path(data_dir, "forecast_weights"))
