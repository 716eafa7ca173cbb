"""Declared schemas of the feeds and of the stored count table."""

from pyspark.sql import types as T

BUCKET_MINUTES = 15

OD_FEED_SCHEMA = T.StructType([
    T.StructField("Origin", T.StringType()),
    T.StructField("Destination", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("StartTime", T.TimestampNTZType()),
    T.StructField("EndTime", T.TimestampNTZType()),
    T.StructField("DeviceID", T.StringType()),
    T.StructField("Count", T.DoubleType()),
    T.StructField("port", T.StringType()),
])

GATE_FEED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("trajectory_start_time", T.TimestampNTZType()),
    T.StructField("trajectory_end_time", T.TimestampNTZType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("port", T.StringType()),
])

# Rolled-up rows, as both feed rollups produce them (no id yet).
ROLLUP_SCHEMA = T.StructType([
    T.StructField("direction", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("interval", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("count", T.LongType()),
])

COUNTS_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + list(ROLLUP_SCHEMA.fields))

ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]
COUNT_COLUMNS = [f.name for f in COUNTS_SCHEMA.fields]
FEATURE_COLUMNS = COUNT_COLUMNS + ["weekday", "hour", "date"]
REPORT_COLUMNS = FEATURE_COLUMNS + ["anomaly_score", "reason"]
KEY_COLUMNS = ["direction", "category", "start_time", "device_id"]
