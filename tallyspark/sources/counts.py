"""The stored count table: reading, filtering and feature columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import clean_direction
from tallyspark.schemas import COUNTS_SCHEMA


def conform_counts(df: DataFrame) -> DataFrame:
    """Select the count-table columns in their declared types and order."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in COUNTS_SCHEMA.fields:
        if field.name not in present:
            raise ValueError(f"count table has no column {field.name!r}")
        c = F.col(field.name)
        if present[field.name] != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_counts(spark: SparkSession, source: str | dict) -> DataFrame:
    """Read a stored count table from a Parquet path or JDBC options."""
    if isinstance(source, dict):
        df = spark.read.format("jdbc").options(**{"preferTimestampNTZ": "true", **source}).load()
    else:
        df = spark.read.parquet(source)
    return conform_counts(df)


def _as_ntz(value: str | dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def filter_counts(df: DataFrame, category: str | None = None,
                  start: str | dt.datetime | None = None,
                  end: str | dt.datetime | None = None) -> DataFrame:
    """Rows of one category within ``[start, end]`` (both ends inclusive).

    Empty arguments are not applied.  The conditions are plain comparisons, so
    Catalyst pushes them into the Parquet scan or the JDBC query.
    """
    cond = F.lit(True)
    if category not in (None, ""):
        cond = cond & (F.col("category") == F.lit(category))
    if start not in (None, ""):
        cond = cond & (F.col("start_time") >= _as_ntz(start))
    if end not in (None, ""):
        cond = cond & (F.col("start_time") <= _as_ntz(end))
    return df.where(cond)


def calendar_features(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Add ``weekday`` (Monday 0), ``hour`` and ``date`` of the time column."""
    if ts not in df.columns:
        return df
    return df.withColumns({
        "weekday": F.weekday(ts),
        "hour": F.hour(ts),
        "date": F.to_date(ts),
    })


def feature_table(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Count rows with calendar features and a cleaned direction.

    A missing, NULL or empty direction becomes ``unknown``; nothing is trimmed.
    """
    out = calendar_features(df, ts)
    if "direction" in out.columns:
        out = out.withColumn("direction", clean_direction("direction"))
    else:
        out = out.withColumn("direction", F.lit("unknown"))
    return out


# Column types of the stored count table in a SQL database (text widths as the table declares them).
JDBC_COLUMN_TYPES = "direction VARCHAR(255), category VARCHAR(100), device_id VARCHAR(150)"


def write_counts_jdbc(df: DataFrame, options: dict, mode: str = "append") -> None:
    """Write count rows to a database table through JDBC.

    A new table gets bounded text columns, so that filters on them can be
    pushed into the database's own queries.  ``mode`` is ``append`` or
    ``overwrite`` (``truncate`` keeps the table definition).
    """
    writer = conform_counts(df).write.format("jdbc").options(**options).option(
        "createTableColumnTypes", JDBC_COLUMN_TYPES)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.mode(mode).save()
