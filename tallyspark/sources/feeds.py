"""Raw feed readers.

Each reader applies the feed's declared schema, normalises column names the
way the upstream databases spell them, and splits the rows into those the
rollups can use and a quarantine of rejected rows, each with the reason of its
first failing test.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schemas import GATE_FEED_SCHEMA, OD_FEED_SCHEMA
from tallyspark.sources.table import path_exists

OPTIONAL_COLUMNS = {"port", "EndTime", "trajectory_end_time"}

REJECT_NULL_CATEGORY = "null_category"
REJECT_NULL_TIME = "null_time"
REJECT_NULL_COUNT = "null_count"


@dataclass
class FeedRead:
    """One feed read: every row tagged with ``reject_reason``, and the two splits.

    All three are lazy DataFrames over the same scan.
    """

    tagged: DataFrame
    rows: DataFrame
    rejects: DataFrame

    def of_sites(self, names: list[str]) -> FeedRead:
        """The rows that the sites ``names`` delivered."""
        return FeedRead(*(df.where(F.col("site").isin(names)) for df in (self.tagged, self.rows, self.rejects)))


def _plain(name: str) -> str:
    return name.lower().replace(" ", "_")


def apply_schema(df: DataFrame, schema: T.StructType, optional: set[str] = OPTIONAL_COLUMNS) -> DataFrame:
    """The declared columns, in their declared spelling and types, then all others as they are.

    Columns are found whatever their case, with spaces for underscores.  Values
    that do not parse become NULL (``try_cast``) and are then rejected by the
    feed's tests.  A missing optional column is added as NULL.
    """
    given = {_plain(f.name): f for f in df.schema}
    declared = {_plain(f.name): f for f in schema}
    if missing := [f.name for key, f in declared.items() if key not in given and f.name not in optional]:
        raise ValueError(f"feed has no column {missing[0]!r}")

    def column(key: str, field: T.StructField) -> Column:
        if key not in given:
            return F.lit(None).cast(field.dataType).alias(field.name)
        found = F.col(f"`{given[key].name}`")
        return (found if given[key].dataType == field.dataType else found.try_cast(field.dataType)).alias(field.name)

    return df.select(*(column(*item) for item in declared.items()),
                     *(F.col(f"`{f.name}`") for key, f in given.items() if key not in declared))


def od_reject_reason() -> Column:
    """First failing test of an origin-destination row, NULL when it passes."""
    return (
        F.when(F.col("Category").isNull(), F.lit(REJECT_NULL_CATEGORY))
        .when(F.col("StartTime").isNull(), F.lit(REJECT_NULL_TIME))
        .when(F.col("Count").try_cast("long").isNull(), F.lit(REJECT_NULL_COUNT))
    )


def gate_reject_reason() -> Column:
    """First failing test of a gate-crossing row, NULL when it passes."""
    return (
        F.when(F.col("category").isNull(), F.lit(REJECT_NULL_CATEGORY))
        .when(F.col("trajectory_start_time").isNull(), F.lit(REJECT_NULL_TIME))
    )


def _split(df: DataFrame, reason: Column) -> FeedRead:
    tagged = df.withColumn("reject_reason", reason)
    rows = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = tagged.where(F.col("reject_reason").isNotNull())
    return FeedRead(tagged, rows, rejects)


def prepare_od_feed(raw: DataFrame) -> FeedRead:
    """Normalise names, apply the declared schema and split off rejected rows."""
    df = apply_schema(raw, OD_FEED_SCHEMA)
    return _split(df, od_reject_reason())


def prepare_gate_feed(raw: DataFrame) -> FeedRead:
    """Normalise names, apply the declared schema and split off rejected rows."""
    df = apply_schema(raw, GATE_FEED_SCHEMA)
    return _split(df, gate_reject_reason())


def load_source(spark: SparkSession, source: str | dict) -> DataFrame:
    """Load a feed from a Parquet path or from JDBC options.

    A dict is passed to ``spark.read.format("jdbc")``; give ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` so that a large table
    is read in parallel, and ``preferTimestampNTZ`` to keep wall-clock times.
    """
    if isinstance(source, dict):
        options = {"preferTimestampNTZ": "true", **source}
        return spark.read.format("jdbc").options(**options).load()
    return spark.read.parquet(source)


def read_od_feed(spark: SparkSession, source: str | dict) -> FeedRead:
    """Read the origin-destination feed: usable rows and quarantined rows."""
    return prepare_od_feed(load_source(spark, source))


def read_gate_feed(spark: SparkSession, source: str | dict) -> FeedRead:
    """Read the gate-crossing feed: usable rows and quarantined rows."""
    return prepare_gate_feed(load_source(spark, source))


def _quarantined(rejects: DataFrame, feed: str) -> DataFrame:
    return rejects.select(F.lit(feed).alias("feed"), F.col("reject_reason").alias("reason"),
                          F.to_json(F.struct(*[c for c in rejects.columns if c != "reject_reason"])).alias("row"))


def write_quarantine(rejects: DataFrame, path: str, feed: str) -> None:
    """Append rejected rows, with their feed name and reason, to a quarantine table."""
    _quarantined(rejects, feed).write.mode("append").partitionBy("feed").parquet(path)


def quarantine_run(od: FeedRead, gate: FeedRead, path: str, run_id: str) -> None:
    """Write the rejected rows of both feeds below ``path``, once per run: a restarted run adds none."""
    folder = f"{path}/run_id={run_id}"
    if not path_exists(od.rejects.sparkSession, f"{folder}/_SUCCESS"):
        both = _quarantined(od.rejects, "od").unionByName(_quarantined(gate.rejects, "gate"))
        both.write.mode("append").partitionBy("feed").parquet(folder)


def reject_counts(od_rejects: DataFrame, gate_rejects: DataFrame) -> DataFrame:
    """Rejected rows per feed, site and reason."""
    def per_feed(df: DataFrame, feed: str) -> DataFrame:
        site = F.col("site") if "site" in df.columns else F.lit(None).cast("string")
        return df.groupBy(site.alias("site"), F.col("reject_reason").alias("reason")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "site", "reason", "rows")
    return per_feed(od_rejects, "od").unionByName(per_feed(gate_rejects, "gate"))
