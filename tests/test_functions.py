"""Hand-computed cases for the column functions, rollups and series operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.columns import anomaly_reason, device_identity, short_label, time_bucket
from tallyspark.operators import describe, rollup, series
from tallyspark.schemas import GATE_FEED_SCHEMA, OD_FEED_SCHEMA
from tallyspark.sources.feeds import apply_schema, prepare_od_feed

DAY = dt.datetime(2024, 1, 1)


def t(h, m, s=0, day=0):
    return DAY + dt.timedelta(days=day, hours=h, minutes=m, seconds=s)


def test_time_bucket_floors_and_keeps_ntz(spark):
    df = spark.createDataFrame([(t(8, 14, 59),), (t(8, 15),), (t(23, 59, 59),), (None,)], "ts timestamp_ntz")
    out = df.select(time_bucket("ts").alias("b"))
    assert dict(out.dtypes)["b"] == "timestamp_ntz"
    assert [r.b for r in out.collect()] == [t(8, 0), t(8, 15), t(23, 45), None]


def test_device_identity_strips_spaces_and_tabs(spark):
    rows = [(" cam1 ", "8080"), ("cam1\t", " 8080 "), ("cam2", None), ("cam3", ""), ("cam3", "  "), (None, " 8080 "), (None, None)]
    df = spark.createDataFrame(rows, "d string, p string")
    got = [r.i for r in df.select(device_identity("d", "p").alias("i")).collect()]
    assert got == ["cam1:8080", "cam1:8080", "cam2", "cam3", "cam3", "unknown:8080", "unknown"]


def test_short_label_counts_characters(spark):
    long = "Ä" * 31
    df = spark.createDataFrame([(long,), ("x" * 30,)], "d string")
    got = [r.l for r in df.select(short_label("d").alias("l")).collect()]
    assert got == ["Ä" * 30 + "...", "x" * 30]


@pytest.mark.parametrize("count,weekday,expected", [
    (None, 5, "data_lack"), (0, 5, "data_lack"), (5, 5, "weekday"), (9, 0, "data_lack"),
    (-1, 0, "data_lack"), (10, 0, "unknown"), (5, None, "data_lack"),
])
def test_anomaly_reason(spark, count, weekday, expected):
    df = spark.createDataFrame([(count, weekday)], "count bigint, weekday int")
    assert df.select(anomaly_reason("count", "weekday").alias("r")).first().r == expected


def test_anomaly_reason_without_weekday(spark):
    df = spark.createDataFrame([(5,)], "count bigint")
    assert df.select(anomaly_reason("count").alias("r")).first().r == "unknown"


def test_rollup_od_truncates_then_sums(spark):
    rows = [
        ("N", "S", "car", t(8, 0), None, "cam1", 3.0, "8080"),
        ("N", "S", "car", t(8, 14, 59), None, " cam1 ", 4.0, "8080"),
        ("N", "S", "car", t(8, 15), None, "cam1", 5.0, "8080"),
        ("N", "E", "bus", t(8, 1), None, "cam2", 2.9, None),
        ("N", "S", None, t(8, 2), None, "cam1", 9.0, "8080"),
        (None, "S", "car", t(9, 0), None, "cam1", -1.0, "8080"),
    ]
    od = spark.createDataFrame(rows, OD_FEED_SCHEMA)
    got = {(r.direction, r.category, r.start_time, r.device_id): (r["count"], r.end_time, r.interval)
           for r in rollup.rollup_od(od).collect()}
    assert got == {
        ("N - S", "car", t(8, 0), "cam1:8080"): (7, t(8, 15), 15.0),
        ("N - S", "car", t(8, 15), "cam1:8080"): (5, t(8, 30), 15.0),
        ("N - E", "bus", t(8, 0), "cam2"): (2, t(8, 15), 15.0),
        ("unknown - S", "car", t(9, 0), "cam1:8080"): (-1, t(9, 15), 15.0),
    }


def test_rollup_gate_counts_crossings(spark):
    rows = [("G1", "car", t(8, 3), None, "cam1", "8080"), ("G1", "car", t(8, 7), None, "cam1", "8080"),
            ("G1", "bike", t(23, 59, 59), None, "cam3", ""), (None, "car", t(8, 3), None, "cam1", None)]
    gate = spark.createDataFrame(rows, GATE_FEED_SCHEMA)
    got = {(r.direction, r.category, r.start_time, r.device_id): (r["count"], r.end_time)
           for r in rollup.rollup_gate(gate).collect()}
    assert got == {("G1", "car", t(8, 0), "cam1:8080"): (2, t(8, 15)),
                   ("G1", "bike", t(23, 45), "cam3"): (1, t(0, 0, day=1)),
                   ("unknown", "car", t(8, 0), "cam1"): (1, t(8, 15))}


def test_combine_feeds_keeps_equal_keys_apart(spark):
    od = spark.createDataFrame([("G1", None, "car", t(8, 0), None, "cam1", 1.0, None)], OD_FEED_SCHEMA)
    od = od.withColumn("Origin", F.lit("G1")).withColumn("Destination", F.lit("X"))
    gate = spark.createDataFrame([("G1 - X", "car", t(8, 1), None, "cam1", None)], GATE_FEED_SCHEMA)
    assert rollup.combine_feeds(rollup.rollup_od(od), rollup.rollup_gate(gate)).count() == 2


def test_declared_columns_are_found_in_any_spelling(spark):
    schema = T.StructType([T.StructField("StartTime", T.StringType()), T.StructField("device_id", T.LongType()),
                           T.StructField("port", T.StringType())])
    df = spark.createDataFrame([("7", "a", "b", "x.y")], ["Device ID", "STARTTIME", "Start Time", "odd.name"])
    found = apply_schema(df, schema)
    assert found.columns == ["StartTime", "device_id", "port", "Start Time", "odd.name"]
    assert tuple(found.first()) == ("a", 7, None, "b", "x.y")
    with pytest.raises(ValueError, match="StartTime"):
        apply_schema(df.drop("STARTTIME"), schema)


def test_counts_that_are_no_number_are_rejected(spark):
    """Made-up feed rows: an infinite, a missing and an oversized count beside a good one."""
    rows = [("A", "B", "car", "2025-04-01 08:01:00", c) for c in (float("inf"), None, 1e300, float("nan"), -2.9)]
    feed = prepare_od_feed(spark.createDataFrame(
        [(*r, "d", "s") for r in rows], "Origin string, Destination string, Category string, StartTime string, "
        "Count double, DeviceID string, site string"))
    assert [r["count"] for r in rollup.rollup_od(feed.rows).collect()] == [-2]
    assert {r.reject_reason for r in feed.rejects.collect()} == {"null_count"} and feed.rejects.count() == 4


def test_od_quarantine_reasons_in_order(spark):
    rows = [(None, None, None, None, None, None, None, None), ("a", "b", "car", None, None, "d", None, None),
            ("a", "b", "car", t(1, 0), None, "d", None, None), ("a", "b", "car", t(1, 0), None, "d", 1.0, None)]
    feed = prepare_od_feed(spark.createDataFrame(rows, OD_FEED_SCHEMA))
    assert sorted(r.reject_reason for r in feed.rejects.collect()) == ["null_category", "null_count", "null_time"]
    assert feed.rows.count() == 1


def test_regularize_fills_gaps_per_group(spark):
    df = spark.createDataFrame([("car", t(8, 0), 3), ("car", t(8, 0), 4), ("car", t(8, 45), 5),
                                ("bus", t(9, 0), None)], "category string, start_time timestamp_ntz, count bigint")
    got = sorted((r.category, r.start_time, r.value) for r in series.regularize(df).collect())
    assert got == [("bus", t(9, 0), 0.0), ("car", t(8, 0), 7.0), ("car", t(8, 15), 0.0),
                   ("car", t(8, 30), 0.0), ("car", t(8, 45), 5.0)]


@pytest.mark.parametrize("counts,expected", [([2, 4, 6], [0.0, 0.5, 1.0]), ([5, 5, 5], [0.0, 0.0, 0.0])])
def test_minmax_scale(spark, counts, expected):
    df = spark.createDataFrame([(i, "car", c) for i, c in enumerate(counts)], "id bigint, category string, count bigint")
    got = [r.scaled for r in series.minmax_scale(df).orderBy("id").collect()]
    assert got == expected


def test_row_positions_and_windows_cross_chunks(spark):
    n = 50
    rows = [(i, "car", "d", t(0, 15 * (i // 2)), f"dev{i % 2}", i) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, category string, direction string, start_time timestamp_ntz, "
                                     "device_id string, count bigint")
    pos = {r.id: r.pos for r in series.row_positions(df, "category").collect()}
    assert pos == {i: i for i in range(n)}
    wins = {r.id: r.window for r in series.sliding_windows(df, "category", 4, chunk_rows=7).collect()}
    assert sorted(wins) == list(range(3, n))
    assert wins[10] == pytest.approx([7 / 49, 8 / 49, 9 / 49, 10 / 49], rel=1e-6)


def test_top_directions_ties_by_name(spark):
    df = spark.createDataFrame([("B", 5), ("A", 5), ("C", 1), (None, 99)], "direction string, count bigint")
    assert [r.direction for r in describe.top_directions(df, 1).collect()] == ["A"]


def test_weekday_hour_matrix_is_seven_by_twenty_four(spark):
    df = spark.createDataFrame([(t(8, 0), 3), (t(8, 30), None), (None, 4)], "start_time timestamp_ntz, count bigint")
    m = describe.weekday_hour_matrix(df).collect()
    assert len(m) == 7 and len(m[0]) == 25
    assert m[0].h8 == 3 and sum(r.h8 for r in m) == 3
