"""Connector round trips and properties that must hold whatever the input."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.operators import rollup, series
from tallyspark.schemas import OD_FEED_SCHEMA
from tallyspark.sources.counts import filter_counts, read_counts, write_counts_jdbc

T0 = dt.datetime(2025, 3, 3)


def test_jdbc_round_trip_with_pushed_filter(spark, data_root):
    # An in-process Derby database: nothing listens on a port.
    url = f"jdbc:derby:memory:counts{uuid.uuid4().hex[:8]};create=true"
    # Spark's Derby dialect binds a NULL string as CLOB, which a VARCHAR column rejects, so the
    # embedded database gets rows whose text columns are set; NULL counts and times still travel.
    stored = (read_counts(spark, f"{data_root}/sf0.01/traffic_counts.parquet")
              .where(F.col("direction").isNotNull() & F.col("category").isNotNull() & F.col("device_id").isNotNull())
              .limit(2000))
    options = {"url": url, "dbtable": "traffic_counts", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_counts_jdbc(stored, options)
    back = read_counts(spark, options)
    assert dict(back.dtypes) == dict(stored.dtypes)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    window = filter_counts(back, "car", "2025-03-03 00:00:00", "2025-03-03 23:45:00")
    assert window.count() == filter_counts(stored, "car", "2025-03-03 00:00:00", "2025-03-03 23:45:00").count()


def test_parquet_round_trip(spark, data_root, scratch):
    stored = read_counts(spark, f"{data_root}/sf0.01/traffic_counts.parquet")
    stored.write.parquet(f"{scratch}/copy")
    back = read_counts(spark, f"{scratch}/copy")
    assert back.exceptAll(stored).count() == 0 and back.count() == stored.count()


od_row = st.tuples(
    st.sampled_from(["N", "S", None]), st.sampled_from(["E", "W"]), st.sampled_from(["car", "Car", "bus", None]),
    st.integers(0, 3 * 96), st.sampled_from([" cam1 ", "cam1", "cam2\t", None]),
    st.one_of(st.none(), st.floats(-2, 50, allow_nan=False)), st.sampled_from(["8080", " 8080 ", "", None]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(od_row, min_size=1, max_size=40))
def test_rollup_and_series_conserve_totals(spark, rows):
    data = [(o, d, c, T0 + dt.timedelta(minutes=7 * m), None, dev, cnt, p) for o, d, c, m, dev, cnt, p in rows]
    od = spark.createDataFrame(data, OD_FEED_SCHEMA)
    usable = [r for r in data if r[2] is not None and r[6] is not None]
    expected = sum(int(r[6]) for r in usable)
    rolled = rollup.rollup_od(od)
    assert (rolled.agg(F.sum("count")).first()[0] or 0) == expected
    assert rolled.count() == rolled.select("direction", "category", "start_time", "device_id").distinct().count()
    reg = series.regularize(rolled.withColumn("id", F.lit(1)))
    assert (reg.agg(F.sum("value")).first()[0] or 0) == expected
    again = rollup.rollup_od(od.repartition(3))
    assert again.exceptAll(rolled).count() == 0 and rolled.exceptAll(again).count() == 0
