"""The main run against the single reports, and the pretrained network against plain NumPy."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyspark.operators.describe import peak_hours
from tallyspark.operators.incidents import incidents
from tallyspark.plans import (
    describe_jobs,
    forecast_jobs,
)


def scores(df):
    return sorted((r.id, round(r.anomaly_score, 6), r.reason) for r in df.collect())


def test_forecast_report_for_both_groupings(spark, data_root):
    d = f"{data_root}/sf0.001"
    found = forecast_jobs.forecast_report_both_modes(spark, d)
    assert scores(found.where("group_mode = 'category'")) == scores(forecast_jobs.forecast_report(spark, d))
    assert scores(found.where("group_mode = 'direction'")) == scores(forecast_jobs.forecast_report_by_direction(spark, d))


def test_pretrained_forecasts_follow_the_weight_table(spark, data_root):
    d = f"{data_root}/sf0.001"
    p = {r["param"]: np.array(r["vals"]).reshape(r["shape"]) for r in pq.read_table(f"{d}/forecast_weights.parquet").to_pylist()}
    middle = int(np.abs(p["levels"] - 0.5).argmin())
    errors = []
    for row in describe_jobs.forecast_contexts(spark, d).select("context", "value").collect():
        x = np.array(row.context)
        s = 1 + np.abs(x).mean()
        q = s * (p["out.weight"] @ np.tanh(p["hidden.weight"] @ (x / s) + p["hidden.bias"]) + p["out.bias"])
        errors.append(abs(row.value - q[middle]))
    cut = np.quantile(errors, 0.99)
    want = {round(e, 4) for e in errors if e >= cut}
    found = {round(r.anomaly_score, 4) for r in forecast_jobs.pretrained_forecast_report(spark, d).collect()}
    assert found and found <= want
    assert max(found) == pytest.approx(max(errors), abs=1e-3)


@pytest.mark.parametrize("chunk", [2, 3, 2880])
def test_incidents_cross_midnight_and_chunks(spark, chunk):
    """Flagged: five buckets around midnight, one of them silent, and a single one after a gap of one."""
    start = dt.datetime(2025, 3, 3, 23, 15)
    flags = [False, True, True, True, True, True, False, True]
    rows = [("N", start + dt.timedelta(minutes=15 * i), float(i), 10.0, 10.0 - i, f, i != 3) for i, f in enumerate(flags)]
    rows += [("S", start, 1.0, 2.0, 1.0, True, True), ("T", start, 1.0, 2.0, 1.0, False, True)]
    verdicts = spark.createDataFrame(rows, "direction string, start_time timestamp_ntz, value double, profile double, "
                                           "residual double, is_anomaly boolean, has_rows boolean")
    got = sorted(tuple(r) for r in incidents(verdicts, "direction", chunk_buckets=chunk).collect())
    assert got == [
        ("N", dt.datetime(2025, 3, 3, 23, 30), dt.datetime(2025, 3, 4, 0, 45), 5, 1, 15.0, 50.0, 9.0),
        ("N", dt.datetime(2025, 3, 4, 1, 0), dt.datetime(2025, 3, 4, 1, 15), 1, 0, 7.0, 10.0, 3.0),
        ("S", start, dt.datetime(2025, 3, 3, 23, 30), 1, 0, 1.0, 2.0, 1.0)]


def test_peak_hour_within_its_date(spark):
    """Ties go to the earliest hour, an hour stays within its date, and negative counts leave the factor NULL."""
    def at(day, hour, minute):
        return dt.datetime(2025, 3, day, hour, minute)
    rows = [("N", at(3, 8, 45), 6), ("N", at(3, 20, 0), 6), ("N", at(3, 8, 45), None),
            (None, at(4, 23, 45), 4), ("", at(4, 23, 30), 2), ("unknown", at(5, 0, 0), 9), ("S", at(3, 12, 0), -3),
            ("S", None, 50)]
    df = spark.createDataFrame(rows, "direction string, start_time timestamp_ntz, count long")
    got = {(r.direction, r.date.day): tuple(r)[2:] for r in peak_hours(df).collect()}
    assert got == {("N", 3): (12, at(3, 8, 0), 6, 0.25), ("unknown", 4): (6, at(4, 23, 0), 6, 0.375),
                   ("unknown", 5): (9, at(5, 0, 0), 9, 0.25), ("S", 3): (-3, at(3, 0, 0), 0, None)}
