"""Stacked, summarising, approximate and streamed jobs against the reference SQL of what they are made from."""

import numpy as np
import pandas as pd
import pytest

from tallyspark.plans import describe_jobs, forecast_jobs
from tests.compare import assert_same, duck, oracle, rows_of

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """A folder of tables (``odd`` holds nulls, repeated rows and repeated keys) and a DuckDB over it."""
    d = f"{data_root}/{request.param}"
    return d, duck(d)


def summary(con):
    """Rows, groups and flagged rows of both groupings, counted from the reference reports."""
    rows = []
    for by, report in (("category", "seasonal_report"), ("direction", "seasonal_report_by_direction")):
        n, categories, directions = con.execute(
            "SELECT count(*), count(DISTINCT category), count(DISTINCT coalesce(nullif(direction, ''), 'unknown')) "
            "FROM traffic_counts").fetchone()
        rows.append((by, n, categories if by == "category" else directions, len(oracle(con, report))))
    return pd.DataFrame(rows, columns=["group_mode", "rows", "groups", "flagged"])


def assert_stacked(found, parts):
    """``parts`` maps each table's name to its expected rows; no other tables may occur."""
    assert set(found["table"]) == set(parts)
    for name, want in parts.items():
        cols = list(want.columns)
        got = rows_of(found[found["table"] == name], cols)
        assert got and got == rows_of(want, cols), name


def test_series_coverage(spark, tables):
    d, con = tables
    want = con.execute("""
        WITH t AS (SELECT category, count(*) AS rows,
                          coalesce(date_diff('minute', min(time_bucket(INTERVAL 15 MINUTE, start_time)),
                                   max(time_bucket(INTERVAL 15 MINUTE, start_time))) // 15 + 1, 0) AS points
                   FROM traffic_counts WHERE category IS NOT NULL GROUP BY category)
        SELECT category, rows, points, greatest(points - 256, 0) AS forecast_windows, points <= 256 AS forecast_skipped,
               greatest(rows - 95, 0) AS sequence_windows, rows < 96 AS sequence_skipped FROM t""").df()
    assert_same(describe_jobs.series_coverage(spark, d), want)


def test_approximate_forecast_report(spark, tables):
    """Rows above any allowed threshold are reported, none below, each with its bucket's error and its own reason."""
    d, con = tables
    errors = oracle(con, "forecast_errors")
    low, high = np.quantile(errors["error"], [0.989, 0.991])
    con.register("errors", errors)
    rows = con.execute("""
        SELECT id, error, CASE WHEN coalesce("count", 0) = 0 THEN 'data_lack' WHEN isodow(t.start_time) >= 6 THEN 'weekday'
                               WHEN "count" < 10 THEN 'data_lack' ELSE 'unknown' END AS reason
        FROM traffic_counts t JOIN errors e
        ON t.category = e.category AND time_bucket(INTERVAL 15 MINUTE, t.start_time) = e.start_time
        WHERE error >= ?""", [low]).fetchall()
    got = sorted((r.id, round(r.anomaly_score, 6), r.reason) for r in forecast_jobs.approx_forecast_report(spark, d).collect())
    may = [(i, round(e, 6), reason) for i, e, reason in rows]
    assert got and set(got) <= set(may)
    assert {(i, round(e, 6), reason) for i, e, reason in rows if e >= high} <= set(got)


def flagged_buckets(con, fresh):
    """Buckets of newly rolled-up rows that break the daily model fitted on the stored counts."""
    sums = fresh.groupby(["category", "start_time"])["count"].sum().reset_index(name="value")
    model = sums.merge(oracle(con, "seasonal_bounds")[["category", "first_bucket", "bound"]], on="category")
    model["phase"] = ((model["start_time"] - model["first_bucket"]) // pd.Timedelta(minutes=15)) % 96
    model = model.merge(oracle(con, "seasonal_profile")[["category", "phase", "profile"]], on=["category", "phase"])
    return model[(model["value"] - model["profile"]).abs() > model["bound"]].astype({"value": float})
