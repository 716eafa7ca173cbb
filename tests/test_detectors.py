"""Detectors on small hand-built inputs, with expected values worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import forecast, forest, reconstruction, seasonal, series
from tallyspark.operators.quantile import exact_quantile, group_quantiles, label_against
from tallyspark.operators.series import number_rows

DAY = dt.datetime(2024, 1, 1)


def bucket(i):
    return DAY + dt.timedelta(minutes=15 * i)


def counts_frame(spark, values, category="car"):
    rows = [(i + 1, "d", category, bucket(i), "dev", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id bigint, direction string, category string, start_time timestamp_ntz, "
                                       "device_id string, count bigint")


def test_seasonal_flags_a_slot_on_every_day(spark):
    values = [10] * (8 * 96)
    values[5 * 96 + 40] = 90
    df = counts_frame(spark, values)
    model = seasonal.fit_seasonal(df)
    prof = {r.phase: r.profile for r in model.profile.collect()}
    assert prof[40] == pytest.approx(20.0)
    b = model.bounds.first()
    assert b.bound == pytest.approx(0.0) and b.buckets == 8 * 96
    flagged = {r.start_time for r in seasonal.flagged_buckets(model).withColumnRenamed("_bucket", "start_time").collect()}
    assert flagged == {bucket(d * 96 + 40) for d in range(8)}
    scored = seasonal.detect_seasonal(model, df)
    assert scored.where("is_anomaly = 1").count() == 8 and scored.count() == len(values)


def test_seasonal_skips_short_series(spark):
    model = seasonal.fit_seasonal(counts_frame(spark, [1] * 94 + [100]))
    assert model.bounds.count() == 0


def test_seasonal_scores_new_rows_by_fitted_phase(spark):
    values = [10] * (3 * 96)
    values[7] = 50
    model = seasonal.fit_seasonal(counts_frame(spark, values))
    new_rows = spark.createDataFrame([(bucket(-96 + 7), "car", 10), (bucket(-96 + 8), "car", 10),
                                      (bucket(5), "other", 10)], "start_time timestamp_ntz, category string, count bigint")
    got = {(r.category, r.start_time): r.is_anomaly for r in seasonal.detect_new(model, new_rows).collect()}
    assert got[("car", bucket(-89))] == 1 and got[("car", bucket(-88))] == 0 and got[("other", bucket(5))] == 0


def quantile_threshold(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "s double")
    t = F.lit(exact_quantile(df, "s", 0.99))
    out = df.withColumn("flag", label_against("s", t)).agg(F.first(t).alias("t"), F.count_if("flag").alias("n"))
    return out.first()


def test_quantile_labels_cases(spark):
    r = quantile_threshold(spark, range(1, 101))
    assert r.t == pytest.approx(99.01) and r.n == 1
    r = quantile_threshold(spark, [0] * 200 + [5])
    assert r.t == 0 and r.n == 0
    r = quantile_threshold(spark, [3, 3, 3])
    assert r.n == 3


def test_forecast_context_median_case(spark):
    df = counts_frame(spark, [1, 2, 3, 10])
    errors = forecast.forecast_errors(df, length=2)
    got = [(r.forecast, r.error) for r in errors.orderBy("start_time").collect()]
    assert got == [(1.5, 1.5), (2.5, 7.5)]
    labelled = forecast.label_errors(errors)
    assert [r.is_anomaly for r in labelled.orderBy("start_time").collect()] == [False, True]


def test_forecast_needs_more_than_the_context(spark):
    assert forecast.forecast_errors(counts_frame(spark, list(range(256))), length=256).count() == 0
    assert forecast.forecast_errors(counts_frame(spark, list(range(257))), length=256).count() == 1


def test_forecast_contexts_cross_chunks(spark):
    values = list(range(40))
    from tallyspark.operators.series import forecast_contexts, regular_series
    ctx = forecast_contexts(regular_series(counts_frame(spark, values)), "category", 5, chunk_rows=8)
    got = {r.start_time: r.context for r in ctx.collect()}
    assert len(got) == 35
    assert got[bucket(17)] == [12.0, 13.0, 14.0, 15.0, 16.0]


def test_median_forecasts_equal_sorted_contexts(spark):
    """Forecasts from the sliding window against the median of each context, over several chunks."""
    values = [int(v) for v in np.random.default_rng(1).integers(0, 50, 70)]
    errors = forecast.forecast_errors(counts_frame(spark, values), length=6, chunk_rows=16)
    got = {r.start_time: r.forecast for r in errors.collect()}
    assert got == {bucket(i): float(np.median(values[i - 6:i])) for i in range(6, 70)}


def test_backtest_of_hand_computed_errors(spark):
    """Contexts of two: medians 2, 3 and 5.5 against 3, 8 and 4; values of two buckets before: 1, 3 and 3."""
    found = forecast.backtest(counts_frame(spark, [1, 3, 3, 8, 4]), {
        "median": forecast.context_median, "naive": forecast.seasonal_naive(2)}, length=2).collect()
    got = {r.forecaster: (r.scored_buckets, round(r.mean_error, 9), round(r.rms_error, 9), r.is_best) for r in found}
    medians, naive = [1, 5, 1.5], [2, 5, 1]
    assert got == {
        "median": (3, round(sum(medians) / 3, 9), round((sum(e * e for e in medians) / 3) ** 0.5, 9), True),
        "naive": (3, round(sum(naive) / 3, 9), round((sum(e * e for e in naive) / 3) ** 0.5, 9), False)}


def test_rows_are_numbered_over_many_ranges(spark):
    """Groups of any size, most rows without a time, numbered in order without gaps."""
    rows = [(f"g{i % 3 if i % 10 else 9}", None if i % 4 else i % 7, (i * 7919) % 5000) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, t int, id long").repartition(9)
    got = number_rows(df, [F.col("t").asc_nulls_last(), "id"], "g").collect()
    want = {}
    for g, t, i in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2])):
        want.setdefault(g, []).append(i)
    found = {}
    for r in sorted(got, key=lambda r: (r.g, r.pos)):
        assert r.pos == len(found.setdefault(r.g, []))
        found[r.g].append(r.id)
    assert found == want


def test_seasonal_naive_forecast(spark):
    errors = forecast.forecast_errors(counts_frame(spark, [1, 2, 3, 7]), length=2,
                                      forecaster=forecast.seasonal_naive(2))
    assert [r.forecast for r in errors.orderBy("start_time").collect()] == [1.0, 2.0]


def test_isolation_forest_finds_planted_outlier(spark):
    rng = np.random.default_rng(0)
    values = [int(v) for v in rng.integers(40, 61, 1000)] + [5000]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, count bigint")
    model = forest.fit_isolation_forest(df, ["count"], seed=42)
    scored = forest.detect_isolation_forest(model, df).orderBy(F.desc("anomaly_score")).collect()
    assert scored[0]["count"] == 5000 and scored[0].is_anomaly == 1
    assert sum(r.is_anomaly for r in scored) <= 0.05 * len(values)
    by_value = {}
    for r in scored:
        by_value.setdefault(r["count"], set()).add(r.anomaly_score)
    assert all(len(s) == 1 for s in by_value.values())


def test_isolation_forest_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, i % 37) for i in range(600)], "id bigint, count bigint")
    a = forest.detect_isolation_forest(forest.fit_isolation_forest(df), df)
    b_df = df.repartition(7)
    b = forest.detect_isolation_forest(forest.fit_isolation_forest(b_df), b_df)
    assert a.select("id", "anomaly_score").exceptAll(b.select("id", "anomaly_score")).count() == 0


def test_isolation_tree_path_lengths():
    assert forest.average_path_length([1, 2, 3]).tolist() == pytest.approx(
        [0.0, 1.0, 2 * (math.log(2) + 0.5772156649) - 4 / 3])


def scalar_lstm_score(window, p):
    """Plain loops over one window, float64, as an independent check of the vectorised network."""
    hidden = len(p["lstm.weight_hh_l0"][0])
    layers = 2
    h = [[0.0] * hidden for _ in range(layers)]
    c = [[0.0] * hidden for _ in range(layers)]
    sq = 0.0
    for x in window:
        inp = [x]
        for k in range(layers):
            wi, wh = p[f"lstm.weight_ih_l{k}"], p[f"lstm.weight_hh_l{k}"]
            bi, bh = p[f"lstm.bias_ih_l{k}"], p[f"lstm.bias_hh_l{k}"]
            z = [sum(wi[j][m] * inp[m] for m in range(len(inp))) + sum(wh[j][m] * h[k][m] for m in range(hidden))
                 + bi[j] + bh[j] for j in range(4 * hidden)]
            sig = lambda v: 1 / (1 + math.exp(-v))
            newc = [sig(z[hidden + j]) * c[k][j] + sig(z[j]) * math.tanh(z[2 * hidden + j]) for j in range(hidden)]
            c[k] = newc
            h[k] = [sig(z[3 * hidden + j]) * math.tanh(newc[j]) for j in range(hidden)]
            inp = h[k]
        y = sum(p["fc.weight"][0][j] * inp[j] for j in range(hidden)) + p["fc.bias"][0]
        sq += (y - x) ** 2
    return sq / len(window)


def weight_rows(rng, hidden, zero=False):
    shapes = {"lstm.weight_ih_l0": [4 * hidden, 1], "lstm.weight_hh_l0": [4 * hidden, hidden],
              "lstm.bias_ih_l0": [4 * hidden], "lstm.bias_hh_l0": [4 * hidden],
              "lstm.weight_ih_l1": [4 * hidden, hidden], "lstm.weight_hh_l1": [4 * hidden, hidden],
              "lstm.bias_ih_l1": [4 * hidden], "lstm.bias_hh_l1": [4 * hidden],
              "fc.weight": [1, hidden], "fc.bias": [1]}
    rows, params = [], {}
    for name, shape in shapes.items():
        vals = np.zeros(int(np.prod(shape))) if zero else rng.normal(0, 0.5, int(np.prod(shape)))
        rows.append((name, shape, [float(v) for v in vals.astype(np.float32)]))
        params[name] = vals.astype(np.float32).astype(np.float64).reshape(shape).tolist()
    return rows, params


def test_reconstruction_zero_weights_case(spark):
    rows, _ = weight_rows(None, 3, zero=True)
    w = reconstruction.load_lstm_weights(spark.createDataFrame(rows, "param string, shape array<int>, vals array<float>"))
    scored = reconstruction.reconstruction_scores(counts_frame(spark, [2, 4, 6]), w, length=2)
    got = [(r.anomaly_score, r.is_anomaly) for r in scored.orderBy("id").collect()]
    assert got[0] == (0.0, 0)
    assert got[1][0] == pytest.approx(0.125) and got[2][0] == pytest.approx(0.625)
    assert [g[1] for g in got] == [0, 0, 1]


def test_reconstruction_matches_scalar_network(spark):
    rng = np.random.default_rng(7)
    rows, params = weight_rows(rng, 4)
    w = reconstruction.load_lstm_weights(spark.createDataFrame(rows, "param string, shape array<int>, vals array<float>"))
    values = [int(v) for v in rng.integers(0, 30, 40)]
    df = counts_frame(spark, values)
    scored = {r.id: r.anomaly_score for r in reconstruction.reconstruction_scores(df, w, length=6, chunk_rows=9).collect()}
    lo, hi = min(values), max(values)
    scaled = [(v - lo) / (hi - lo) for v in values]
    for end in range(5, len(values)):
        assert scored[end + 1] == pytest.approx(scalar_lstm_score(scaled[end - 5:end + 1], params), rel=1e-3, abs=1e-6)
    assert all(scored[i] == 0.0 for i in range(1, 6))


def test_sequences_sort_and_store_only_what_orders_them(spark, monkeypatch):
    rows, _ = weight_rows(None, 3, zero=True)
    w = reconstruction.load_lstm_weights(spark.createDataFrame(rows, "param string, shape array<int>, vals array<float>"))
    written, keep = {}, series.stored
    monkeypatch.setattr(series, "stored", lambda df, name: written.update({name: set(df.columns)}) or keep(df, name))
    wide = counts_frame(spark, [2, 4, 6]).withColumn("note", F.lit("long text"))
    assert reconstruction.window_scores(wide, w, "direction", length=2).count() == 2
    assert "scaled" in written["numbered"] and not written["numbered"] & {"note", "end_time", "interval"}


@pytest.mark.parametrize("remembers", [False, True])
def test_long_sequences_match_the_scalar_network(monkeypatch, remembers):
    """A network that forgets early inputs takes less than half the work; one that remembers them is run in full."""
    rng = np.random.default_rng(5)
    params = {name: np.asarray(vals, np.float32).reshape(shape) * np.float32(0.3)
              for name, shape, vals in weight_rows(rng, 4)[0]}
    if remembers:
        for layer in (0, 1):
            params[f"lstm.bias_ih_l{layer}"][4:8] += 20  # forget gates that keep everything
    w = reconstruction.LstmWeights(
        [params["lstm.weight_ih_l0"], params["lstm.weight_ih_l1"]], [params["lstm.weight_hh_l0"], params["lstm.weight_hh_l1"]],
        [params[f"lstm.bias_ih_l{k}"] + params[f"lstm.bias_hh_l{k}"] for k in (0, 1)], params["fc.weight"], params["fc.bias"])
    x, done, tanh = rng.random(400), [], np.tanh
    monkeypatch.setattr(np, "tanh", lambda v, **kw: done.append(v.size) or tanh(v, **kw))
    got = w.sequence_errors(x, 96)
    monkeypatch.undo()
    full = 305 * 96 * 2 * 5 * 4  # windows, steps, layers, gates with the cell, hidden units
    assert (sum(done) >= full) if remembers else (sum(done) < full / 2)
    plain = {name: v.astype(float).tolist() for name, v in params.items()}
    for start in (0, 1, 47, 48, 150, 303, 304):
        assert got[start] == pytest.approx(scalar_lstm_score(x[start:start + 96].tolist(), plain), rel=1e-4, abs=1e-6)


def test_windows_take_few_steps_of_their_own(monkeypatch):
    """Windows leave off long before their states equal those of a shared run, and still get the same errors."""
    rng = np.random.default_rng(8)
    params = {name: np.asarray(vals, np.float32).reshape(shape) * np.float32(0.3)
              for name, shape, vals in weight_rows(rng, 4)[0]}
    w = reconstruction.LstmWeights(
        [params["lstm.weight_ih_l0"], params["lstm.weight_ih_l1"]], [params["lstm.weight_hh_l0"], params["lstm.weight_hh_l1"]],
        [params[f"lstm.bias_ih_l{k}"] + params[f"lstm.bias_hh_l{k}"] for k in (0, 1)], params["fc.weight"], params["fc.bias"])
    x, done, tanh = rng.random(4000), [], np.tanh
    monkeypatch.setattr(np, "tanh", lambda v, **kw: done.append(v.size) or tanh(v, **kw))
    got = w.sequence_errors(x, 96)
    monkeypatch.undo()
    assert sum(done) < 3905 * 96 * 2 * 5 * 4 / 5  # a fifth of all windows, steps, layers, gates with the cell, hidden units
    each = np.concatenate([w.sequence_errors(x[i:i + 96], 96) for i in range(0, 3905, 61)])
    assert got[::61] == pytest.approx(each, rel=1e-4, abs=1e-7)


def test_windows_leave_off_once_steps_change_nothing(monkeypatch):
    """A long sequence takes about a tenth of the work of all windows' steps, with the errors of single windows."""
    rng = np.random.default_rng(9)
    params = {name: np.asarray(vals, np.float32).reshape(shape) * np.float32(0.3)
              for name, shape, vals in weight_rows(rng, 4)[0]}
    w = reconstruction.LstmWeights(
        [params["lstm.weight_ih_l0"], params["lstm.weight_ih_l1"]], [params["lstm.weight_hh_l0"], params["lstm.weight_hh_l1"]],
        [params[f"lstm.bias_ih_l{k}"] + params[f"lstm.bias_hh_l{k}"] for k in (0, 1)], params["fc.weight"], params["fc.bias"])
    x, done, tanh = rng.random(9000), [], np.tanh
    monkeypatch.setattr(np, "tanh", lambda v, **kw: done.append(v.size) or tanh(v, **kw))
    got = w.sequence_errors(x, 96)
    monkeypatch.undo()
    assert sum(done) < 8905 * 96 * 2 * 5 * 4 / 10  # windows, steps, layers, gates with the cell, hidden units
    each = np.concatenate([w.sequence_errors(x[i:i + 96], 96) for i in range(0, 8905, 137)])
    assert got[::137] == pytest.approx(each, abs=2e-7)


@pytest.mark.parametrize("q", [0.99, 0.5, 0.0, 1.0])
def test_exact_quantile_matches_percentile(spark, q):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(0, 1, 20000), np.full(500, 2.5), [np.nan]])
    df = spark.createDataFrame([(float(v),) for v in vals], "s double")
    direct = df.where(~F.isnan("s")).agg(F.percentile("s", F.lit(q))).first()[0]
    assert exact_quantile(df, "s", q) == pytest.approx(direct, abs=1e-12)


def test_group_quantiles_equal_percentile(spark):
    """Groups of one value, ties, weights and one group that spans many ranges."""
    rows = [("big", float((i * 7919) % 5003) / 7, 1) for i in range(9000)] + [("one", 4.0, 1), ("gone", None, 1)]
    rows += [("ties", float(v), w) for v, w in ((1, 3), (2, 1), (9, 4))] + [("gone", float("nan"), 1)]
    df = spark.createDataFrame(rows, "g string, s double, w long").repartition(7)
    qs = [0.0, 0.25, 0.37, 0.75, 1.0]
    got = {r.g: r.quantiles for r in group_quantiles(df, "g", "s", qs, "w").collect()}
    want = df.where("s = s and s is not null and not isnan(s)").groupBy("g").agg(
        F.percentile("s", F.array(*map(F.lit, qs)), F.col("w")).alias("q"))
    assert got == {r.g: pytest.approx(r.q, abs=1e-12) for r in want.collect()}
    assert set(got) == {"big", "one", "ties"}


def test_exact_quantile_of_heavy_ties(spark):
    df = spark.createDataFrame([(1.0, 6), (5.0, 3), (9.0, 1), (None, 50), (math.nan, 50)], "s double, times long")
    assert exact_quantile(df, "s", 0.5, weight="times") == 1.0
    assert exact_quantile(df, "s", 0.6, weight="times") == pytest.approx(1 + 0.4 * 4)
    assert exact_quantile(df, "s", 0.95, weight="times") == pytest.approx(5 + 0.55 * 4)
    assert exact_quantile(df.where("s is null"), "s", 0.5) is None


def test_network_forecast(spark):
    weights = spark.createDataFrame([
        ("hidden.weight", [1, 2], [0.5, 1.0]), ("hidden.bias", [1], [0.25]), ("out.weight", [3, 1], [9.0, 2.0, 9.0]),
        ("out.bias", [3], [9.0, 0.5, 9.0]), ("levels", [3], [0.1, 0.5, 0.9])],
        "param string, shape array<int>, vals array<double>")
    errors = forecast.forecast_errors(counts_frame(spark, [1, 3, 7]), length=2,
                                      forecaster=forecast.network_forecaster(weights))
    want = 3 * (2 * math.tanh(0.5 / 3 + 3 / 3 + 0.25) + 0.5)
    assert errors.first().forecast == pytest.approx(want)


def test_forest_draws_from_the_whole_table(spark):
    """Trees draw different rows of a large table, and rows are scored without a shuffle."""
    df = spark.range(20000).select("id", (F.col("id") % 2 * 1000 + F.col("id") % 7).alias("count"))
    model = forest.fit_isolation_forest(df, ["count"], n_trees=20, max_samples=64)
    assert model.sample_size == 64 and model.feature.shape[0] == 20
    assert len(set(model.threshold[:, 0])) == 20
    plan = forest.detect_isolation_forest(model, df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
