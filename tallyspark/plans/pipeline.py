"""One interface over the four detectors, and the end-to-end runs built on it.

``fit`` returns a model that can score new data; ``detect`` gives every row
``anomaly_score`` and ``is_anomaly``.  The two neural methods only load
weights when fitted.  ``detect_and_explain`` is the main run;
``profile_tables`` and ``anomaly_tables`` are the descriptive and anomaly
dashboard jobs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import describe, forecast, forest, reconstruction, report, seasonal
from tallyspark.plans.seasonal_jobs import group_modes
from tallyspark.schemas import REPORT_COLUMNS
from tallyspark.session import ensure_checkpoint_dir, stored
from tallyspark.sources.counts import feature_table

METHODS = ("seasonal", "isolation_forest", "reconstruction", "forecast")
log = logging.getLogger(__name__)


@dataclass
class DetectorModel:
    method: str
    by: str
    state: object = None
    options: dict = field(default_factory=dict)


def fit(df: DataFrame, method: str = "seasonal", by: str = "category", cols: list[str] | None = None,
        weights: DataFrame | None = None, **options) -> DetectorModel:
    """Fit a detector; unknown methods raise.

    ``weights`` is the weight table of the method's network.  Reconstruction
    needs one; forecasting takes the median of the context without it.
    """
    if method == "seasonal":
        return DetectorModel(method, by, seasonal.fit_seasonal(df, by, options.pop("period", 96)), options)
    if method == "isolation_forest":
        return DetectorModel(method, by, forest.fit_isolation_forest(df, cols or ["count"], **options))
    if method == "reconstruction":
        if weights is None:
            raise ValueError("the reconstruction method needs a weight table")
        return DetectorModel(method, by, reconstruction.load_lstm_weights(weights), options)
    if method == "forecast":
        network = forecast.context_median if weights is None else forecast.network_forecaster(weights)
        return DetectorModel(method, by, network, options)
    raise ValueError(f"unknown method {method!r}; use one of {METHODS}")


def detect(model: DetectorModel, df: DataFrame) -> DataFrame:
    """Every row of ``df`` with ``anomaly_score`` and ``is_anomaly`` (1/0)."""
    if model.method == "seasonal":
        return seasonal.detect_new(model.state, df)
    if model.method == "isolation_forest":
        return forest.detect_isolation_forest(model.state, df)
    if model.method == "reconstruction":
        return reconstruction.reconstruction_scores(df, model.state, model.by, **model.options)
    return forecast.detect_forecast(df, model.by, forecaster=model.state, **model.options)


def detect_and_explain(counts: DataFrame, methods: Iterable[str] = METHODS, mode: str = "both",
                       weights: dict[str, DataFrame] | None = None) -> DataFrame:
    """Flagged rows with reasons, for each of ``methods`` and each grouping of ``mode``.

    ``weights`` maps methods to their weight tables.  The forest does not depend
    on the grouping and runs once for all.  The source is read once, for a stored
    feature table.  The numbers of flagged rows are logged.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    features, modes, reports = stored(feature_table(counts), "features"), group_modes(mode), []
    for method in methods:
        for same in [modes] if method == "isolation_forest" else [[by] for by in modes]:
            model = fit(features, method, same[0], weights=(weights or {}).get(method))
            reports.append(report.anomaly_report(detect(model, features)).select(
                F.lit(method).alias("method"), F.explode(F.array(*map(F.lit, same))).alias("group_mode"), *REPORT_COLUMNS))
    found = reduce(DataFrame.unionByName, reports).checkpoint()
    for row in found.groupBy("method", "group_mode").count().collect():
        log.info("%s by %s: %d rows flagged", *row)
    return found


def profile_tables(counts: DataFrame) -> dict[str, DataFrame]:
    """The descriptive tables from one read (directions not cleaned).

    The four needed columns are written once to the shared checkpoint folder
    and every table reads that copy, so the source is scanned once and no
    executor memory stays pinned after the job.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    src = counts.select("direction", "category", "start_time", "count").checkpoint()
    return {
        "total_series": describe.total_series(src),
        "top_direction_series": describe.top_direction_series(src, 5),
        "category_totals": describe.category_totals(src),
        "weekday_hour_matrix": describe.weekday_hour_matrix(src),
        "top_directions": describe.top_directions(src, 10),
    }


def anomaly_tables(counts: DataFrame, method: str = "seasonal", mode: str = "category",
                   weights: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per grouping mode: facet series, overlay points, reason counts and a summary.

    Table names get ``_by_<mode>`` only when several modes run.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    features = feature_table(counts).checkpoint()
    modes = group_modes(mode)
    out = {}
    for by in modes:
        # Three tables read the verdicts; write them once instead of detecting three times.
        scored = detect(fit(features, method, by, weights=weights), features).checkpoint()
        rep = report.anomaly_report(scored)
        flags = report.bucket_flags(scored, by)
        suffix = f"_by_{by}" if len(modes) > 1 else ""
        out[f"facet_series{suffix}"] = describe.facet_series(features, by)
        out[f"anomaly_overlay{suffix}"] = report.anomaly_overlay(flags, rep, by)
        out[f"reason_counts{suffix}"] = report.reason_counts(rep, by)
        out[f"detection_summary{suffix}"] = report.detection_summary(scored, by)
    return out


def long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack named tables into one DataFrame with a ``table`` column (missing columns NULL)."""
    out = None
    for name, df in tables.items():
        t = df.select(F.lit(name).alias("table"), *[F.col(c) for c in df.columns])
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out
