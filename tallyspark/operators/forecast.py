"""Forecast-error detector.

Each group's regular series is scored bucket by bucket: a forecaster sees
the ``length`` values before a bucket and predicts it; the error is the
absolute difference.  One threshold, a quantile of all errors of all groups,
flags the largest errors.

A forecaster is a function from a stretch of a series (oldest first) and the
context length to the forecasts of all its values that have a full context.
Series are cut into chunks that start with the context of their first value,
so tasks share a long series and contexts are never copied per bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.columns import time_bucket
from tallyspark.operators.quantile import DEFAULT_ACCURACY, approx_quantile, exact_quantile, label_against
from tallyspark.operators.series import CHUNK_ROWS, group_column, regular_series, spread_chunks, with_halo
from tallyspark.schemas import BUCKET_MINUTES
from tallyspark.session import ensure_checkpoint_dir, ship_library

Forecaster = Callable[[np.ndarray, int], np.ndarray]


def context_median(values: np.ndarray, length: int) -> np.ndarray:
    """Median of the context, from a sorted window that gains and loses one value per step."""
    return pd.Series(values).rolling(length).median().to_numpy()[length - 1:-1]


def seasonal_naive(period: int = 96) -> Forecaster:
    """Forecast a bucket by the value ``period`` buckets earlier (the same slot a day before)."""
    def forecast(values: np.ndarray, length: int) -> np.ndarray:
        if period > length:
            raise ValueError("the period must fit in the context")
        return values[length - period:len(values) - period]
    return forecast


def network_forecaster(weights: DataFrame) -> Forecaster:
    """Median forecast of a pretrained quantile network.

    ``weights (param, shape, vals)`` holds one hidden layer, one output per
    quantile level, and the levels.  The network sees the context divided by
    one plus its mean size; the level nearest 0.5 is the forecast.  The few
    parameters go to the tasks with the function.
    """
    p = {r["param"]: np.array(r["vals"], np.float64).reshape(r["shape"]) for r in weights.collect()}
    middle = int(np.argmin(np.abs(p["levels"] - 0.5)))
    hidden, bias = p["hidden.weight"].T, p["hidden.bias"]
    out, out_bias = p["out.weight"][middle], p["out.bias"][middle]

    def forecast(values: np.ndarray, length: int) -> np.ndarray:
        if length != len(hidden):
            raise ValueError(f"the network needs contexts of {len(hidden)} values")
        x = np.lib.stride_tricks.sliding_window_view(values, length)[:-1]
        scale = 1 + np.abs(x).mean(axis=1)
        return scale * (np.tanh(x / scale[:, None] @ hidden + bias) @ out + out_bias)
    return forecast


def forecast_series(df: DataFrame, by: str, forecasters: dict[str, Forecaster], length: int = 256,
                    minutes: int = BUCKET_MINUTES, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Group, ``start_time``, ``value`` and one forecast per forecaster, for every bucket with a full context.

    All forecasters see the same contexts, in one pass over the series.
    Groups with ``length`` or fewer buckets give no rows.
    """
    ship_library(df.sparkSession)
    series = regular_series(df, by, minutes=minutes).select(by, "start_time", "value", "idx")
    haloed = spread_chunks(with_halo(series, "idx", length, chunk_rows), by)

    def predict(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("idx")
        scored, values = chunk[[by, "start_time", "value"]].iloc[length:], chunk["value"].to_numpy()
        return scored.assign(**{name: f(values, length) if len(scored) else 0.0 for name, f in forecasters.items()})

    schema = T.StructType([*series.select(by, "start_time", "value").schema,
                           *[T.StructField(name, T.DoubleType()) for name in forecasters]])
    return haloed.groupBy(by, "chunk").applyInPandas(predict, schema)


def forecast_errors(df: DataFrame, by: str = "category", length: int = 256,
                    forecaster: Forecaster = context_median, minutes: int = BUCKET_MINUTES,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One-step forecast error of every bucket with a full context.

    Output: group, ``start_time``, ``value``, ``forecast``, ``error``.
    """
    return forecast_series(df, by, {"forecast": forecaster}, length, minutes, chunk_rows).withColumn(
        "error", F.abs(F.col("value") - F.col("forecast")))


def backtest(df: DataFrame, forecasters: dict[str, Forecaster], by: str = "category", length: int = 256) -> DataFrame:
    """How far each forecaster is off per group, over the same buckets, and which has the smallest mean error.

    Output: group, ``forecaster``, ``scored_buckets``, ``mean_error``, ``rms_error``, ``is_best``.
    """
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("forecaster"), (F.col("value") - F.col(name)).alias("off"))
                               for name in forecasters]))
    errors = (forecast_series(df, by, forecasters, length).select(by, each.alias("f")).groupBy(by, "f.forecaster")
              .agg(F.count(F.lit(1)).alias("scored_buckets"), F.avg(F.abs("f.off")).alias("mean_error"),
                   F.sqrt(F.avg(F.col("f.off") * F.col("f.off"))).alias("rms_error")))
    return errors.withColumn("is_best", F.col("mean_error") == F.min("mean_error").over(Window.partitionBy(by)))


def label_errors(errors: DataFrame, q: float = 0.99, exact: bool = True,
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Flag errors at or above the shared ``q`` quantile of all errors.

    The threshold and the labels both read ``errors``: checkpoint them before.
    """
    t = F.lit(exact_quantile(errors, "error", q)).cast("double") if exact else approx_quantile(
        errors, "error", q, accuracy)
    return errors.withColumn("is_anomaly", label_against("error", t))


def threshold_summary(errors: DataFrame, q: float = 0.99) -> DataFrame:
    """One row: scored buckets, the shared threshold and flagged buckets."""
    t = F.lit(exact_quantile(errors, "error", q)).cast("double")
    return errors.agg(
        F.count(F.lit(1)).alias("scored_buckets"),
        t.alias("threshold"),
        F.count_if(label_against("error", t)).alias("flagged_buckets"),
    )


def forecast_verdicts(rows: DataFrame, labelled: DataFrame, by: str,
                      minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Every row with ``is_anomaly`` (1/0) and, in a flagged bucket, its error as ``anomaly_score``, else 0.0."""
    flagged = labelled.where("is_anomaly").select(by, F.col("start_time").alias("_bucket"), F.col("error").alias("_error"))
    grouped = group_column(rows, by) if by == "direction" else rows
    keyed = grouped.withColumn("_bucket", time_bucket("start_time", minutes))
    return keyed.join(flagged, [by, "_bucket"], "left").withColumns({
        "anomaly_score": F.coalesce("_error", F.lit(0.0)),
        "is_anomaly": F.col("_error").isNotNull().cast("int"),
    }).drop("_bucket", "_error")


def detect_forecast(rows: DataFrame, by: str = "category", length: int = 256, q: float = 0.99,
                    forecaster: Forecaster = context_median, exact: bool = True) -> DataFrame:
    """Every row of ``rows`` with the verdict of its group's bucket.

    Bucket errors are small but costly; they are written once for the threshold and the join.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    errors = forecast_errors(rows, by, length, forecaster).checkpoint()
    return forecast_verdicts(rows, label_errors(errors, q, exact), by)
