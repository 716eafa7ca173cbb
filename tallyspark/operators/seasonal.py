"""Seasonal detector: a mean profile per phase and an interquartile residual fence.

For every group the regular series is split into phases (bucket position
modulo the period, 96 for a day of 15-minute buckets).  The profile is the
mean value per phase, gap zeros included.  Residuals ``r = |value - profile|``
give per-group quartiles ``q1`` and ``q3``; a bucket is anomalous when
``r > q3 + c * (q3 - q1)``.  Groups shorter than one period are not fitted.

All of it is aggregation over the series, which has one row per group and
bucket and is far smaller than the rows it summarises.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import bucket_index, time_bucket
from tallyspark.operators.quantile import DEFAULT_ACCURACY, group_quantiles
from tallyspark.operators.series import bucket_sums, fill_series, group_column, regular_series, series_bounds
from tallyspark.schemas import BUCKET_MINUTES
from tallyspark.session import stored

DAILY_PERIOD = 96
WEEKLY_PERIOD = 672


@dataclass
class SeasonalModel:
    """A fitted seasonal model.

    ``profile`` has one row per (group, phase) and ``bounds`` one per group.
    ``sums`` holds the training buckets that have rows.
    """

    by: str
    period: int
    minutes: int
    profile: DataFrame
    bounds: DataFrame
    sums: DataFrame

    def verdicts(self) -> DataFrame:
        """Verdict for every bucket of every fitted group's training series, gaps included."""
        by = self.by
        series = fill_series(self.sums.join(self.bounds.select(by), by), by, self.minutes)
        phased = series.withColumn("phase", (F.col("idx") % self.period).cast("int"))
        joined = (phased.join(self.profile.select(by, "phase", "profile"), [by, "phase"])
                  .join(self.bounds.select(by, "bound"), by))
        residual = F.abs(F.col("value") - F.col("profile"))
        return joined.select(
            by, "start_time", "value", "profile", residual.alias("residual"),
            (residual > F.col("bound")).alias("is_anomaly"), "has_rows",
        )


def _phased(sums: DataFrame, fitted: DataFrame, by: str, period: int, minutes: int) -> DataFrame:
    """Buckets of fitted groups with their position in the period."""
    return (sums.join(fitted.select(by, "first_bucket"), by)
            .withColumn("phase", F.pmod(bucket_index("start_time", "first_bucket", minutes), F.lit(period)).cast("int")))


def _fit_profile(sums: DataFrame, fitted: DataFrame, by: str, period: int, minutes: int) -> DataFrame:
    """``by, phase, profile, buckets, gaps``: the mean of each phase, from the buckets that have rows.

    A gap bucket holds 0, so it adds nothing to a phase's sum, and the number
    of buckets at each phase follows from the series length.  The grid of
    zeros is never built, so the cost grows with populated buckets, not with
    the time span.
    """
    observed = (_phased(sums, fitted, by, period, minutes).groupBy(by, "phase")
                .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("filled")))
    phases = fitted.select(by, "buckets", F.explode(F.sequence(F.lit(0), F.lit(period - 1))).alias("phase"))
    size = F.floor((F.col("buckets") - 1 - F.col("phase")) / period).cast("long") + 1
    return (phases.withColumn("size", size).join(observed, [by, "phase"], "left")
            .select(by, "phase", (F.coalesce("total", F.lit(0.0)) / F.col("size")).alias("profile"),
                    F.col("size").alias("buckets"), (F.col("size") - F.coalesce("filled", F.lit(0))).alias("gaps")))


def fit_seasonal(df: DataFrame, by: str = "category", period: int = DAILY_PERIOD, c: float = 3.0,
                 minutes: int = BUCKET_MINUTES, exact: bool = True,
                 accuracy: int = DEFAULT_ACCURACY) -> SeasonalModel:
    """Fit the profile and residual bound of each group with at least ``period`` buckets.

    ``exact`` quartiles interpolate linearly between sorted residuals; the
    others come from a sketch of bounded size per group.  The residual of a
    gap is its phase's profile, so all gaps of a phase count as one weighted
    value.  ``df`` is read once; bucket sums, profile and bounds are stored.
    """
    sums = stored(bucket_sums(df, by, minutes=minutes), "bucket-sums")
    fitted = stored(series_bounds(sums, by, minutes).where(F.col("buckets") >= period), "series-bounds")
    profile = stored(_fit_profile(sums, fitted, by, period, minutes), "profile")
    filled = (_phased(sums, fitted, by, period, minutes).join(profile, [by, "phase"])
              .select(by, F.abs(F.col("value") - F.col("profile")).alias("residual"), F.lit(1).cast("long").alias("times")))
    residuals = filled.unionByName(profile.where("gaps > 0").select(
        by, F.col("profile").alias("residual"), F.col("gaps").alias("times")))
    if exact:
        quartiles = group_quantiles(residuals, by, "residual", [0.25, 0.75], "times")
    else:
        each = residuals.withColumn("residual", F.explode(F.array_repeat("residual", F.col("times").cast("int"))))
        quartiles = each.groupBy(by).agg(
            F.percentile_approx("residual", F.array(F.lit(0.25), F.lit(0.75)), F.lit(accuracy)).alias("quantiles"))
    q1, q3 = F.col("quantiles")[0], F.col("quantiles")[1]
    bounds = stored(quartiles.join(fitted, by).select(
        by, "first_bucket", F.col("buckets").cast("long").alias("buckets"),
        q1.alias("q1"), q3.alias("q3"), (q3 + F.lit(c) * (q3 - q1)).alias("bound")), "bounds")
    return SeasonalModel(by, period, minutes, profile.drop("gaps"), bounds, sums)


def flagged_buckets(model: SeasonalModel) -> DataFrame:
    """(group, bucket) pairs with rows that the model flags in its own training data.

    Only buckets that hold rows can carry a row verdict, so gap buckets are
    not scored here (see :meth:`SeasonalModel.verdicts` for those).
    """
    by = model.by
    scored = (_phased(model.sums, model.bounds, by, model.period, model.minutes)
              .join(model.profile.select(by, "phase", "profile"), [by, "phase"])
              .join(model.bounds.select(by, "bound"), by))
    return stored(scored.where(F.abs(F.col("value") - F.col("profile")) > F.col("bound"))
                  .select(by, F.col("start_time").alias("_bucket")), "flagged-buckets")


def attach_bucket_verdicts(rows: DataFrame, flagged: DataFrame, by: str,
                           minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Give every row its bucket's verdict: ``anomaly_score`` 1.0/0.0, ``is_anomaly`` 1/0.

    ``flagged`` holds (group, ``_bucket``) pairs.  They are usually a small
    fraction of all buckets; stored as a table, they are broadcast and the
    rows are not shuffled.  Rows with a NULL group or time get 0.
    """
    keyed = rows.withColumn("_bucket", time_bucket("start_time", minutes))
    marked = flagged.select(by, "_bucket", F.lit(True).alias("_hit"))
    out = keyed.join(marked, [by, "_bucket"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return out.withColumns({
        "anomaly_score": F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)),
        "is_anomaly": F.when(hit, F.lit(1)).otherwise(F.lit(0)),
    }).drop("_bucket", "_hit")


def detect_seasonal(model: SeasonalModel, rows: DataFrame) -> DataFrame:
    """Row verdicts for the series the model was fitted on."""
    grouped = group_column(rows, model.by) if model.by == "direction" else rows
    return attach_bucket_verdicts(grouped, flagged_buckets(model), model.by, model.minutes)


def score_series(model: SeasonalModel, df: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Verdicts for new data against a fitted model, without refitting.

    A bucket's phase counts 15-minute steps from the fitted first bucket,
    modulo the period taken non-negative, so a bucket's verdict depends only
    on its own total.  The buckets with rows are therefore scored straight
    from their sums; ``fill_gaps`` also scores the empty buckets between each
    group's first and last new bucket.  Groups the model has not fitted are
    never flagged (and are dropped before any grid is built).
    """
    by, period = model.by, model.period
    fitted_groups = model.bounds.select(by, "first_bucket", "bound")
    if fill_gaps:
        series = regular_series(df.join(fitted_groups.select(by), by, "left_semi"), by, minutes=model.minutes)
        series = series.select(by, "start_time", "value", "has_rows")
    else:
        series = bucket_sums(df, by, minutes=model.minutes).withColumn("has_rows", F.lit(True))
    fitted = series.join(fitted_groups, by)
    phased = fitted.withColumn(
        "phase", F.pmod(bucket_index("start_time", "first_bucket", model.minutes), F.lit(period)).cast("int"))
    scored = phased.join(model.profile.select(by, "phase", "profile"), [by, "phase"])
    return scored.select(
        by, "start_time", "value", "profile", "bound", "has_rows",
        (F.abs(F.col("value") - F.col("profile")) > F.col("bound")).alias("is_anomaly"),
    )


def detect_new(model: SeasonalModel, rows: DataFrame) -> DataFrame:
    """Row verdicts for new rows scored against a fitted model."""
    flagged = score_series(model, rows).where("is_anomaly").select(model.by, F.col("start_time").alias("_bucket"))
    grouped = group_column(rows, model.by) if model.by == "direction" else rows
    return attach_bucket_verdicts(grouped, flagged, model.by, model.minutes)
