"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fit: every tree draws its own ``m = min(max_samples, n)`` rows from the whole
table, those that hash lowest for this tree, and is grown to depth
``ceil(log2 m)``, each split at a uniform point between the node's smallest
and largest value of a randomly chosen non-constant feature.  Trees grow in
parallel tasks; only their nodes reach the driver.

Score: ``2 ** (-mean path length / c(m))``, computed where the row lies, once
for equal rows of a batch.  The cut is the linear ``1 - contamination``
quantile of the training rows' scores; a row is flagged when its score is
strictly above it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.quantile import exact_quantile

EULER_GAMMA = 0.5772156649


def average_path_length(k) -> np.ndarray:
    """``c(k)``: mean path length of an unsuccessful search in a binary tree of ``k`` points."""
    k = np.asarray(k, dtype=np.float64)
    out = np.zeros_like(k)
    out[k == 2] = 1.0
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict:
    """One isolation tree over the rows of ``x`` (shape ``(m, d)``) as flat node arrays."""
    feature, threshold, left, right, value = [], [], [], [], []

    def new_node() -> int:
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(0.0)
        return len(feature) - 1

    stack = [(new_node(), np.arange(len(x)), 0)]
    while stack:
        nid, idx, depth = stack.pop()
        pts = x[idx]
        split = None
        if depth < max_depth and len(idx) > 1:
            lo, hi = pts.min(axis=0), pts.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if candidates.size:
                f = int(rng.choice(candidates))
                split = (f, float(rng.uniform(lo[f], hi[f])))
        if split is None:
            value[nid] = depth + float(average_path_length([len(idx)])[0])
            continue
        f, thr = split
        go_left = pts[:, f] <= thr
        lid, rid = new_node(), new_node()
        feature[nid], threshold[nid], left[nid], right[nid] = f, thr, lid, rid
        stack.append((rid, idx[~go_left], depth + 1))
        stack.append((lid, idx[go_left], depth + 1))
    return {"feature": np.array(feature), "threshold": np.array(threshold),
            "left": np.array(left), "right": np.array(right), "value": np.array(value)}


@dataclass
class IsolationForestModel:
    """Fitted trees packed into ``(trees, nodes)`` arrays, plus the fixed cut."""

    features: list[str]
    sample_size: int
    max_depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cut: float | None = None

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row of ``x`` over all trees (vectorised)."""
        n_trees = self.feature.shape[0]
        node = np.zeros((len(x), n_trees), dtype=np.int64)
        trees = np.arange(n_trees)[None, :]
        for _ in range(self.max_depth + 1):
            f = self.feature[trees, node]
            internal = f >= 0
            if not internal.any():
                break
            xv = np.take_along_axis(x, np.where(internal, f, 0), axis=1)
            go_left = xv <= self.threshold[trees, node]
            nxt = np.where(go_left, self.left[trees, node], self.right[trees, node])
            node = np.where(internal, nxt, node)
        return self.value[trees, node].mean(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score in (0, 1]; higher is more isolated."""
        c = float(average_path_length([self.sample_size])[0]) or 1.0
        return np.power(2.0, -self.path_lengths(x) / c)

    def nodes(self, spark: SparkSession) -> DataFrame:
        """The trees as a DataFrame of nodes (leaves carry their path length)."""
        rows = []
        for t in range(self.feature.shape[0]):
            for n in range(self.feature.shape[1]):
                if n > 0 and self.feature[t, n] == -1 and self.value[t, n] == 0.0 and self.left[t, n] == -1:
                    continue
                leaf = self.feature[t, n] < 0
                rows.append((t, n, None if leaf else int(self.feature[t, n]),
                             None if leaf else float(self.threshold[t, n]),
                             None if leaf else int(self.left[t, n]), None if leaf else int(self.right[t, n]),
                             float(self.value[t, n]) if leaf else None))
        schema = ("tree int, node int, feature int, threshold double, left int, right int, "
                  "path_length double")
        return spark.createDataFrame(rows, schema).withColumns({
            "sample_size": F.lit(self.sample_size), "cut": F.lit(self.cut).cast("double")})


def _pack(trees: list[dict]) -> dict:
    width = max(len(t["feature"]) for t in trees)

    def pad(key, fill, dtype):
        out = np.full((len(trees), width), fill, dtype=dtype)
        for i, t in enumerate(trees):
            out[i, : len(t[key])] = t[key]
        return out
    return {"feature": pad("feature", -1, np.int64), "threshold": pad("threshold", 0.0, np.float64),
            "left": pad("left", -1, np.int64), "right": pad("right", -1, np.int64),
            "value": pad("value", 0.0, np.float64)}


def feature_columns(cols: list[str]):
    """Model features with NULL as 0, as doubles, named ``_f0``, ``_f1``, ..."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f{i}") for i, c in enumerate(cols)]


def score_column(model: IsolationForestModel):
    """A vectorised pandas UDF scoring the model's feature columns."""
    from tallyspark.session import ship_library

    spark = SparkSession.getActiveSession()
    ship_library(spark)
    packed = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        distinct, back = np.unique(x, axis=0, return_inverse=True)
        return pd.Series(packed.value.score(distinct)[back.reshape(-1)])
    # Marked nondeterministic only so that Catalyst does not run the model a
    # second time to filter by score; the scores themselves are deterministic.
    return score.asNondeterministic()


def score_distinct(model: IsolationForestModel, df: DataFrame) -> DataFrame:
    """Score each distinct feature vector of ``df`` once; keeps a ``_rows`` weight."""
    feats = feature_columns(model.features)
    names = [f"_f{i}" for i in range(len(feats))]
    distinct = df.select(*feats).groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
    return distinct.withColumn("anomaly_score", score_column(model)(*[F.col(n) for n in names]))


def fit_isolation_forest(df: DataFrame, cols: list[str] | None = None, key: str | None = "id",
                         n_trees: int = 100, max_samples: int = 256, seed: int = 42,
                         contamination: float = 0.05) -> IsolationForestModel:
    """Fit one forest over all rows of ``df`` on ``cols`` (default ``count``)."""
    from tallyspark.session import ship_library

    ship_library(df.sparkSession)
    cols = cols or ["count"]
    key_col = F.col(key) if key and key in df.columns else F.struct(*[F.col(c) for c in df.columns])
    n = df.count()
    if not n:
        raise ValueError("cannot fit an isolation forest on no rows")
    m = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(m, 2))))
    # Every tree takes each row with the same chance, high enough for twice the rows it needs (it gets
    # fewer than m once in about 1e28 fits).  One hash first rules out the rows that no tree takes.
    share = min(1.0, 2 * max_samples / n)
    any_tree = min(1.0, n_trees * share)

    def drawn_hash(tree):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), tree, F.col("_key")), 1)

    draws = F.transform(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                        lambda t: F.struct(t.alias("tree"), drawn_hash(t).alias("hash")))
    drawn = (df.select(key_col.alias("_key"), *feature_columns(cols))
             .where(drawn_hash(F.lit(-1)) <= any_tree * 2.0**63)
             .withColumn("_draw", F.explode(F.filter(draws, lambda d: d["hash"] <= share / any_tree * 2.0**63)))
             .select("_draw.*", *[f"_f{i}" for i in range(len(cols))]))

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows["tree"].iloc[0])
        rows = rows.sort_values(list(rows.columns[1:])).head(m)
        tree = grow_tree(rows.iloc[:, 2:].to_numpy(np.float64), np.random.default_rng([seed, number]), max_depth)
        return pd.DataFrame({"tree": number, "node": range(len(tree["value"])), **tree})

    nodes = (drawn.groupBy("tree").applyInPandas(
        grow, "tree int, node int, feature long, threshold double, left long, right long, value double").toPandas())
    trees = [{c: t[c].to_numpy() for c in ("feature", "threshold", "left", "right", "value")}
             for _, t in nodes.sort_values(["tree", "node"]).groupby("tree")]
    model = IsolationForestModel(cols, m, max_depth, **_pack(trees))
    model.cut = exact_quantile(score_distinct(model, df), "anomaly_score", 1.0 - contamination, weight="_rows")
    return model


def detect_isolation_forest(model: IsolationForestModel, df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``is_anomaly`` (1 when strictly above the fitted cut)."""
    scored = df.withColumn("anomaly_score", score_column(model)(*feature_columns(model.features)))
    return scored.withColumn("is_anomaly", (F.col("anomaly_score") > F.lit(model.cut)).cast("int"))
