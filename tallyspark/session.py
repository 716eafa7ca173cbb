"""Session helpers: where jobs keep durable intermediate output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write checkpoints, staging tables and stream progress below it, so
    that every executor can read them and they outlive a lost executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return d.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tallyspark/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    For results that several steps read: they are computed once and outlive a
    lost executor, and Spark knows their size, so small ones are broadcast
    without a shuffle of the other side.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/tallyspark/rdd")


def ship_library(spark: SparkSession) -> None:
    """Make ``tallyspark`` importable in Python workers that run its UDFs.

    On a cluster the package is normally installed on every executor (or
    passed with ``--py-files``).  When the shared folder is a plain file
    system path, the package is zipped there once per application and added
    with ``addPyFile`` so that workers started without it can import it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tallyspark_shipped", False):
        return
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        sc._tallyspark_shipped = True
        return
    import io
    import os
    import zipfile

    import tallyspark

    pkg_dir = os.path.dirname(os.path.abspath(tallyspark.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target_dir = os.path.join(root, "tallyspark", f"lib-{sc.applicationId}")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, "tallyspark.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
    sc._tallyspark_shipped = True
