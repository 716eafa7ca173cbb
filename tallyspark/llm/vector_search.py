"""Exact nearest vectors by inner product, scored block by block with upper bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import staged
from tallyspark.session import job_dir

#: Vectors of a block, blocks that a task holds at a time, and queries that meet them together.
BLOCK, BLOCKS, QUERIES = 512, 64, 2048


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted rows into blocks: ids and values as bytes."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            part = batch.slice(first, BLOCK)
            ids = part.column("vec_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])]), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([part.column("value").flatten().to_numpy().tobytes()], pa.binary())],
                ["block", "ids", "members"])


def _search(queries: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    """The ``k`` best members of these blocks for each query; equal scores go to the smaller id.

    Blocks come in the order of their bounds: the sum over components of the
    query's value times the block's largest or smallest one.  A query skips a
    block whose bound is below its k-th score so far.
    """
    ids = queries.column("vec_id").to_numpy()
    wanted = np.stack(queries.column("value").to_pylist()).astype(np.int64)
    packed = []
    for row in blocks.to_pylist():
        members = np.frombuffer(row["ids"], np.int64)
        packed.append((members, np.frombuffer(row["members"], np.int64).reshape(len(members), -1)))
    largest = max(int(np.abs(wanted).max(initial=0)) * int(np.abs(v).max(initial=0)) for _, v in packed)
    kind = np.float64 if largest * wanted.shape[1] < 1 << 53 else np.int64  # exact either way
    wanted = wanted.astype(kind)
    bounds = np.stack([np.maximum(wanted, 0) @ v.max(axis=0).astype(kind) + np.minimum(wanted, 0) @ v.min(axis=0)
                       .astype(kind) for _, v in packed])
    lowest = np.iinfo(np.int64).min
    score, best = np.full((len(ids), k), lowest), np.full((len(ids), k), np.iinfo(np.int64).max)
    for at in np.argsort(-bounds.max(axis=1), kind="stable"):
        members, values = packed[at]
        open_ = np.flatnonzero(bounds[at] >= score[:, -1])
        if not len(open_):
            continue
        found = (wanted[open_] @ values.T.astype(kind)).astype(np.int64)
        found[ids[open_][:, None] == members] = lowest
        names = np.concatenate((best[open_], np.where(found > lowest, members, np.iinfo(np.int64).max)), axis=1)
        found = np.concatenate((score[open_], found), axis=1)
        order = np.lexsort((names, ~found), axis=1)[:, :k]  # ~x falls as x grows, without overflow
        score[open_], best[open_] = (np.take_along_axis(x, order, axis=1) for x in (found, names))
    full = best < np.iinfo(np.int64).max
    return pa.table({"query_id": np.repeat(ids, full.sum(axis=1)), "vec_id": best[full], "score": score[full]})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query.

    Components are first turned into ``floor(scale * x)``.  A query is not its
    own candidate; with fewer rows all are returned.  Null vectors and those
    with null or non-finite components take no part; shorter ones are filled up
    with zeros.  Ids are unique.

    Rows are ordered by their strongest component, so that neighbours resemble
    each other, and packed into blocks.  Every query meets every block, many of
    both in one task, and only ``k`` rows per query and task leave it.
    """
    spark = vectors.sparkSession
    folder = job_dir(spark, "vector-search")
    clean = vectors.where("vec_id is not null and embedding is not null").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    points = staged(clean.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("value"),
                                 is_query.alias("is_query")), f"{folder}/points")
    rows, queries, width = points.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("value"))).first()
    if not queries or not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = points.withColumn("value", F.concat("value", F.array_repeat(F.lit(0).cast("long"), width - F.size("value"))))
    strength = F.transform("value", lambda x: F.abs(x))
    strongest = F.array_position(strength, F.array_max(strength))
    groups, cells = -(-queries // QUERIES), -(-rows // (BLOCK * BLOCKS))
    blocks = staged(points.repartitionByRange(cells, strongest, "vec_id").sortWithinPartitions(strongest, "vec_id")
                    .select("vec_id", "value").mapInArrow(_blocks, "block long, ids binary, members binary"),
                    f"{folder}/blocks")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = points.where("is_query").select(
        "vec_id", "value", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), each(cells).alias("cell"))
    held = blocks.select("ids", "members", each(groups).alias("group"),
                         F.pmod(F.xxhash64("block"), F.lit(cells)).cast("int").alias("cell"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
        return _search(left, right, k) if len(left) and len(right) else pa.schema(found.items()).empty_table()

    best = asked.groupBy("group", "cell").cogroup(held.groupBy("group", "cell")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k)
    return (best.groupBy("query_id").agg(top.alias("top"))
            .select("query_id", F.posexplode("top").alias("at", "row"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "row.vec_id", (-F.col("row.below")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
