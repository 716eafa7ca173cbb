"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.llm.common import discard, mix, shingles, slices, staged, words
from tallyspark.llm.components import connected_components
from tallyspark.session import job_dir

#: MinHash values joined into one band of either collection.
ROWS = 3
#: Documents of one lead that a task compares with as many others at a time.
CELL = 1000


def bands_for(similarity: float, recall: float = 0.998) -> int:
    """Bands per collection so that pairs at ``similarity`` share a key with chance ``recall``.

    A pair meets if it agrees on a band of the first collection and on one of
    the second, so m bands each give m * m keys from 2 * m * ROWS hashes.
    """
    m = 1
    while (1 - (1 - similarity ** ROWS) ** m) ** 2 < recall:
        m += 1
    return m


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int,
                schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Per document: set size, set fingerprint, the bands of both collections, a sketch."""
    odd = mix(np.arange(1, 2 * bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in slices(batches):
        values, offsets = shingles(words(batch.column("text")), size)
        count = np.diff(offsets)
        some = count > 0
        starts = offsets[:-1][some]
        print_a, print_b = (np.zeros(len(count), np.uint64) for _ in range(2))
        lows = np.zeros((len(count), len(odd)), np.uint64)
        if len(starts):
            print_a[some] = np.add.reduceat(mix(values), starts)
            print_b[some] = np.add.reduceat(mix(values ^ odd[0]), starts)
            for i, factor in enumerate(odd):
                lows[some, i] = np.minimum.reduceat(values * factor, starts)
        joined = lows.reshape(len(count), 2 * bands, ROWS)
        band = np.repeat(np.arange(2 * bands, dtype=np.uint64)[None], len(count), 0)
        for row in range(ROWS):
            band = mix(band + joined[:, :, row])
        halves = [pa.ListArray.from_arrays(np.arange(len(count) + 1, dtype=np.int32) * bands,
                                           np.ascontiguousarray(part).view(np.int64).ravel())
                  for part in (band[:, :bands], band[:, bands:])]
        sketch = (lows >> np.uint64(40)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(print_a.view(np.int64)),
             pa.array(print_b.view(np.int64)), *halves,
             pa.array([row.tobytes() for row in sketch], pa.binary())], schema=schema)


def _plausible(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree about as often as similar sets must.

    The bar lies five standard deviations below the expected share, so that it
    costs no more pairs than banding itself.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                .reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
        bar = share - 5 * np.sqrt(share * (1 - share) / a.shape[1])
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= bar))


def _linked(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets overlap enough."""
    for batch in slices(batches, "text_a", 2 << 20):
        one, first = shingles(words(batch.column("text_a")), size)
        two, second = shingles(words(batch.column("text_b")), size)
        same = np.array([len(np.intersect1d(one[first[i]:first[i + 1]], two[second[i]:second[i + 1]],
                                            assume_unique=True)) for i in range(batch.num_rows)])
        union = np.diff(first) + np.diff(second) - same
        yield batch.select(["a", "b"]).filter(pa.array((same > 0) & (100 * same >= percent * union)))


def _across(group: pa.Table, size: int, percent: int, schema: pa.Schema) -> pa.Table:
    """Links between documents of one cell that lie in different components so far.

    Only documents outside the cell's largest component are compared with all
    others, as any other pair is in one component already.  Overlaps come from
    products of membership matrices, a slice of the shingles at a time.
    """
    group = group.combine_chunks()
    values, offsets = shingles(words(group.column("text").combine_chunks()), size)
    count = np.diff(offsets)
    part = np.unique(group.column("part").to_numpy(), return_inverse=True)[1]
    outside = np.flatnonzero(part != np.bincount(part).argmax())
    owner = np.repeat(np.arange(len(count)), count)
    order = np.argsort(values, kind="stable")
    fresh = np.concatenate(([True], np.diff(values[order]) != 0))
    number = np.cumsum(fresh) - 1
    shared = np.bincount(number) > 1
    owner, number = owner[order][shared[number]], (np.cumsum(shared) - 1)[number[shared[number]]]
    common = np.zeros((len(outside), len(count)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(number, (first, first + 4096)))
        member = np.zeros((len(count), 4096), np.float32)
        member[owner[here], number[here] - first] = 1
        common += member[outside] @ member.T
    union = count[outside][:, None] + count[None] - common
    a, b = np.nonzero((common > 0) & (100 * common >= percent * union) & (part[outside][:, None] != part[None]))
    ids = group.column("doc_id")
    return pa.Table.from_arrays([ids.take(pa.array(outside[a])), ids.take(pa.array(b))], schema=schema)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs without ASCII white space, A-Z in lower case.  Two documents
    are linked if their sets of distinct ``shingle_words``-word runs have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks that document.  Null or
    blank texts have no shingles and no links.  Other columns are ignored; rows
    that repeat an id stand for the same document.

    Documents with equal sets are folded into one first, so a group of copies
    of any size costs one row.  The rest meet in buckets by MinHash key.  Each
    bucket's smallest id is compared with all its members.  Where that leaves
    several components, all members of buckets with one smallest id are compared
    across components, in cells of bounded size, and only links leave a cell.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "near-duplicates")
    key_type = docs.schema["doc_id"].dataType
    bands = bands_for(percent / 100)
    schema = T.StructType([
        T.StructField("doc_id", key_type), T.StructField("n_shingles", T.LongType()),
        T.StructField("print_a", T.LongType()), T.StructField("print_b", T.LongType()),
        T.StructField("left", T.ArrayType(T.LongType())), T.StructField("right", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.BinaryType())])
    texts = docs.select("doc_id", "text")
    signed = staged(texts.mapInArrow(partial(_signatures, size=shingle_words, bands=bands,
                                             schema=to_arrow_schema(schema)), schema), f"{folder}/signed")

    print_ = ["print_a", "print_b", "n_shingles"]
    classes = staged(signed.where("n_shingles > 0").groupBy(*print_)
                     .agg(F.min(F.struct("doc_id", "left", "right", "sketch")).alias("one"))
                     .select("n_shingles", "print_a", "print_b", "one.*"), f"{folder}/classes")
    keys = classes.select("doc_id", F.explode(F.flatten(F.transform(
        "left", lambda x: F.transform("right", lambda y: F.xxhash64(x, y))))).alias("key"))
    buckets = (keys.groupBy("key").agg(F.min("doc_id").alias("lead"), F.count("*").alias("size"))
               .where("size > 1").drop("size"))
    members = staged(keys.join(buckets, "key"), f"{folder}/members")

    ids = T.StructType([T.StructField("a", key_type), T.StructField("b", key_type)])
    pairs = members.where("doc_id != lead").select(F.col("lead").alias("a"), F.col("doc_id").alias("b")).distinct()
    known = classes.select("doc_id", "n_shingles", "sketch")
    for side in "ab":
        pairs = pairs.join(known.toDF(side, f"n_{side}", f"sketch_{side}"), side)
    close = staged(pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                   .mapInArrow(partial(_plausible, share=percent / 100), ids), f"{folder}/close")
    for side in "ab":
        close = close.join(texts.toDF(side, f"text_{side}"), side)
    links = staged(close.mapInArrow(partial(_linked, size=shingle_words, percent=percent), ids),
                   f"{folder}/lead-links")
    found = connected_components(links, f"{folder}/lead-components")

    placed = (members.select("lead", "doc_id").distinct()
              .unionByName(members.select("lead", F.col("lead").alias("doc_id")).distinct())
              .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("part", F.coalesce("component_id", "doc_id")).drop("component_id"))
    split = (placed.groupBy("lead").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                        F.count("*").alias("size"))
             .where("low != high and size > 2")
             .select("lead", F.ceil(F.col("size") / CELL).alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    cells = (placed.join(split, "lead").join(texts, "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("row", F.least(block, "other")).withColumn("column", F.greatest(block, "other")))
    ids_arrow = to_arrow_schema(ids)

    def across(group: pa.Table) -> pa.Table:
        return _across(group, shingle_words, percent, ids_arrow)

    rest = cells.groupBy("lead", "row", "column").applyInArrow(across, ids)
    links = links.unionByName(staged(rest.distinct(), f"{folder}/rest-links"))

    copies = signed.where("n_shingles > 0").join(classes.select(*print_, F.col("doc_id").alias("b")), print_)
    links = links.unionByName(copies.where("doc_id != b").select(F.col("doc_id").alias("a"), "b"))
    found = connected_components(links, f"{folder}/components").withColumnRenamed("id", "doc_id")
    component = F.coalesce("component_id", "doc_id")
    result = staged(signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
                    .select("doc_id", "n_shingles", component.alias("component_id"),
                            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")),
                    job_dir(spark, "near-duplicate-groups"))
    discard(spark, folder)
    return result


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 85)
