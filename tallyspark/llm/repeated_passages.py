"""Removal of passages that repeat anywhere in a corpus, found in suffix order.

Sorting the suffixes of a whole corpus would need all of it in one place.  Here
every window of the given length marks one of its byte groups, chosen by hash, as
its anchor.  Equal windows choose equal anchors, so repeats only need looking for
among the surroundings of equal anchors, and these are sorted as suffixes.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.llm.common import HASH_BASE, SpanHashes, byte_values, discard, slices, staged, text_offsets
from tallyspark.session import job_dir

#: Bytes of an anchor.
ANCHOR = 32
#: Bytes of text worked on at a time; hashing needs many times as much memory.
SLICE = 1 << 20
#: Surroundings cut from a text at a time.
ROWS = 4096


def _slide(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """``least`` over every run of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values, done = least(values[:-done], values[done:]), 2 * done
    return least(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def _anchors(batches: Iterator[pa.RecordBatch], length: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Anchors of every window: their hash, the hash of their surroundings, and where they are."""
    choices = length - ANCHOR + 1
    for batch in slices(batches, max_bytes=SLICE):
        data, ends = text_offsets(batch.column("text"))
        if len(data) < length:
            continue
        hashes = SpanHashes(data)
        at = np.arange(len(data) - ANCHOR + 1)
        value = hashes(at, at + ANCHOR)
        low = _slide(value, choices, np.minimum)
        window = np.arange(len(low))
        low[window + length > np.repeat(ends[1:], np.diff(ends))[window]] = 0  # runs past its text
        pad = np.zeros(choices - 1, np.uint64)
        at = np.flatnonzero((_slide(np.concatenate((pad, low, pad)), choices, np.maximum) == value) & (value > 0))
        text = np.searchsorted(ends, at, side="right") - 1
        start = np.maximum(ends[text], at - (choices - 1))
        end = np.minimum(ends[text + 1], at + length)
        around = hashes(start, end) ^ (at - start).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(text)), pa.array((at - ends[text]).astype(np.int32)),
             pa.array(value[at].view(np.int64)), pa.array(around.view(np.int64))], schema=schema)


def _surroundings(batches: Iterator[pa.RecordBatch], length: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The bytes around the listed anchors of each text, padded so that anchors line up."""
    before = length - ANCHOR
    for batch in slices(batches, max_bytes=SLICE):
        data, ends = text_offsets(batch.column("text"))
        lists = batch.column("anchors")
        count = np.diff(lists.offsets.to_numpy())
        text = np.repeat(np.arange(batch.num_rows), count)
        flat = lists.flatten()
        at = flat.field("at").to_numpy().astype(np.int64) + ends[text]
        for first in range(0, len(at), ROWS):
            here = slice(first, first + ROWS)
            place = at[here, None] - before + np.arange(before + length)
            inside = (place >= ends[text[here], None]) & (place < ends[text[here] + 1, None])
            near = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0).astype(np.uint8)
            start, size = inside.argmax(axis=1), inside.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [flat.field("key").slice(first, ROWS), batch.column("doc_id").take(pa.array(text[here])),
                 flat.field("at").slice(first, ROWS), pa.array(start.astype(np.int32)),
                 pa.array((start + size).astype(np.int32)), pa.array([row.tobytes() for row in near], pa.binary())],
                schema=schema)


def _repeats(near: np.ndarray, start: np.ndarray, stop: np.ndarray, length: int,
             keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """First and last column of each row at which a ``length``-byte window repeats in another row; -1 for none.

    Walks from the last column to the first and keeps the rows in suffix order:
    a stable sort by the byte in front turns the order of one column into that of
    the next.  In suffix order rows with equal windows are neighbours.  Among
    them, all but the smallest position have a longest previous factor of at
    least ``length``; with ``keep_first`` only those count.  Rows come in the
    order of their positions.  Windows outside start..stop take no part.
    """
    columns = np.ascontiguousarray(near.T)
    enter = byte_values()
    base = np.uint64(HASH_BASE)
    leave = enter * np.uint64(pow(HASH_BASE, length, 1 << 64))
    window = np.zeros(len(near), np.uint64)  # rolling hash, which tells whether neighbours share the whole window
    order = np.arange(len(near))
    first, last = np.full((2, len(near)), -1)
    for at in range(len(columns) - 1, -1, -1):
        order = order[np.argsort(columns[at][order], kind="stable")]
        window = window * base + enter[columns[at]]
        if at + length > len(columns):
            continue
        if at + length < len(columns):
            window -= leave[columns[at + length]]
        rows = order[((start <= at) & (stop >= at + length))[order]]
        if not len(rows):
            continue
        value = window[rows]
        runs = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
        size = np.diff(np.append(runs, len(rows)))
        if keep_first:
            hit = rows[rows > np.repeat(np.minimum.reduceat(rows, runs), size)]
        else:
            hit = rows[np.repeat(size > 1, size)]
        first[hit] = at
        last[hit] = np.maximum(last[hit], at)
    return first, last


def _spans(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool,
           schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Byte spans that repeat, from surroundings sorted by anchor, document and place."""
    before = length - ANCHOR

    def spans(table: pa.Table) -> pa.RecordBatch:
        near = np.frombuffer(b"".join(table.column("near").to_pylist()), np.uint8).reshape(len(table), -1)
        first, last = _repeats(near, table.column("start").to_numpy(), table.column("stop").to_numpy(),
                               length, keep_first)
        at = table.column("at").to_numpy() - before  # windows of one row all hold its anchor, so they form one span
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id").combine_chunks(), pa.array((at + first).astype(np.int32)),
             pa.array((at + last + length).astype(np.int32))], schema=schema).filter(pa.array(last >= 0))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < ROWS or held[0].column("key")[0] == batch.column("key")[-1]:
            continue
        table = pa.Table.from_batches(held)
        key = table.column("key").to_numpy()
        cut = int(np.flatnonzero(key != key[-1])[-1]) + 1  # the last anchor may go on in the next batch
        yield spans(table.slice(0, cut))
        held = table.slice(cut).to_batches()
    if held:
        yield spans(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, and what was removed."""
    for batch in slices(batches, max_bytes=SLICE):
        texts = batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
        kept, removed, runs = [], [], []
        for text, spans in zip(texts, batch.column("spans").to_pylist()):
            pieces, at, count, gone = [], 0, 0, 0
            for span in sorted(((s["start"], s["stop"]) for s in spans or ())):
                start, stop = max(span[0], 0), min(span[1], len(text))
                if start > at or not count:
                    pieces.append(text[at:start])
                    count += 1
                    at = start
                if stop > at:
                    gone += stop - at
                    at = stop
            kept.append(b"".join(pieces) + text[at:])
            removed.append(gone)
            runs.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
             pa.array([k.decode("utf-8", "ignore") for k in kept])], schema=schema)


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """``(doc_id, start, stop)``: byte spans whose every ``length``-byte window also starts elsewhere.

    With ``keep_first`` only later copies count, in the order of document id and
    place; else every copy does.  Spans of one document may overlap.  Matches
    never cross documents; overlapping ones count.  Null texts have none.
    """
    folder = job_dir(docs.sparkSession, "repeated-passages")
    texts = docs.select("doc_id", "text")
    doc_id = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    before = length - ANCHOR

    def fields(*named: tuple[str, T.DataType]) -> T.StructType:
        return T.StructType([T.StructField(*f) if isinstance(f, tuple) else f for f in named])

    schema = fields(doc_id, ("at", T.IntegerType()), ("key", T.LongType()), ("around", T.LongType()))
    anchors = staged(texts.mapInArrow(partial(_anchors, length=length, schema=to_arrow_schema(schema)), schema),
                     f"{folder}/all-anchors")
    found_again = staged(anchors.groupBy("key").count().where("count > 1").select("key"), f"{folder}/keys")
    anchors = staged(anchors.join(found_again, "key", "left_semi"), f"{folder}/anchors")
    discard(docs.sparkSession, f"{folder}/all-anchors")
    classes = staged(anchors.groupBy("key", "around").agg(F.count("*").alias("copies"),
                                                          F.min(F.struct("doc_id", "at")).alias("first")),
                     f"{folder}/classes")
    several = classes.groupBy("key").count().where("count > 1").select("key")
    unclear = (classes.join(several, "key").select("key", "first.*").groupBy("doc_id")
               .agg(F.collect_list(F.struct("key", "at")).alias("anchors")))
    schema = fields(("key", T.LongType()), doc_id, ("at", T.IntegerType()), ("start", T.IntegerType()),
                    ("stop", T.IntegerType()), ("near", T.BinaryType()))
    near = texts.join(unclear, "doc_id").mapInArrow(
        partial(_surroundings, length=length, schema=to_arrow_schema(schema)), schema)
    schema = fields(doc_id, ("start", T.IntegerType()), ("stop", T.IntegerType()))
    partly = near.repartition("key").sortWithinPartitions("key", "doc_id", "at").mapInArrow(
        partial(_spans, length=length, keep_first=keep_first, schema=to_arrow_schema(schema)), schema)
    copied = anchors.join(classes.where("copies > 1"), ["key", "around"])
    if keep_first:
        copied = copied.where("doc_id != first.doc_id or at != first.at")
    spans = staged(partly.unionByName(copied.select(
        "doc_id", F.greatest(F.lit(0), F.col("at") - before).alias("start"), (F.col("at") + length).alias("stop"))),
        job_dir(docs.sparkSession, "repeated-spans"))
    discard(docs.sparkSession, folder)
    return spans


def without_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``: each text without repeated passages.

    See :func:`repeated_spans`.  The digest is that of the remaining
    bytes; ``kept`` is their text, without characters that a cut left incomplete.
    Null texts count as empty; ids are unique.
    """
    found = repeated_spans(docs, length, keep_first)
    gc.collect()  # with the search's tables gone, Spark drops their shuffle files before texts are shuffled again
    docs.sparkSession._jvm.System.gc()
    spans = (found.groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept_sha256", T.StringType()), T.StructField("kept", T.StringType())])
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        partial(_cut, schema=to_arrow_schema(schema)), schema)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any 200-byte passage that occurs more than once."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(docs, keep_first=False).drop("kept")
