"""Stretches of words that repeat with a period, found octave by octave and stitched per document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import mix, slices, staged
from tallyspark.session import job_dir

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Boundaries that one tile holds; they lie one octave's smallest period apart.
TILE = 64
_PARTS = T.ArrayType(T.StructType([
    T.StructField("period", T.IntegerType()), T.StructField("first", T.IntegerType()),
    T.StructField("last", T.IntegerType()), T.StructField("opens", T.BooleanType()),
    T.StructField("closes", T.BooleanType())]))
_RUNS = T.StructType([
    T.StructField("n_runs", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("period", T.LongType()),
    T.StructField("exponent_milli", T.LongType()), T.StructField("runs_sha256", T.StringType()),
    T.StructField("collapsed_sha256", T.StringType()), T.StructField("collapsed", T.StringType())])


def _word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, equal for equal words, and where each text's words begin.

    A number that occurs nowhere else stands before each text and after the last,
    so no repetition runs over the end of a text.
    """
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    sizes = np.diff(words.offsets.to_numpy())
    flat = words.flatten().dictionary_encode()
    ids, blank = flat.indices.to_numpy(), pc.index(flat.dictionary, "").as_py()
    text = np.repeat(np.arange(len(texts)), sizes)[ids != blank]
    first = np.searchsorted(text, np.arange(len(texts) + 1)) + np.arange(1, len(texts) + 2)
    out = np.empty(len(text) + len(texts) + 1, np.int32)
    marks = np.zeros(len(out), bool)
    marks[first - 1] = True
    out[marks] = len(flat.dictionary) + np.arange(len(first))
    out[~marks] = ids[ids != blank]
    return out, first


def _octave(ids: np.ndarray, prints: np.ndarray, low: int) -> tuple[np.ndarray, ...]:
    """Matched stretches of periods ``low`` to ``2 * low - 1``, one row for each tile and stretch.

    Every ``low``-th word is a boundary, and ``prints`` names the ``2 * low``
    words from each place.  A run of four periods holds those of a boundary and
    their copy one period on.  If two periods pass at a boundary, both are
    multiples of a shorter one, which its own octave finds.  How far the words
    agree with those one period on, to both sides of the boundary (its Z-values),
    is then compared word by word within the tile's margins.
    """
    rows = len(prints) // low - 1
    if rows < 1:
        return (np.zeros(0, np.int64),) * 5
    same = prints[low:(rows + 1) * low].reshape(rows, low) == prints[:rows * low:low, None]
    at = np.flatnonzero(np.count_nonzero(same, axis=1) == 1)
    period = low + same[at].argmax(axis=1)
    at = at * low
    lefts, rights = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    step = max(1, (1 << 20) // low)
    for i in range(0, len(at), step):
        here, gap = at[i:i + step, None], period[i:i + step, None]
        for reach, out in ((-1 - np.arange(low), lefts), (np.arange(3 * low), rights)):
            place = here + reach
            other = np.clip(place + gap, 0, len(ids) - 1)
            differ = ids[np.clip(place, 0, len(ids) - 1)] != ids[other]
            out[i:i + step] = np.where(differ.any(axis=1), differ.argmax(axis=1), len(reach))
    good = rights >= 2 * low
    at, period, lefts, rights = at[good], period[good], lefts[good], rights[good]
    # Within a tile, neighbouring boundaries that see the same stretch give one row.
    new = np.ones(len(at), bool)
    new[1:] = ((np.diff(at) != low) | (np.diff(period) != 0) | (np.diff(at // (TILE * low)) != 0))
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(at))[:len(heads)] - 1
    return (period[heads], (at - lefts)[heads], (at + rights)[tails],
            lefts[heads] < low, rights[tails] < 3 * low)


def matched_parts(texts: pa.Array) -> pa.Array:
    """For each text, parts of stretches in which every word equals the one a period later.

    ``first`` and ``last`` (exclusive) number the text's words from 0; ``opens``
    and ``closes`` tell whether the stretch itself begins and ends with the part.
    """
    ids, begins = _word_ids(texts)
    longest = int(np.diff(begins).max(initial=1)) - 1
    name = mix(ids.astype(np.uint64) + np.uint64(1))
    name = mix(name[:-1] + np.uint64(3) * mix(name[1:] + np.uint64(1)))
    low, found = 1, []
    while LEAST_PERIODS * low <= longest and len(name):
        found.append(_octave(ids, name, low))
        # Names of twice as many words, from the names of both halves.
        name = mix(name[:-2 * low] + np.uint64(3) * mix(name[2 * low:] + np.uint64(low)))
        low *= 2
    period, first, last, opens, closes = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, int)] * 5
    text = np.searchsorted(begins, first, side="right") - 1
    order = np.argsort(text, kind="stable")
    text = text[order]
    columns = [period[order], first[order] - begins[text], last[order] - begins[text]]
    parts = pa.StructArray.from_arrays(
        [pa.array(c.astype(np.int32)) for c in columns]
        + [pa.array(c[order].astype(bool)) for c in (opens, closes)], [f.name for f in _PARTS.elementType])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), parts)


def runs_of(parts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, start, length, period`` of each maximal run, from all parts of all tiles.

    Parts of one text and period are stitched where they meet.  A stretch whose
    ends were not both seen repeats a shorter period; so does the longer one of
    two periods with the same words.
    """
    line = Window.partitionBy(*keys, "period").orderBy("first", "last")
    joined = (parts.distinct()
              .withColumn("reached", F.max("last").over(line.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("stretch", F.sum(F.when(F.col("opens") | F.col("reached").isNull()
                                                  | (F.col("first") > F.col("reached")), 1).otherwise(0)).over(line)))
    whole = (joined.groupBy(*keys, "period", "stretch")
             .agg(F.min("first").alias("start"), F.max("last").alias("last"),
                  F.bool_or("opens").alias("opens"), F.bool_or("closes").alias("closes"))
             .where("opens and closes")
             .withColumn("length", F.col("last") + F.col("period") - F.col("start"))
             .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))))
    return whole.groupBy(*keys, "start", "length").agg(F.min("period").alias("period"))


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _summary(text: str | None, runs: list[dict] | None) -> dict:
    """What :func:`periodic_runs` returns for one text with these runs."""
    words = np.array((text or "").encode().split(), dtype=object)
    found = sorted((r["start"], r["period"], r["length"]) for r in runs or [])
    change, best = np.zeros(len(words) + 1, np.int64), None
    for start, period, length in found:
        change[start + period] += 1
        change[start + length] -= 1
        if best is None or length * best[1] > best[2] * period:
            best = start, period, length
    collapsed = b" ".join(words[np.cumsum(change[:-1]) == 0])
    start, period, length = best or (None, None, None)
    return {"n_runs": len(found), "start": start, "length": length, "period": period,
            "exponent_milli": best and 1000 * length // period,
            "runs_sha256": _digest("".join(f"{s},{n},{p}\n" for s, p, n in found).encode()),
            "collapsed_sha256": _digest(collapsed), "collapsed": collapsed.decode()}


def periodic_runs(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Word runs of each document and the text without their repeats.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256, collapsed`` for each row.  A run is a longest stretch of
    words whose smallest period is ``period`` and which has at least six words
    and four periods.  ``start`` to ``exponent_milli`` describe the run with most
    periods (of equals the first, then the shortest); they are null without runs.
    ``collapsed`` keeps the first period of each run, and words outside of runs,
    with one space between words.  Words are separated by ASCII white space.
    Null and blank texts have no words and no runs.  Repeated rows and ids give
    one row each.  ``with_text=False`` leaves out ``collapsed``.

    A task needs some 60 bytes for each word of its longest text.
    """
    folder = job_dir(docs.sparkSession, "periodic-runs")
    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("key", T.BinaryType()),
                           T.StructField("text", T.StringType()), T.StructField("parts", _PARTS),
                           *([f for f in _RUNS.fields if with_text or f.name != "collapsed"])])
    names = schema.fieldNames()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = matched_parts(batch.column("text"))
            some = pc.greater(pc.list_value_length(parts), 0)
            texts = batch.column("text").to_pylist()
            keys = [hashlib.blake2b(f"{i}\0{t}".encode(), digest_size=16).digest() if s else None
                    for i, t, s in zip(batch.column("doc_id").to_pylist(), texts, some.to_pylist())]
            rows = [None if k else _summary(t, None) for k, t in zip(keys, texts)]
            columns = [batch.column("doc_id"), pa.array(keys, pa.binary()),
                       pa.array([t if k else None for k, t in zip(keys, texts)], pa.string()), parts]
            columns += [pa.array([r and r[n] for r in rows], pa.string() if "col" in n or "sha" in n else pa.int64())
                        for n in names[4:]]
            yield pa.RecordBatch.from_arrays(columns, names)

    searched = staged(docs.select("doc_id", "text").mapInArrow(search, schema), f"{folder}/searched")
    parts = searched.where("key is not null").select("key", F.inline("parts"))
    runs = runs_of(parts, ["key"]).groupBy("key").agg(F.collect_list(F.struct("start", "length", "period")).alias("runs"))
    open_rows = searched.where("key is not null").select("doc_id", "key", "text").join(runs, "key", "left")
    out = T.StructType([schema[0], *schema.fields[4:]])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [_summary(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())]
            columns = [batch.column("doc_id")]
            columns += [pa.array([r[n] for r in rows], pa.string() if "col" in n or "sha" in n else pa.int64())
                        for n in out.fieldNames()[1:]]
            yield pa.RecordBatch.from_arrays(columns, out.fieldNames())

    with_runs = open_rows.select("doc_id", "text", "runs").mapInArrow(finish, out)
    return searched.where("key is null").select(*out.fieldNames()).unionByName(with_runs)
