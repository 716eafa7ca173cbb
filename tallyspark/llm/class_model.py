"""Scores of texts under a class-based bigram model learned from the corpus.

Every learned word has a class, found by exchange clustering.  A token depends on
the class of the word directly before it:

    P(w | state) = P(class of w | state) * P(w | class of w)

smoothed with word frequencies, and with room for unseen words.

The vocabulary grows with the corpus, so no task holds it.  Documents are packed
into slices with a dictionary each.  Slices send their words to buckets by hash;
a bucket sees all counts and neighbours of its words and answers with count and
class.  The most frequent words are clustered first, in one place; around their
classes, all other words are clustered in rounds of exchanges.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tallyspark.llm.common import SpanHashes, Words, discard, mix, slices, staged, words
from tallyspark.session import job_dir

CLASSES = 30
#: Rounds of exchanges over all other words; in each, half of them may move.
ROUNDS = 6
#: A word whose classes the rounds start from makes up at least this share of the tokens, so there are at most 4,000.
FREQUENT = 1 / 4000
#: Weight of the class model against plain word frequencies.
CLASS_WEIGHT = 0.8
#: What a token depends on: the start of a text, the class of the word before, or that this word is unseen.
STATES = CLASSES + 2
UNSEEN = CLASSES + 1
#: What is counted of a word's neighbours: the state before it, the class after it, and the word itself after it.
CELLS = 2 * CLASSES + 2
TWICE = CELLS - 1
#: Text packed together; a word costs space and time once for each slice it stands in.
SLICE_BYTES = 16 << 20
_END = mix(np.array([7], np.uint64))[0]


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type, count: int) -> np.ndarray:
    kind = np.dtype(kind)
    return np.frombuffer(pa.decompress(data, count * kind.itemsize, codec="zstd", asbytes=True), kind)


def _word_hashes(split: Words, most: int = 4 << 20) -> np.ndarray:
    """Hashes of all words, taken over ``most`` bytes of text at a time, as they need much memory."""
    out, first = np.empty(len(split.start), np.uint64), 0
    while first < len(out):
        at = split.start[first]
        last = max(first + 1, int(np.searchsorted(split.end, at + most, side="right")))
        part = SpanHashes(split.data[at:split.end[last - 1]])
        out[first:last] = part(split.start[first:last] - at, split.end[first:last] - at)
        first = last
    return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack documents: tokens as numbers of the slice's own dictionary, the commonest first."""
    for batch in slices(batches, max_bytes=SLICE_BYTES):
        split = words(batch.column("text"))
        count = np.diff(split.first)
        size = count + 1  # each text ends with a token of its own
        ends = np.cumsum(size)
        token = np.full(ends[-1], _END, np.uint64)
        inner = np.ones(ends[-1], bool)
        inner[ends - 1] = False
        token[inner] = _word_hashes(split)
        word, code, total = np.unique(token, return_inverse=True, return_counts=True)
        order = np.argsort(-total, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        word, code = word[order], place[code]
        learned = np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), size)
        seen = np.bincount(code[learned], minlength=len(word)).astype(np.int32)
        ids = batch.column("doc_id")
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             pa.array([size.astype(np.int32).tobytes()]), pa.array([np.packbits(learned[ends - 1]).tobytes()]),
             pa.array([_pack(code.astype(np.int32))]), pa.array([word.tobytes()]), pa.array([seen.tobytes()]),
             pa.array([int(seen.sum())])],
            ["doc_ids", "sizes", "learned", "codes", "words", "seen", "n_learned"])


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of a slice's documents, which were learned from, and the tokens' codes."""
    sizes = np.frombuffer(row["sizes"], np.int32)
    learned = np.unpackbits(np.frombuffer(row["learned"], np.uint8), count=len(sizes)).astype(bool)
    return sizes, learned, _unpack(row["codes"], np.int32, int(sizes.sum()))


def _latest(frequent: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Place of the latest frequent token before each token in the same document, or -1."""
    place = np.where(frequent, np.arange(len(frequent)), -1)
    latest = np.concatenate(([-1], np.maximum.accumulate(place)[:-1]))
    return np.where(latest >= np.repeat(np.cumsum(sizes) - sizes, sizes), latest, -1)


def _before(token: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """What stands before each token in the same document; ``start`` for the first ones."""
    before = np.concatenate(([start], token[:-1]))
    before[np.cumsum(sizes) - sizes] = start
    return before


def count_cells(code: np.ndarray, sizes: np.ndarray, learned: np.ndarray,
                kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``word * CELLS + cell`` of the learned texts in order, and how often each occurs.

    ``kind`` is the class of each word, or -1.  However frequent a word is, it
    has at most ``CELLS`` of them.
    """
    use = np.repeat(learned, sizes)
    before = _before(code, sizes, -1)
    state = np.where(before >= 0, kind[before] + 1, 0)
    twice = before == code
    follows = use & (before >= 0) & ~twice & (kind[code] >= 0)
    cell = np.concatenate((code[use] * np.int64(CELLS) + np.where(twice, TWICE, state)[use],
                           before[follows] * np.int64(CELLS) + CLASSES + 1 + kind[code[follows]]))
    if len(kind) * CELLS > 4 * len(cell):
        return np.unique(cell, return_counts=True)
    times = np.bincount(cell)  # the same without sorting, as long as there are not too many cells
    found = np.flatnonzero(times)
    return found, times[found]


def _summed(code: np.ndarray, times: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes below ``size`` in order, and the sum of each one's ``times``."""
    if size > 4 * len(code):
        found, at = np.unique(code, return_inverse=True)
        return found, np.bincount(at, times, len(found))
    sums = np.bincount(code, times, size)
    found = np.flatnonzero(sums)
    return found, sums[found]


def _dealt(word: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a slice's words in the order of their buckets, and where each bucket starts."""
    bucket = ((word.view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    return np.argsort(bucket, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))


def _gain(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _rises(counts: np.ndarray, near: np.ndarray, more: np.ndarray, had: np.ndarray) -> np.ndarray:
    """How much the gain of each column of ``counts[near]`` rises by ``more``, one row for each entry.

    Column ``had`` holds ``more`` already, unless it is -1.  Most counts are
    small, so few pairs of ``near`` and ``more`` are distinct.
    """
    most = more.max(initial=0) + 1
    pair, which = np.unique(near * most + more, return_inverse=True)
    rest, step = counts[pair // most], pair[:, None] % most
    rise = (_gain(rest + step) - _gain(rest))[which]
    at = np.flatnonzero(had >= 0)
    held = counts[near[at], had[at]]
    rise[at, had[at]] = _gain(held) - _gain(held - more[at])
    return rise


def exchange_round(word: np.ndarray, cell: np.ndarray, times: np.ndarray, old: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The class of each word that makes the class bigrams likeliest while all other words stay.

    ``times`` counts the ``cell`` of each ``word``, in the order of words; ``old``
    has the words' classes, or -1; ``joint[state, class]`` counts all class bigrams.
    """
    best = np.zeros(len(old), np.int64)
    step = 1 << 11
    diagonal = joint[np.arange(1, CLASSES + 1), np.arange(CLASSES)]
    for first in range(0, len(old), step):
        size = min(step, len(old) - first)
        part = slice(*np.searchsorted(word, (first, first + size)))
        w, c, n = word[part] - first, cell[part], times[part].astype(np.int64)
        table = np.zeros((size, CELLS), np.int64)
        table[w, c] = n
        before, after, own = table[:, :CLASSES + 1], table[:, CLASSES + 1:TWICE], table[:, TWICE]
        had = old[first:first + size]

        value = np.zeros((size, CLASSES))
        both = before[:, 1:] + after + own[:, None]
        at, near = np.nonzero(both)
        k = both[at, near]
        rest = diagonal[near] - np.where(had[at] == near, k, 0)
        value[at, near] = _gain(rest + k) - _gain(rest)
        for chosen, counts, other, start in ((c <= CLASSES, joint, after, 1),
                                             ((c > CLASSES) & (c < TWICE), joint[1:].T, before[:, 1:], CLASSES + 1)):
            at, kind, k = w[chosen], c[chosen] - start, n[chosen]  # the neighbour's class, or -1 for the start of a text
            if not len(at):
                continue
            near = c[chosen] if start == 1 else kind
            change = _rises(counts, near, k, had[at])
            left = np.flatnonzero((kind == had[at]) & (kind >= 0))  # the class that the word leaves lost its other side too
            rest = counts[near[left]] - other[at[left]]
            change[left] = _gain(rest + k[left, None]) - _gain(rest)
            inner = np.flatnonzero(kind >= 0)
            change[inner, kind[inner]] = 0  # counted with both sides above
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            value[at[starts]] += np.add.reduceat(change, starts)
        for total, mine in ((joint[1:].sum(axis=1), after.sum(axis=1) + own), (joint.sum(axis=0), before.sum(axis=1) + own)):
            value -= _rises(total[None], np.zeros(size, np.int64), mine, had)
        choice = value.argmax(axis=1)
        stay = (had >= 0) & (value[np.arange(size), had] >= value.max(axis=1) - 1e-6)
        best[first:first + size] = np.where(stay, had, choice)
    return best


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, passes: int = 8) -> np.ndarray:
    """Class of each word, from counts ``pairs[before, after]``, by exchange clustering.

    Starting from classes by frequency, each word in turn moves to the class
    that raises the likelihood of the class bigrams most, until none moves.
    """
    size = len(pairs)
    member = np.arange(size) % classes

    pairs = pairs.astype(float)
    joint = np.zeros((classes, classes))
    np.add.at(joint, (member[:, None], member[None]), pairs)
    for _ in range(passes):
        moved = 0
        for word in np.argsort(-pairs.sum(axis=0), kind="stable"):
            old, own = member[word], pairs[word, word]
            after = np.bincount(member, pairs[word], classes)
            before = np.bincount(member, pairs[:, word], classes)
            after[old] -= own
            before[old] -= own
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            value = (_gain(joint + after) - _gain(joint)).sum(axis=1) + (_gain(joint + before[:, None]) - _gain(joint)).sum(axis=0)
            diagonal = np.diag(joint)
            value += (_gain(diagonal + after + before + own) - _gain(diagonal + after) - _gain(diagonal + before)
                      + _gain(diagonal))
            value -= _gain(rows + after.sum() + own) - _gain(rows) + _gain(columns + before.sum() + own) - _gain(columns)
            new = int(value.argmax()) if value.max() > value[old] + 1e-6 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            member[word] = new
            moved += new != old
        if not moved:
            break
    return member


def _frequent_words(packed: DataFrame) -> np.ndarray:
    """Sorted hashes of the frequent words, at most ``1 / FREQUENT``.

    A slice counts for a word that has at least half the share there.
    """
    def heavy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                word, seen = np.frombuffer(row["words"], np.int64), np.frombuffer(row["seen"], np.int32)
                keep = seen >= max(1, FREQUENT / 2 * row["n_learned"])
                yield pa.RecordBatch.from_arrays([pa.array(word[keep]), pa.array(seen[keep])], ["word", "seen"])

    source = packed.select("words", "seen", "n_learned")
    total = source.agg(F.sum("n_learned")).first()[0] or 0
    found = (source.mapInArrow(heavy, "word long, seen int").groupBy("word").agg(F.sum("seen").alias("seen"))
             .where(F.col("seen") >= max(1, FREQUENT * total)).toPandas())
    return np.sort(found["word"].to_numpy().astype(np.int64))


def _numbered(word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Number of each word among the frequent ones, or -1."""
    if not len(frequent):
        return np.full(len(word), -1)
    at = np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)
    return np.where(frequent[at] == word, at, -1)


def _pair_counts(packed: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often one frequent word is the latest before another."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, learned, code = _read(row)
                number = _numbered(np.frombuffer(row["words"], np.int64), frequent)[code]
                latest = _latest(number >= 0, sizes)
                use = (number >= 0) & (latest >= 0) & np.repeat(learned, sizes)
                pair, times = np.unique(number[latest[use]] * len(frequent) + number[use], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"])

    found = packed.drop("doc_ids").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("n")).toPandas()
    pairs = np.zeros(len(frequent) ** 2)
    pairs[found["pair"].to_numpy().astype(np.int64)] = found["n"]
    return pairs.reshape(len(frequent), -1)


def _flow(kind: np.ndarray, state: np.ndarray, use: np.ndarray) -> np.ndarray:
    """How often each class comes up in each state."""
    use = use & (kind >= 0)
    return np.bincount(state[use] * np.int64(CLASSES) + kind[use], minlength=STATES * CLASSES)


def _added(found: DataFrame, size: int) -> np.ndarray:
    """Sum of the arrays in ``flow``, place by place."""
    sums = np.zeros(size)
    for place, total in found.select(F.posexplode("flow").alias("place", "n")).groupBy("place").agg(F.sum("n")).collect():
        sums[place] = total
    return sums


def _with_answers(packed: DataFrame, answers: DataFrame) -> PandasCogroupedOps:
    """Each slice with what the buckets say about its words."""
    return packed.groupBy("slice").cogroup(answers.where("slice is not null").drop("distinct").groupBy("slice"))


def _answered(row: dict, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Count and class of each word of a slice; 0 and -1 for words never learned.

    Counts are 0 too where the buckets did not add them up.
    """
    word = np.frombuffer(row["words"], np.int64)
    order, cuts = _dealt(word, buckets)
    total, kind = np.zeros((2, len(word)), np.int64)
    for part in answers.to_pylist():
        place = order[cuts[part["bucket"]]:cuts[part["bucket"] + 1]]
        kind[place] = np.frombuffer(part["kinds"], np.int8)
        if part["totals"] is not None:
            total[place] = _unpack(part["totals"], np.int64, len(place))
    return total, kind


def class_model_scores(docs: DataFrame, learned: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are runs without ASCII white space, A-Z in lower case, and one end
    per text; a null text is empty.  The model learns from rows where
    ``learned`` holds.  Scores are log10 probabilities of the whole text:
    ``base_score`` under add-one word frequencies, ``score`` under the class
    model, where words never learned share the chance that a new word comes up
    evenly, as if there were as many of them as known ones.  With nothing
    learned, both treat every token alike.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "class-model")
    key = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    fields = [("doc_ids", T.ArrayType(key.dataType)), *((c, T.BinaryType()) for c in (
        "sizes", "learned", "codes", "words", "seen")), ("n_learned", T.LongType())]
    packed = staged(docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(
        _slices, T.StructType([T.StructField(*f) for f in fields]))
        .withColumn("slice", F.monotonically_increasing_id()), f"{folder}/slices")
    frequent = _frequent_words(packed)
    first_classes = exchange_classes(_pair_counts(packed, frequent)) if len(frequent) else np.zeros(0, int)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slim = packed.drop("doc_ids")

    def ask(row: dict, kind: np.ndarray) -> pa.Table:
        """A slice's words by bucket, with their neighbours' classes, and its class bigrams."""
        sizes, learned, code = _read(row)
        word, seen = np.frombuffer(row["words"], np.int64), np.frombuffer(row["seen"], np.int32)
        order, cuts = _dealt(word, buckets)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        cell, times = count_cells(place[code], sizes, learned, kind[order])
        marks = np.searchsorted(cell, cuts * CELLS)
        parts = [(order[a:b], cell[c:d] - a * CELLS, times[c:d])
                 for a, b, c, d in zip(cuts[:-1], cuts[1:], marks[:-1], marks[1:]) if b > a]
        flow = _flow(kind[code], _before(kind[code] + 1, sizes, 0), np.repeat(learned, sizes))

        def column(values: Iterator[np.ndarray], kind: type) -> pa.Array:
            return pa.array([None, *(v.astype(kind).tobytes() for v in values)], pa.binary())

        def steps(values: Iterator[np.ndarray]) -> pa.Array:
            """Ascending numbers as the short steps between them, which pack to a quarter of the space."""
            return pa.array([None, *(_pack(np.diff(v, prepend=0).astype(np.int32)) for v in values)], pa.binary())

        return pa.table({
            "flow": pa.array([flow.tolist()] + [None] * len(parts), pa.list_(pa.int64())),
            "bucket": pa.array([None, *np.flatnonzero(np.diff(cuts)).tolist()], pa.int32()),
            "slice": pa.array([row["slice"]] * (len(parts) + 1), pa.int64()),
            "words": column((word[p] for p, _, _ in parts), np.int64),
            "seen": column((seen[p] if counted else seen[:0] for p, _, _ in parts), np.int32),
            "kinds": column((kind[p] for p, _, _ in parts), np.int8),
            "cells": steps(c for _, c, _ in parts), "times": column((t for _, _, t in parts), np.int32)})

    def ask_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                number = _numbered(np.frombuffer(row["words"], np.int64), frequent)
                kind = np.where(number >= 0, first_classes[number] if len(frequent) else -1, -1)
                yield from ask(row, kind).to_batches()

    def ask_again(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        return ask(row, _answered(row, right, buckets)[1])

    def answer(group: pa.Table) -> pa.Table:
        """Class of a bucket's words for each slice; if ``counted``, their counts and how many were learned too."""
        rows = group.to_pylist()
        word = np.concatenate([np.frombuffer(r["words"], np.int64) for r in rows])
        size = [len(r["words"]) // 8 for r in rows]
        ends = np.cumsum(size)
        unique, code = np.unique(word, return_inverse=True)
        old = np.zeros(len(unique), np.int64)
        old[code] = np.concatenate([np.frombuffer(r["kinds"], np.int8) for r in rows])
        learned = old >= 0  # from the first round on, every learned word has a class
        if counted:
            total = np.bincount(code, np.concatenate([np.frombuffer(r["seen"], np.int32) for r in rows]),
                                len(unique)).astype(np.int64)
            learned = total > 0
        # If all moved at once, neighbours would keep changing sides together.
        turns = mix(unique.view(np.uint64) + np.uint64(turn // 2)) % np.uint64(2) == turn % 2
        moving = learned & ((old < 0) | turns & (_numbered(unique, frequent) < 0))
        number = np.where(moving, np.cumsum(moving) - 1, -1)[code]
        cell = np.concatenate([np.cumsum(_unpack(r["cells"], np.int32, len(r["times"]) // 4)) + (e - n) * np.int64(CELLS)
                               for r, e, n in zip(rows, ends, size)])
        times = np.concatenate([np.frombuffer(r["times"], np.int32) for r in rows])
        at, cell = np.divmod(cell, CELLS)
        use = number[at] >= 0
        cell, sums = _summed(number[at[use]] * CELLS + cell[use], times[use], int(moving.sum()) * CELLS)
        at, cell = np.divmod(cell, CELLS)
        kind = old.copy()
        kind[moving] = exchange_round(at, cell, sums, old[moving], joint)
        if turn == 0:
            # Words that hardly ever stand beside a classed one start apart, or they could not be told apart later.
            beside = np.zeros(len(unique))
            beside[moving] = np.bincount(at, sums * ((cell > 0) & (cell < TWICE)), int(moving.sum()))
            apart = moving & (4 * beside <= total)
            kind[apart] = mix(unique[apart].view(np.uint64)) % np.uint64(CLASSES)
        cut = [slice(e - n, e) for e, n in zip(ends, size)]
        return pa.table({
            "slice": pa.array([None, *(r["slice"] for r in rows)], pa.int64()),
            "bucket": pa.array([None, *(r["bucket"] for r in rows)], pa.int32()),
            "distinct": pa.array([int(learned.sum())] + [None] * len(rows), pa.int64()),
            "totals": pa.array([None, *(_pack(total[code[c]]) if counted else None for c in cut)], pa.binary()),
            "kinds": pa.array([None, *(kind[code[c]].astype(np.int8).tobytes() for c in cut)], pa.binary())})

    asking = ("flow array<long>, bucket int, slice long, words binary, seen binary, kinds binary, cells binary, "
              "times binary")
    answers = None
    for turn in range(ROUNDS):
        counted = turn in (0, ROUNDS - 1)  # the counts of words never change; the first and the last round need them
        asked = staged(slim.mapInArrow(ask_first, asking) if answers is None else
                       _with_answers(slim, answers).applyInArrow(ask_again, asking), f"{folder}/asked-{turn}")
        if answers is not None:
            discard(spark, f"{folder}/answers-{turn - 1}")
        joint = _added(asked, CLASSES * STATES).reshape(STATES, CLASSES)[:UNSEEN]
        answers = staged(asked.where("bucket is not null").drop("flow").groupBy("bucket").applyInArrow(
            answer, "slice long, bucket int, distinct long, totals binary, kinds binary"), f"{folder}/answers-{turn}")
        discard(spark, f"{folder}/asked-{turn}")
        gc.collect()  # with the round's tables gone, Spark drops their shuffle files
        spark._jvm.System.gc()

    def tally(left: pa.Table, right: pa.Table) -> pa.Table:
        """Class bigrams of a slice, then how many words seen once come up in each state.

        Words seen once stand for unseen ones: what follows them is counted for these too.
        """
        row = left.to_pylist()[0]
        sizes, learned, code = _read(row)
        total, kind = _answered(row, right, buckets)
        use = np.repeat(learned, sizes)
        state = _before(kind[code] + 1, sizes, 0)
        rare = use & _before(total[code] == 1, sizes, False)
        flow = _flow(kind[code], state, use) + _flow(kind[code], np.full(len(code), UNSEEN), rare)
        once = total[code] == 1
        new = np.bincount(state[use & once], minlength=STATES)
        new[UNSEEN] = (rare & once).sum()
        return pa.table({"flow": pa.array([np.concatenate((flow, new)).tolist()], pa.list_(pa.int64()))})

    counts = _added(_with_answers(slim, answers).applyInArrow(tally, "flow array<long>"), STATES * (CLASSES + 1))
    flow, once = counts[:STATES * CLASSES].reshape(STATES, CLASSES), counts[STATES * CLASSES:]
    distinct = answers.agg(F.sum("distinct")).first()[0] or 0
    mass = flow[:UNSEEN].sum(axis=0)
    tokens = mass.sum()
    after = (flow + (mass + 1) / (tokens + CLASSES)) / (flow.sum(axis=1, keepdims=True) + 1)
    fresh = (once + once[:UNSEEN].sum() / max(tokens, 1) + 1 / (tokens + 2)) / (flow.sum(axis=1) + 2)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        sizes, _, code = _read(row)
        total, kind = _answered(row, right, buckets)
        state = _before(np.where(kind >= 0, kind + 1, UNSEEN)[code], sizes, 0)
        count, kind = total[code], kind[code]
        known = CLASS_WEIGHT * after[state, kind] * count / np.maximum(mass[kind], 1) + (1 - CLASS_WEIGHT) * count / max(tokens, 1)
        chance = np.where(count > 0, (1 - fresh[state]) * known, fresh[state] / (distinct + 1))
        starts = np.cumsum(sizes) - sizes
        add = np.add.reduceat
        return pa.table({
            "doc_id": left.column("doc_ids").combine_chunks().flatten(), "n_tokens": sizes.astype(np.int64),
            "n_known": add((count > 0).astype(np.int64), starts), "train_tokens": np.full(len(sizes), int(tokens)),
            "base_score": add(np.log10((count + 1) / (tokens + distinct + 1)), starts),
            "score": add(np.log10(chance), starts)})

    result = T.StructType([key, *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return _with_answers(packed.drop("seen"), answers).applyInArrow(score, result)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of the ids, by checksum, is held out of learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return class_model_scores(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                      "train_tokens", "base_score", "score")
