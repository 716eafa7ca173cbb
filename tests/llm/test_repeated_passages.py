"""Repeated passages against a comparison of all windows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyspark.llm import repeated_passages
from tallyspark.llm.repeated_passages import passage_removal, without_repeats


def expected(docs, length, keep_first):
    texts = {i: (t or "").encode() for i, t in sorted(docs)}
    seen = defaultdict(list)
    for i, text in texts.items():
        for at in range(len(text) - length + 1):
            seen[text[at:at + length]].append((i, at))
    marks = {i: bytearray(len(t)) for i, t in texts.items()}
    for places in seen.values():
        for i, at in places[1:] if keep_first else places if len(places) > 1 else ():
            marks[i][at:at + length] = b"\1" * length
    return {i: (len(t), sum(marks[i]), (b"\0" + marks[i]).count(b"\0\1"), hashlib.sha256(
        bytes(b for b, m in zip(t, marks[i]) if not m)).hexdigest()) for i, t in texts.items()}


def result(frame):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect()}


def made_up_rows():
    """Invented texts that share passages of 190 to 400 bytes, with periodic, short and null ones."""
    draw = random.Random(5)

    def text(size):
        return "".join(draw.choices("abcdé \n", k=size))

    shared = [text(n) for n in (180, 190, 200, 230, 400)]
    rows = [(i, text(draw.randrange(300)) + draw.choice(shared) + text(draw.randrange(300))) for i in range(60)]
    return rows + [(70, "z" * 700), (71, "ab" * 400), (72, "z" * 199), (73, None), (74, ""), (75, shared[4]), (76, shared[4]),
                   (77, shared[3][:199]), (78, shared[3][:199] + "\0"), (79, shared[3][:199] + "\0")]


@pytest.mark.parametrize("keep_first", [True, False])
def test_spans_match_all_windows(spark, keep_first):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int").repartition(4)
    assert result(without_repeats(docs, keep_first=keep_first)) == expected(rows, 200, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats_among_surroundings(keep_first):
    draw = np.random.default_rng(1)
    near = np.tile(draw.integers(97, 99, 368, np.uint8), (50, 1))
    near[np.arange(50), draw.integers(0, 368, 50)] = 0
    start, stop = draw.integers(0, 60, 50), draw.integers(300, 369, 50)
    found = repeated_passages._repeats(near, start, stop, 200, keep_first)
    for row in range(50):
        hits = [at for at in range(start[row], stop[row] - 199)
                if any((near[row, at:at + 200] == near[other, at:at + 200]).all()
                       and start[other] <= at <= stop[other] - 200
                       for other in range(row if keep_first else 50) if other != row)]
        assert (found[0][row], found[1][row]) == ((hits[0], hits[-1]) if hits else (-1, -1))
    assert (found[1] >= 0).any()


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_given_documents(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    assert result(passage_removal(spark, f"{data_root}/sf0.001")) == expected(rows, 200, False)
