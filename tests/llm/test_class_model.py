"""Counts and scores of the class model."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.class_model import (
    CELLS,
    CLASSES,
    class_model_scores,
    count_cells,
    document_likelihoods,
    exchange_round,
)


def test_base_score_by_hand(spark):
    """Invented texts: two learned, one held out, one null, one blank."""
    rows = [(1, "a b A", True), (2, "b c", True), (3, "a z", False), (4, None, False), (5, " ", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean")
    found = {r.doc_id: r for r in class_model_scores(docs, F.col("learned")).collect()}
    seen = Counter({"a": 2, "b": 2, "c": 1, "end": 2})
    for doc, tokens in {1: ["a", "b", "a", "end"], 2: ["b", "c", "end"], 3: ["a", "z", "end"], 4: ["end"], 5: ["end"]}.items():
        row = found[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(seen[t] > 0 for t in tokens), 7)
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (7 + 4 + 1)) for t in tokens))
        assert -50 < row.score < 0


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert class_model_scores(docs, F.lit(False)).first()["n_known"] == 0
    assert class_model_scores(docs.limit(0), F.lit(True)).collect() == []


def test_held_out_texts_are_likelier_than_under_frequencies(spark, data_root):
    base, score = (document_likelihoods(spark, f"{data_root}/sf0.01").where("held_out")
                   .agg(F.sum("base_score"), F.sum("score")).first())
    assert score > 0.96 * base


def test_frequent_word_sends_few_counts():
    """A word that fills half a slice sends one count for each neighbouring class, not one for each occurrence."""
    code = np.arange(100_000) % 2
    cells, times = count_cells(code, np.array([len(code)]), np.array([True]), np.array([0, 1]))
    assert len(cells) == 5 and times.sum() == 2 * len(code) - 1


def test_exchange_round_takes_the_likeliest_class():
    """Compares with the likelihood of whole corpora, one for each class a word can move to."""
    draw = np.random.default_rng(5)
    code, kind = draw.integers(0, 12, 400), draw.integers(0, 4, 12)
    sizes, learned = np.array([150, 250]), np.array([True, True])

    def joint(kinds):
        table = np.zeros((CLASSES + 1, CLASSES))
        for text in np.split(code, [150]):
            np.add.at(table, (np.concatenate(([0], kinds[text[:-1]] + 1)), kinds[text]), 1)
        return table

    def likelihood(kinds):
        table = joint(kinds)
        return sum(sign * (x * np.log(np.maximum(x, 1))).sum()
                   for sign, x in ((1, table), (-1, table[1:].sum(axis=1)), (-1, table.sum(axis=0))))

    cells, times = count_cells(code, sizes, learned, kind)
    found = exchange_round(cells // CELLS, cells % CELLS, times, kind, joint(kind))
    for word in range(12):
        values = [likelihood(np.where(np.arange(12) == word, k, kind)) for k in range(CLASSES)]
        assert values[found[word]] == pytest.approx(max(values))


def test_rare_words_have_transitions(spark):
    """Two invented languages with below 1% of the tokens each: a text that keeps to one at a time is likelier."""
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{draw.integers(10)}" for _ in range(500)) for _ in range(400)]
    texts += [" ".join(f"{'xy'[i % 2]}{draw.integers(20)}" for _ in range(16)) for i in range(80)]
    asked = {1000: "x1 x2 x3 x4 x5 y1 y2 y3 y4 y5", 1001: "x1 y1 x2 y2 x3 y3 x4 y4 x5 y5"}
    docs = spark.createDataFrame([*enumerate(texts), *asked.items()], "doc_id long, text string")
    found = class_model_scores(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").orderBy("doc_id").collect()
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 1
