"""Language of texts from averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import lower_ascii, slices, text_offsets

#: Bytes of a subword, number of hashed subwords, and size of an embedding.
SIZES, BUCKETS, WIDTH = (3, 4), 1 << 15, 8
#: Labelled documents that the model is fitted on at most, by hash of their ids within each language.
SAMPLE = 4000
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords at every byte, one row per size, and the texts' offsets.

    Digits and signs count as gaps.  Subwords without a letter in the middle, or
    that run past their text, get the number ``BUCKETS``.
    """
    data, ends = text_offsets(texts)
    letter = _LETTER[data]
    data = np.where(letter, lower_ascii(data), 32).astype(np.uint32)
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(data))
    found = np.full((len(SIZES), len(data)), BUCKETS, np.int32)
    for row, size in enumerate(SIZES):
        value = np.zeros(max(0, len(data) - size + 1), np.uint32)
        for i in range(size):
            value = (value + data[i:len(data) - size + 1 + i] + np.uint32(1)) * np.uint32(0x9E3779B1)
        value = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(17)
        good = letter[1:len(value) + 1] & (left[:len(value)] >= size)
        found[row, :len(value)] = np.where(good, value, BUCKETS)
    return found, ends


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    return np.array([bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


@dataclass
class LanguageModel:
    """What each subword and the intercept add to each language's score."""

    languages: list[str]
    parts: np.ndarray
    bias: np.ndarray
    scale: float = 1.0

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of each language, one row per text.

        The softmax is linear in the mean embedding, so subwords can add up
        their own scores.
        """
        found, ends = subwords(texts)
        some = np.flatnonzero(np.diff(ends) > 0)
        total = np.zeros((len(ends) - 1, len(self.languages)))
        count = np.ones(len(ends) - 1)
        if len(some):
            count[some] = np.maximum(1, np.add.reduceat((found < BUCKETS).sum(axis=0), ends[some]))
            for column, parts in enumerate(np.ascontiguousarray(self.parts.T, np.float32)):
                for row in found:
                    total[some, column] += np.add.reduceat(parts[row], ends[some])
        logits = self.scale * (total / count[:, None] + self.bias)
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)


def fit_languages(texts: list[str], labels: list[str], epochs: int = 8, rate: float = 1.0) -> LanguageModel:
    """Stochastic gradient descent over whole texts; every fifth one calibrates the scores."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    draw = np.random.default_rng(0)
    embeddings = draw.normal(0, 0.1, (BUCKETS + 1, WIDTH))
    embeddings[BUCKETS] = 0
    weights, bias = draw.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    bags = []
    for text in texts:
        seen, count = np.unique(subwords(pa.array([text]))[0], return_counts=True)
        count = count[seen < BUCKETS]
        bags.append((seen[seen < BUCKETS], count / max(1, count.sum())))
    tune = np.arange(len(texts)) % 5 == 4
    train = np.flatnonzero(~tune)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(train):
            seen, share = bags[i]
            mean = share @ embeddings[seen]
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target[i]] -= 1
            embeddings[seen] -= step * 50 * share[:, None] * (weights @ error)
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
    model = LanguageModel(languages, embeddings @ weights, bias)
    if tune.any():
        held = pa.array([t for t, keep in zip(texts, tune) if keep])

        def loss(scale: float) -> float:
            model.scale = scale
            return -np.log(model.chances(held)[np.arange(tune.sum()), target[tune]] + 1e-9).mean()

        model.scale = min(np.geomspace(0.1, 10, 21), key=loss)
    return model


def language_quotas(counts: dict[str, int], sample: int) -> dict[str, int]:
    """Rows to take of each language: equal shares, where what rare ones leave over goes to the others."""
    quotas: dict[str, int] = {}
    for name, count in sorted(counts.items(), key=lambda item: (item[1], item[0])):
        quotas[name] = min(count, sample // (len(counts) - len(quotas)))
        sample -= quotas[name]
    return quotas


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on at most ``sample`` rows of ``docs (doc_id, text, lang)`` with a language; None without any.

    Takes the ids that hash lowest within each language, so that rare ones are
    learned too.  Rows far above the expected cut are left out first, so that
    texts of a common language do not all go to one task.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    cuts = [(name, quota, (2 * min(1.0, (1.5 * quota + 50) / counts[name]) - 1) * 2.0**63)
            for name, quota in language_quotas(counts, sample).items()]
    cuts = docs.sparkSession.createDataFrame(cuts, "lang string, quota long, cut double")
    order = F.xxhash64("doc_id")
    rows = (known.join(F.broadcast(cuts), "lang").where(order <= F.col("cut"))
            .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")))
            .where("place <= quota").orderBy(order, "doc_id").select("text", "lang").toPandas())
    return fit_languages(rows["text"].tolist(), rows["lang"].tolist())


def predict_languages(docs: DataFrame, model: LanguageModel | None, reject: float = 0.0) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, over the whole text.

    ``score`` is the calibrated probability of the predicted language.  A text
    whose score is below ``reject`` is ``und``; so is one that is null or has no
    letter, with score 0, and any text without a model.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            known = has_letter(texts) & (model is not None)
            score, names = np.zeros(len(texts)), np.full(len(texts), UNKNOWN, object)
            if known.any():
                chance = model.chances(texts)
                score = np.where(known, chance.max(axis=1), 0.0)
                names = np.where(known & (score >= reject), np.array(model.languages, object)[chance.argmax(axis=1)],
                                 UNKNOWN)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the ids, by checksum, is held out of learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
