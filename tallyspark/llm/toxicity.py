"""Toxicity scores from a learned, weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters, digits for letters and accents
do not hide a word.  Entries are word beginnings, which also covers inflected forms.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import discard, slices, staged
from tallyspark.session import job_dir

#: Characters that stand in for a Latin letter: digits, signs, Cyrillic and Greek look-alikes.
LOOK_ALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "|": "i", "l": "i",
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ӏ": "i",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i",
}
#: Harmless phrases that begin with, or contain, words of the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "sore loser", "stupid question")
#: Shortest and longest word beginning in the lexicon.
STEMS = range(3, 11)
#: Labelled documents that the lexicon is learned from at most, by hash of their ids.
SAMPLE = 20_000


class _Folding(dict):
    """Translation table that works out each character once."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = "".join(LOOK_ALIKES.get(c, c) for c in unicodedata.normalize("NFKD", char.lower())
                        if not unicodedata.combining(c))
        if unicodedata.category(char) == "Cf":  # zero-width characters and soft hyphens
            plain = ""
        elif not plain.isalnum():
            plain = " "
        self[code] = plain
        return plain


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Lower case, look-alikes as the letter they imitate, and a space for all but letters and digits."""
    return text.translate(_FOLDING)


@dataclass
class Lexicon:
    """Weights of word beginnings, and a logistic model of a text's total weight and length."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    model: np.ndarray = field(default_factory=lambda: np.array([-4.0, 2.0, 0.0]))

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            self.automaton.add_word(" " + stem, (len(stem) + 1, weight))
        for phrase in self.exceptions:
            self.automaton.add_word(" " + fold(phrase), (len(phrase) + 1, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def total(self, text: str) -> float:
        """Summed weight of the words that begin with an entry, outside exceptions; the largest entry of each word."""
        if not len(self.automaton):
            return 0.0
        at: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (size, weight) in self.automaton.iter(" " + fold(text)):
            if weight is None:
                spared.append((end - size + 1, end))
            else:
                at[end - size + 1] = max(at.get(end - size + 1, 0.0), weight)
        return sum(w for p, w in at.items() if not any(a <= p <= b for a, b in spared))

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Intercept, logarithm of the total weight, and that over length: one row per text."""
        rows = []
        for text in texts:
            total = self.total(text) if text else 0.0
            rows.append((1.0, np.log1p(total), np.log1p(100 * total / (len(text) if text else 1))))
        return np.array(rows).reshape(-1, 3)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Chance that each text is toxic; null and empty texts count as texts without a match."""
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.model, -30, 30)))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each word beginning."""
    for batch in slices(batches):
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w for w in fold(text or "").split() if not w.isdigit()}
            counts[toxic].update({w[:n] for w in words for n in STEMS if len(w) >= n})
        for toxic, found in enumerate(counts):
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64()),
                                              pa.array([toxic] * len(found), pa.int32())], ["stem", "docs", "toxic"])


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    model = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ model, -30, 30)))
        slope = features.T @ (chance - labels) + 0.1 * model
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(model))
        model -= np.linalg.solve(curve, slope)
    return model


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn weights from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Uses at most ``sample`` labelled documents, those whose ids hash lowest.
    A word beginning enters if it stands in toxic documents so much more often
    than in others that hardly a chance finding among all beginnings is expected,
    and no shorter entry does as well; of beginnings that always go on with the
    same letter the longest counts.  Without labelled documents of both kinds
    the lexicon is empty.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "toxicity-sample")
    known = (labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = staged(docs.select("doc_id", "text").join(known, "doc_id").repartition(
        spark.sparkContext.defaultParallelism), folder)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    stems = (rows.select("text", "toxic").mapInArrow(_stem_counts, "stem string, docs long, toxic int")
             .groupBy("stem").agg(F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("bad"),
                                  F.sum(F.when(F.col("toxic") == 0, F.col("docs")).otherwise(0)).alias("good")))
    prior = sizes[1] / (sizes[0] + sizes[1])
    found = stems.where(F.col("bad") >= 3).where("bad > good").collect()
    count = {r["stem"]: r["bad"] for r in found}
    vague = {s[:-1] for s, n in count.items() if n >= 0.9 * count.get(s[:-1], n + n)}  # one more letter says the same
    weights: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r["stem"]), r["stem"])):
        bad, good, stem = row["bad"], row["good"], row["stem"]
        share = bad / (bad + good)
        surprise = bad * np.log(share / prior) + (good * np.log((1 - share) / (1 - prior)) if good else 0)
        weight = np.log((bad + 0.5) / (sizes[1] + 1)) - np.log((good + 0.5) / (sizes[0] + 1))
        if stem not in vague and surprise > 12 and share > prior and weight > max(
                (weights[stem[:n]] + 1 for n in STEMS if n < len(stem) and stem[:n] in weights), default=0):
            weights[stem] = float(weight)
    lexicon = Lexicon(weights)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = lexicon.features(batch.column("text").to_pylist()).T
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("toxic")], [*"abc", "toxic"])

    seen = rows.select("text", "toxic").mapInArrow(totals, "a double, b double, c double, toxic int").toPandas()
    discard(spark, folder)
    lexicon.model = _fit(seen[["a", "b", "c"]].to_numpy(), seen["toxic"].to_numpy())
    return lexicon


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, cut: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``cut``).

    Every row is scored over its whole text; columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    rest = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = lexicon.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= cut).astype(np.int32))],
                [*rest, "score", "predicted"])

    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids, by checksum, is held out of learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    lexicon = learn_lexicon(docs, labels.where(~held_out))
    return toxicity_scores(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")
