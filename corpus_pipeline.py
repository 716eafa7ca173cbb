"""Cleaning a document collection for training: each stage works on all that the one before kept."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import staged
from tallyspark.llm.decontamination import contamination
from tallyspark.llm.mixing import mix
from tallyspark.llm.near_duplicates import near_duplicates
from tallyspark.llm.repeated_passages import without_repeats
from tallyspark.llm.toxicity import learn_lexicon, toxicity_scores
from tallyspark.session import job_dir


#: Columns that stages work on; all others pass through them.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def any_columns(stage: Stage) -> Stage:
    """Hide further columns of the documents from a stage, so that none clashes with a column of its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        hidden = {c: f"further column {i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT}
        out = stage(spark, docs.withColumnsRenamed(hidden), sf_dir)
        return out.withColumnsRenamed({new: old for old, new in hidden.items()})
    return run_stage


@any_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from ``labels`` does not take for toxic."""
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity_scores(docs, lexicon).where("predicted = 0").select(docs.columns)


@any_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies; documents without words stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@any_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of 200-byte passages; ``n_chars`` follows.

    Documents of which nothing is left go; those that were empty before stay.
    """
    cuts = without_repeats(docs).where("n_removed > 0").select("doc_id", "kept")
    cut = docs.join(cuts, "doc_id", "left").withColumn("text", F.coalesce("kept", "text"))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(size))
    return cut.where("kept is null or length(text) > 0").select(docs.columns)


@any_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than 5 % stands in the benchmark."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


@any_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources meet their target weights."""
    return mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
