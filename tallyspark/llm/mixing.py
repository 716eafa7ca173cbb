"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import staged
from tallyspark.session import job_dir

#: Most copies of one document.
MOST = 3


def words_in(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    spaces = r"[\x20\x09-\x0D]+"
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), spaces), "")).cast("long")


def source_rates(sizes: DataFrame, weights: Column | None = None) -> DataFrame:
    """``source, source_size, target, rate`` from one row per document with ``source`` and ``size``.

    Targets share out the words of all sources by weight.  No target exceeds
    ``MOST`` times its source: the excess goes to the others by weight until
    none is above.  Default weights are 1, 2, 3, repeating over the sources by
    code point, null last.  ``rate`` is the target over the source's size, 0
    for a source without words.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = total.withColumn("weight", weights if weights is not None else (place - 1) % 3 + 1)
    # Sources are capped in the order of size over weight; what the others get for each unit
    # of weight is largest once all that must be are capped.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * MOST
    unit = (F.sum("source_size").over(Window.partitionBy()) - capped) / F.sum("weight").over(rest)
    target = F.least((MOST * F.col("source_size")).cast("double"), F.col("weight") * F.max("unit").over(Window.partitionBy()))
    return (weighed.withColumn("unit", unit).withColumn("target", target)
            .select("source", "source_size", "target",
                    F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")))


def with_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    That is the whole part of its source's rate, and one more with the
    probability of the fraction, drawn from a hash of seed and document id, so
    that reruns agree.  Columns of these names in ``docs`` are replaced.
    """
    sized = docs.withColumn("size", words_in(F.col("text")))
    rates = staged(source_rates(sized.select("source", "size")), f"{job_dir(docs.sparkSession, 'source-rates')}/rates")
    rates = rates.withColumnRenamed("source", "rate_source")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    copies = F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return (sized.drop("source_size", "target", "copies", "rate")
            .join(rates, F.col("source").eqNullSafe(F.col("rate_source")), "left")
            .withColumn("copies", copies.cast("long")).drop("rate", "rate_source"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed collection: rows of ``docs``, repeated or left out to meet the targets."""
    mixed = with_copies(docs, seed).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
