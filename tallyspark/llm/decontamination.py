"""Documents that hold passages of evaluation benchmarks, found by their word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import staged
from tallyspark.session import job_dir

#: What separates words: ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Most benchmark word groups that are broadcast (some 200 bytes each); beyond it the join shuffles.
BROADCAST_ROWS = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _key(words: Column, at: Column, size: Column) -> Column:
    """Hash of ``size`` words from the 0-based place ``at``; full lower case only widens the search."""
    return F.xxhash64(F.lower(F.array_join(F.slice(words, at + 1, size), " ")))


def _near(words: Column, at: Column, size: Column, reach: Column) -> list[Column]:
    """The group itself, and up to ``reach`` words on either side, nearest first."""
    start = F.greatest(F.lit(0), at - reach)
    return [F.slice(words, at + 1, size).alias("group"),
            F.reverse(F.slice(words, start + 1, at - start)).alias("left"),
            F.slice(words, at + size + 1, reach).alias("right")]


def _agreeing(one: str, two: str) -> Column:
    """How many words two lists share from their start."""
    return F.expr(f"size(filter(sequence(0, least(size({one}), size({two}))), "
                  f"i -> slice({one}, 1, i) = slice({two}, 1, i))) - 1")


def benchmark_groups(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Every short word group of each item, with the words around it.

    An item's window has ``span`` words: ``window``, or all of a shorter item.
    Any stretch of ``span`` words holds a whole group of ``size`` words out of
    a text cut into consecutive groups, as span >= 2 * size - 1.
    """
    words, at, size, span = F.col("words"), F.col("at"), F.col("size"), F.col("span")
    lower = F.translate("text", _UPPER, _LOWER)
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(lower).alias("words"))
            .where("size(words) > 0")
            .withColumn("span", F.least(F.size("words"), F.lit(window)))
            .withColumn("size", F.expr("int((span + 1) div 2)"))
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - size)))
            .select("item_id", "span", "size", _key(words, at, size).alias("key"),
                    *(c.alias(f"item_{n}") for c, n in zip(_near(words, at, size, span - size),
                                                           ("group", "left", "right")))))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for each document.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case.  A word is hit if it lies in a run of ``window`` words that also
    stands in a benchmark item (a shorter item must occur whole), and a document
    is contaminated if at least ``percent`` % of its words are hit.
    ``items_sha256`` digests the ids of the items found, sorted and joined by
    commas.  Null or blank texts have no words and match nothing.  Items without
    an id are searched for but not listed; an empty benchmark hits nothing.

    Documents are cut into consecutive word groups, which meet the benchmark's
    groups in one broadcast join; matches are then widened word by word.
    """
    spark = docs.sparkSession
    groups = staged(benchmark_groups(benchmark, window), f"{job_dir(spark, 'benchmark-groups')}/groups")
    kinds = groups.groupBy("span", "size").count().orderBy("span").collect()  # window rows at most
    few = sum(k["count"] for k in kinds) <= BROADCAST_ROWS
    words = F.col("words")
    split = docs.select("doc_id", _words(F.col("text")).alias("words"))
    sizes: dict[int, int] = {}
    for kind in kinds:
        sizes[kind["size"]] = max(kind["span"], sizes.get(kind["size"], 0))

    def cut(size: int, span: int) -> Column:
        return F.transform(
            F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size, F.lit(size)))
            .otherwise(F.array().cast("array<int>")),
            lambda at: F.struct(at.alias("at"), F.lit(size).alias("size"),
                                _key(words, at, F.lit(size)).alias("key"),
                                *_near(words, at, F.lit(size), F.lit(span - size))))

    if not kinds:
        sizes = {window: window}
    parts = split.select("doc_id", F.size("words").cast("long").alias("n_words"),
                         F.explode_outer(F.concat(*(cut(*s) for s in sizes.items()))).alias("part"))
    parts = parts.select("doc_id", "n_words", "part.*")
    met = parts.join(F.broadcast(groups) if few else groups, ["size", "key"], "left")
    lower = {c: F.transform(c, lambda w: F.translate(w, _UPPER, _LOWER)) for c in ("group", "left", "right")}
    met = (met.where("item_group is not null or at is null or at = 0")
           .withColumns(lower)
           .withColumn("before", F.when(F.col("item_group").isNotNull(), _agreeing("left", "item_left")))
           .withColumn("after", F.when(F.col("item_group").isNotNull(), _agreeing("right", "item_right")))
           .withColumn("hit", F.expr("coalesce(group = item_group and before + size + after >= span, false)")))
    places = F.when(F.col("hit"), F.sequence(F.col("at") - F.col("before"),
                                             F.col("at") + F.col("size") + F.col("after") - 1))
    found = met.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set(places)))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("item_id")))).alias("items"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, by windows of 13 words."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
