"""Verdicts for page addresses by allow and block rules on domains and path prefixes (SQL functions only)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import staged
from tallyspark.session import job_dir

#: Rules of :func:`page_verdicts`: domain, path prefix, verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Addresses of one domain that are swept together, at least; a larger domain is dealt over many tasks.
CHUNK = 1_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _labels(host: Column) -> Column:
    """Labels of a host, last one first, so that a parent domain is a prefix of its subdomains."""
    return F.reverse(F.split(host, r"\."))


def rule_boundaries(rules: DataFrame) -> DataFrame:
    """Where the deciding rule changes among the sorted paths of each domain.

    A path prefix is the interval from the prefix itself to the prefix followed
    by a byte that ends every text (0xFF).  Such intervals nest, so the number of
    open ones at any place is the height of a stack, and the rule on top after an
    interval ends is the last one that was opened at the height left.
    """
    host = F.translate("host", _UPPER, _LOWER)
    unique = (rules.where("host != '' and path is not null and verdict is not null")
              .groupBy(host.alias("host"), "path").agg(F.max("verdict").alias("verdict"))
              .select(F.array_join(_labels(F.col("host")), ".").alias("domain"),
                      F.size(_labels(F.col("host"))).alias("labels"),
                      F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("opened"),
                      F.encode("path", "UTF-8").alias("first")))
    ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")),
                   F.struct(F.concat("first", F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step")))
    sweep = Window.partitionBy("domain").orderBy("at")
    slot = Window.partitionBy("domain", "height").orderBy("at")
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return (unique.select("domain", "labels", "opened", F.inline(ends))
            .withColumn("height", F.sum("step").over(sweep))
            .withColumn("top", F.last(F.when(F.col("step") > 0, F.col("opened")), ignorenulls=True).over(slot))
            .select("domain", "labels", "at", F.when(F.col("height") > 0, F.col("top")).otherwise(none).alias("top")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages (page_id, url)``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains if the path of the address starts with the rule's path.  The rule
    with the longest host decides, then the one with the longest path; of equal
    rules with different verdicts, ``block`` counts.  Where none fits, ``rule`` is
    null and ``default`` the verdict.  Rules with a null or an empty host are
    ignored.  Null addresses and those without ``://`` have an empty host and
    path.  Repeated rows and ids are judged one by one; no pages give no rows.

    Each distinct address stands once below every parent domain that has rules,
    and is sorted among their intervals.  Popular domains are cut into chunks, each
    with a copy of the domain's intervals, which never outnumber the addresses.
    """
    spark = pages.sparkSession
    folder = job_dir(spark, "url-rules")
    bounds = staged(rule_boundaries(rules), f"{folder}/boundaries")
    domains = staged(bounds.groupBy("domain").agg(F.count("*").alias("bounds"), F.first("labels").alias("labels")),
                     f"{folder}/domains")
    deepest = domains.agg(F.max("labels")).first()[0] or 0
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.slice(_labels(F.col("host")), 1, deepest)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    points = staged(judged.where("host != ''").select("host", "path").distinct()
                    .select("host", "path", F.explode(parents).alias("domain"))
                    .join(domains, "domain"), f"{folder}/points") if deepest else None
    if points is None:
        return judged.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                             F.lit(default).alias("verdict"))
    chunks = staged(points.groupBy("domain").agg(
        F.ceil(F.count("*") / F.greatest(F.lit(CHUNK), F.first("bounds"))).cast("int").alias("chunks")),
        f"{folder}/chunks")
    swept = (points.join(chunks, "domain")
             .select("domain", F.pmod(F.xxhash64("host", "path"), "chunks").cast("int").alias("chunk"),
                     F.encode("path", "UTF-8").alias("at"), F.lit(True).alias("point"),
                     "host", "path", "labels", F.lit(None).cast(bounds.schema["top"].dataType).alias("top"))
             .unionByName(bounds.join(chunks, "domain").select(
                 "domain", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "at",
                 F.lit(False).alias("point"), "top"), allowMissingColumns=True))
    sweep = Window.partitionBy("domain", "chunk").orderBy("at", "point")
    found = (swept.withColumn("top", F.last("top", ignorenulls=True).over(sweep))
             .where("point and top.rule is not null")
             .groupBy("host", "path").agg(F.max_by("top", "labels").alias("top")))
    return judged.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "top.rule", F.coalesce("top.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by :data:`RULES`; pages that no rule fits are allowed."""
    rows = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {rows} AS rules(host, path, verdict)")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
