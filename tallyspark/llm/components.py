"""Connected components of a graph of links, computed by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import staged


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(id, component_id)`` for every id in ``links (a, b)``; the smallest id names the component.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest id it knows.  The number
    of passes grows with the logarithm of a component's size, no task holds a
    component, and minima combine before they shuffle.  No links give no rows.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), f"{folder}/links-0")
    turn = 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "low").alias("low"))
        larger = (both.join(low, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        larger = larger.distinct()
        low = smallest(larger)
        smaller = larger.join(low, "a")
        after = staged(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                       .unionByName(low.select("a", F.col("low").alias("b"))).distinct(),
                       f"{folder}/links-{turn}")
        total = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
        if after.agg(*total).first() == edges.agg(*total).first():
            break
        edges = after
    members = after.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = after.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return members.unionByName(roots)
