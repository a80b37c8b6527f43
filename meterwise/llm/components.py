"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.storage import stored


def smallest_reachable(links: DataFrame, left: str, right: str) -> DataFrame:
    """For each ``node`` of a link that can reach a smaller one, the smallest it can reach, ``root``.

    Each round links all neighbours of a node to the smallest of them, first the larger and then
    the smaller neighbours, until nothing changes. That takes rounds in the order of the logarithm
    of the longest path. No round gathers the neighbours of a node; their least value is summed up
    before the shuffle. Each round's links are written to the shared folder.
    """
    edges = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    ).where("node > root").distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = edges.select(F.col("root").alias("near"), F.col("node").alias("far"))
        spread = larger.join(least.withColumnRenamed("node", "near"), "near").select("far", "least").distinct()
        least = spread.groupBy("far").agg(F.min("least").alias("root"))
        moved = spread.join(least, "far")
        edges = stored(
            moved.select(F.col("far").alias("node"), "root")
            .unionByName(moved.select(F.col("least").alias("node"), "root"))
            .where("node > root")
            .distinct(),
            "components",
        )
