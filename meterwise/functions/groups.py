"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import materialize


def linked_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each ``node`` of a table of links with its ``root``, the smallest node that it is connected to.

    In each round every node learns the smallest root among its neighbours, tells its own root, and
    then takes over its root's root. Long chains thus shrink by a factor in each round. Only the
    smallest root offered to a node is shuffled, whatever its number of neighbours, and each round is
    written to the shared folder, so a lost executor costs no more than a round.
    """
    pairs = links.select(F.col(left).alias("node"), F.col(right).alias("near")).where("node != near")
    links = materialize(pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct(), "links")
    roots, before = links.select("node").distinct().withColumn("root", F.col("node")), None
    while True:
        roots = materialize(roots, "groups")
        # Roots only ever become smaller, so their sum tells whether any has changed.
        total = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return roots
        before = total
        offered = (
            links.join(roots.select(F.col("node").alias("near"), F.col("root").alias("offer")), "near")
            .groupBy("node").agg(F.min("offer").alias("offer"))
        )
        known = roots.join(offered, "node").select("node", "root", F.least("root", "offer").alias("least"))
        told = known.select("node", "least").unionByName(known.select(F.col("root").alias("node"), "least"))
        nearer = told.groupBy("node").agg(F.min("least").alias("root"))
        roots = nearer.join(nearer.select(F.col("node").alias("root"), F.col("root").alias("further")), "root").select(
            "node", F.col("further").alias("root")
        )
