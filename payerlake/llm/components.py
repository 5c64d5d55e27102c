"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.plans.staging import Stager


def components(links: DataFrame, stage: Stager, name: str = "links") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of a table of links (a, b).

    Each round points a node's larger neighbours, then its smaller ones, to the
    smallest node next to it, until only stars are left; rounds grow with the
    logarithm of the longest chain. Minima are combined within tasks and joined back,
    so a node with most of the links is no single task's work. Every round is
    written to the shared folder, so a lost executor costs no earlier round.
    """
    links = stage(f"{name}_0", links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, turn = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(links.select("b", "b").distinct())
        before, turn = state, turn + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("link"))
        links = stage(f"{name}_{turn}", smaller.select("link.*").where("a != b").distinct())
