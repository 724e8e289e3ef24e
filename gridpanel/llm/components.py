"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridpanel.sources.sinks import write_and_reload


def _round(links: DataFrame) -> DataFrame:
    """One round on links from larger to smaller nodes: every node is hung on the
    smallest of its neighbours, first its larger neighbours, then its smaller ones."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
    large = both.where("low > high").join(least, F.col("high") == F.col("node")).select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high").select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
    return small.select("link.*").where("high > low").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two integer columns, in either order; links of a node to itself and
    null ends are ignored. Returns node and component, without nodes that are
    themselves the smallest. The number of rounds grows with the logarithm of the
    longest path; each round's table is written below ``folder``.
    """
    spark = links.sparkSession
    one, two = links.columns[:2]
    links = links.select(F.greatest(one, two).cast("long").alias("high"), F.least(one, two).cast("long").alias("low")).where("high > low").distinct()
    links, count = write_and_reload(spark, links, f"{folder}/links-0")
    before, number = None, 0
    while count:
        number += 1
        links, count = write_and_reload(spark, _round(links), f"{folder}/links-{number}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
