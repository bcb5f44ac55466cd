"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.skew import join_counted
from mailsieve.session import materialize


def _star(links: DataFrame, both_ways: bool, total: int) -> DataFrame:
    """Hang each node's neighbours on the smallest of them and the node: the larger neighbours when links
    are read both ways, else the smaller ones and the node itself."""
    if both_ways:
        links = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    least = links.groupBy("a").agg(F.min("b").alias("_m"), F.count(F.lit(1)).alias("_n")).withColumn("_m", F.least("a", "_m"))
    joined = join_counted(links, materialize(least), "a", total)
    if both_ways:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_m").alias("b"))
    else:
        ends = F.array(F.struct("a", F.col("_m").alias("b")), F.struct(F.col("b").alias("a"), F.col("_m").alias("b")))
        out = joined.select(F.inline(ends)).where(F.col("a") != F.col("b"))
    return materialize(out.distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); component is the smallest node of its own.

    Alternating star steps halve the depth of what remains, so a long chain needs few rounds, and the number
    of links never grows. The loop ends when a round changes nothing.
    """
    links = materialize(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    facts = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    seen = tuple(links.agg(*facts).first())
    while seen[0]:
        links = _star(_star(links, True, seen[0]), False, seen[0])
        now = tuple(links.agg(*facts).first())
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
