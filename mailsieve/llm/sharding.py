"""K-d tree sharding: nodes are split at weighted medians along their widest metadata dimension.

A node that is to hold k shards is split where its left part holds k // 2 shards' worth of weight, until each
leaf has the target weight. The median comes from histograms over at most 65,536 buckets, so no node's rows
are ever gathered; only one row per node reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.session import materialize

#: Coordinates and tie hashes have so many bits; a position along a dimension is both, one after the other.
BITS = 16


def metadata_dimensions() -> dict[str, Column]:
    """Numbers that place a document: its length, its id, and hashes that keep a source or language together."""
    return {
        "length_at": F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1.0)),
        "id_at": F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0)),
        "source_at": F.xxhash64("source").cast("double"),
        "language_at": F.xxhash64("lang").cast("double"),
    }


def _scaled(rows: DataFrame, names: list[str]) -> DataFrame:
    """The dimensions as whole numbers from 0 to 2^BITS - 1 over their range in the table."""
    ends = rows.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    top = (1 << BITS) - 1
    return rows.withColumns({
        n: (F.lit(0) if not (span := (ends[f"max_{n}"] or 0) - (ends[f"min_{n}"] or 0))
            else F.floor((F.col(n) - F.lit(ends[f"min_{n}"])) * F.lit(top / span))).cast("int")
        for n in names})


def _choice(cases: dict[int, Column], otherwise: Column) -> Column:
    """The column given for the row's node."""
    return reduce(lambda out, node: F.when(F.col("_node") == node, cases[node]).otherwise(out), cases, otherwise)


def _crossings(rows: DataFrame, digit: Column, goals: dict[int, float]) -> dict[int, tuple[int, int, int]]:
    """Per node the digit at which the weight in order of digit passes the goal, the weight before that
    digit and the weight on it."""
    heap = rows.groupBy("_node", digit.alias("digit")).agg(F.sum("_weight").alias("here"))
    upto = F.sum("here").over(Window.partitionBy("_node").orderBy("digit"))
    goal = _choice({n: F.lit(float(g)) for n, g in goals.items()}, F.lit(0.0))
    found = heap.withColumn("upto", upto).where(F.col("upto") >= goal).groupBy("_node").agg(
        F.min(F.struct("digit", (F.col("upto") - F.col("here")).alias("before"), "here")).alias("at"))
    return {r["_node"]: tuple(r["at"]) for r in found.collect()}


def kd_shards(rows: DataFrame, dimensions: list[str], weight: str, shards: int, tie: Column) -> DataFrame:
    """Add ``shard``, a leaf of the tree from 0 to ``shards`` - 1.

    ``weight`` is a column of whole numbers; every leaf aims at an equal part of its sum. Rows equal along a
    dimension are told apart by the hash ``tie``, so copies of one document don't block a split. Null
    coordinates count as the lowest. With fewer rows than shards some shards stay empty.
    """
    placed = _scaled(rows, dimensions).withColumns({n: F.coalesce(F.col(n), F.lit(0)) for n in dimensions})
    placed = materialize(placed.withColumns({
        "_weight": F.col(weight), "_tie": F.pmod(tie, F.lit(1 << BITS)).cast("int"), "_node": F.lit(0)}))
    node, open_nodes = F.lit(0), {0: shards}
    while open_nodes := {n: k for n, k in open_nodes.items() if k > 1}:
        now = placed.withColumn("_node", node).where(F.col("_node").isin(*open_nodes))
        spans = {r["_node"]: r for r in now.groupBy("_node").agg(
            F.sum("_weight").alias("_total"), *[(F.max(n) - F.min(n)).alias(n) for n in dimensions]).collect()}
        goals = {n: spans[n]["_total"] * (k // 2) / k for n, k in open_nodes.items() if n in spans}
        if not goals:
            break
        axis = _choice({n: F.col(max(dimensions, key=lambda d: spans[n][d])) for n in goals}, F.lit(0))
        coarse = _crossings(now, axis, goals)
        tied = now.where(axis == _choice({n: F.lit(c[0]) for n, c in coarse.items()}, F.lit(-1)))
        fine = _crossings(tied, F.col("_tie"), {n: goals[n] - c[1] for n, c in coarse.items()})
        cut, children = {}, {}
        for n, (digit, before, _) in coarse.items():
            tie_digit, tie_before, here = fine[n]
            reached = before + tie_before
            tie_digit += goals[n] - reached >= reached + here - goals[n]  # the nearer side of the last bucket
            left = (axis < digit) | ((axis == digit) & (F.col("_tie") < int(tie_digit)))
            cut[n] = F.when(left, F.lit(n)).otherwise(F.lit(n + open_nodes[n] // 2))
            children |= {n: open_nodes[n] // 2, n + open_nodes[n] // 2: open_nodes[n] - open_nodes[n] // 2}
        placed = materialize(placed.withColumn("_node", node).withColumn("_node", _choice(cut, F.col("_node"))))
        node, open_nodes = F.col("_node"), children
    return placed.withColumnRenamed("_node", "shard").drop("_weight", "_tie", *dimensions)
