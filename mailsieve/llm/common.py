"""Joins and numbering that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A table is broadcast only after a count has shown that it has no more rows than this.
BROADCAST_ROWS = 50_000


def attach(rows: DataFrame, facts: DataFrame, key: str, spread: Column, salts: int = 64) -> DataFrame:
    """Left-join one row of ``facts`` per ``key`` (null matches null) to every row of ``rows``.

    Few facts are broadcast. Otherwise each fact is repeated once per salt and ``spread``, a hash of the
    row, picks the salt, so that a hot key's rows go to many tasks.
    """
    right = facts.withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    if facts.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(right), same, "left").drop("_key")
    right = right.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = rows.withColumn("_salt", F.pmod(spread, F.lit(salts)).cast("int"))
    return rows.join(right, same & (F.col("_salt") == F.col("_copy")), "left").drop("_key", "_copy", "_salt")


def gapless(rows: DataFrame, group: str, order: list[str], name: str, n_rows: int, part_rows: int = 500_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``name``.

    A group is dealt into parts by a hash of ``order``; each part is numbered on its own and starts where
    the parts before it end. The parts grow in number with ``n_rows``, so none grows beyond a task. Rows
    that are equal in ``order`` must be interchangeable.
    """
    parts = max(8, n_rows // part_rows)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        dealt.withColumn("_nth", F.row_number().over(within) - 1)
        .join(starts, [group, "_part"])
        .withColumn(name, (F.col("_start") + F.col("_nth")).cast("long"))
        .drop("_part", "_start", "_nth")
    )
