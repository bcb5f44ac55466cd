"""Mixing sources to target weights.

Tokens are summed per source, which gives each source a repetition rate: its target over its size.
Every document is then taken floor(rate) times, plus one more time if a hash of the document falls below
the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.common import attach
from mailsieve.operators.publish import ranked
from mailsieve.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: Column, key: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the row's key."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))


def weighed(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, key) of each document: its words, and a hash that decides its extra copy."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text").alias("key"))


def _targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """(source, source_size, target): the total shared by weight, each source capped at its repeats.

    What capped sources leave over is shared by weight among the others, until no source is above its cap.
    Every round reads one row of sums and caps at least one more source.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    named = totals.where(F.col("source").isNotNull()).withColumn("_all", F.lit(0))
    n_named = named.count()
    placed = ranked(named, ["_all"], "source").select("source", "source_size", (F.col("line_no") - 1).alias("place"))
    placed = placed.unionByName(
        totals.where(F.col("source").isNull()).withColumn("place", F.lit(n_named).cast("long")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    plan = materialize(placed.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    level, n_capped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) > F.col("cap")
        total, capped, kept, n = plan.agg(
            F.sum("source_size"), F.sum(F.when(over, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count_if(over)).first()
        if not total or not kept or n == n_capped:
            break
        level, n_capped = (total - capped) / kept, n
    return plan.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3,
                 draws: int = 32) -> DataFrame:
    """(source, source_size, target, rate, seed): how often each source's documents are taken.

    Sources in code-point order, null last, take the ``weights`` in turn. A source with one very long
    document can miss its target by much with a single draw. So the extra copies are summed for ``draws``
    seeds in one pass, and each source keeps the seed that comes nearest its target.
    """
    rated = materialize(_targets(sizes, weights, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    fraction = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_draw(F.lit(i), F.col("key")) < fraction, F.col("size")).otherwise(0)).alias(f"e{i}")
             for i in range(draws)]
    sums = (attach(sizes, rated.select("source", "rate"), "source", F.col("key"))
            .groupBy("source").agg(*extra).withColumnRenamed("source", "_source"))
    whole = F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[
        F.struct(F.abs(whole + F.col(f"e{i}") - F.col("target")).alias("miss"), F.lit(i).alias("seed"))
        for i in range(draws)]))["seed"]
    return materialize(rated.join(sums, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "source_size", "target", "rate", best.alias("seed")))


def with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times the mix takes the row.

    ``rows`` carries source and the key made by ``weighed``.
    """
    joined = attach(rows, rates, "source", F.col("key"))
    once = _draw(F.col("seed"), F.col("key")) < F.col("rate") - F.floor("rate")
    return joined.withColumn("copies", (F.floor("rate") + once.cast("int")).cast("int")).drop("rate", "seed")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """Emit each document as often as the mix takes it, with the columns of ``docs`` unchanged.

    Null texts have no words. A source without words has no target and is left out, since repeating it
    brings nothing nearer. Rows with equal id and text share one draw. An empty table gives an empty one.
    """
    rates = source_rates(materialize(weighed(docs)), weights, max_repeats)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "source",
                       F.xxhash64("doc_id", "text").alias("key"))
    taken = with_copies(rows, rates).where(F.col("copies") > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")
