"""The history of supplied names, kept as one bit per run for each name and feed.

Every write is a version that covers up to 63 runs, each with a bit of its own. A run counts as the newest complete version
that covers it has it. So merging a run writes that run's names alone: its bits in older versions are masked from then on,
also when it supplies nothing now. Single runs are folded together now and then, which leaves one row per name and feed
where there was one per run. A write that was cut short changes nothing, and no file is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.session import path_exists

#: Runs in one version; the sign bit stays free.
WORD = 63

#: Versions with room for more runs that are left before they are folded together: a week of daily runs.
LOOSE = 7

Live = dict[int, dict[str, int]]


def run_places(spark: SparkSession, run_ids: list[str]) -> DataFrame:
    """(run_id, word, bit): the word and the bit in it that stand for each run. Runs are build days, so they are few."""
    places = [(run_id, nth // WORD, 1 << nth % WORD) for nth, run_id in enumerate(run_ids)]
    return spark.createDataFrame(places, "run_id string, word int, bit long")


def spread(rows: DataFrame, places: DataFrame) -> DataFrame:
    """A row with its run_id for each run that the ``bits`` of a row's ``word`` stand for."""
    return rows.join(F.broadcast(places), "word").where("bits & bit != 0").drop("word", "bits", "bit")


def live_versions(spark: SparkSession, path: str) -> Live:
    """The bit of every run in the version that it counts by. The table read has a row per merged run, so it is small."""
    if not path_exists(spark, f"{path}/runs"):
        return {}
    covered = spark.read.schema("run_id string, bit int, version int").parquet(f"{path}/runs").collect()
    newest, live = {row.run_id: row for row in sorted(covered, key=lambda row: row.version)}, {}
    for row in newest.values():
        live.setdefault(row.version, {})[row.run_id] = row.bit
    return live


def _write(rows: DataFrame, run_ids: list[str], path: str) -> None:
    """Write (domain, source_id, bits) as the newest version, where the nth bit stands for the nth run."""
    spark, version = rows.sparkSession, 0
    while path_exists(spark, f"{path}/rows/version={version}"):
        version += 1
    rows.write.option("compression", "zstd").parquet(f"{path}/rows/version={version}")
    covered = spark.createDataFrame([(r, bit) for bit, r in enumerate(run_ids)], "run_id string, bit int")
    covered.coalesce(1).write.parquet(f"{path}/runs/version={version}")  # last, as rows count only with it


def _read(spark: SparkSession, path: str, live: Live, places: dict[str, int]) -> DataFrame:
    """(version, domain, source_id, bits) of the live versions, with each run's bit moved to its place in ``places``.

    Bits of runs without a place, or that count by another version, are cleared.
    """
    moves = [(v, [(bit, places[r]) for r, bit in runs.items() if r in places]) for v, runs in live.items()]
    table = spark.createDataFrame(moves, "version int, moves array<struct<old: int, new: int>>")
    rows = spark.read.schema("domain string, source_id string, bits long, version int").option("basePath", f"{path}/rows").parquet(
        *[f"{path}/rows/version={v}" for v in live])
    moved = F.expr("aggregate(moves, 0L, (word, m) -> word | shiftleft(shiftright(bits, m.old) & 1L, m.new))")
    return rows.join(F.broadcast(table), "version").select("version", "domain", "source_id", moved.alias("bits")).where("bits != 0")


def fold(spark: SparkSession, path: str, loose: int = LOOSE) -> None:
    """Fold versions that have room for more runs together, once there are ``loose`` of them."""
    open_words = {v: runs for v, runs in live_versions(spark, path).items() if len(runs) < WORD}
    if len(open_words) < max(loose, 2):
        return
    run_ids = sorted(r for runs in open_words.values() for r in runs)
    for start in range(0, len(run_ids), WORD):
        word = run_ids[start:start + WORD]
        parts = {v: runs for v, runs in open_words.items() if not runs.keys().isdisjoint(word)}
        rows = _read(spark, path, parts, {r: bit for bit, r in enumerate(word)})
        _write(rows.groupBy("domain", "source_id").agg(F.bit_or("bits").alias("bits")), word, path)


def merge_runs(facts: DataFrame, order: list[str], path: str, loose: int = LOOSE) -> None:
    """Merge distinct (domain, run_id, source_id) facts into the history, one run of ``order`` after another.

    A run's facts replace what it contributed before, also when it has none now.
    """
    for run_id in order:
        own = facts.where(F.col("run_id") == run_id).select("domain", "source_id")
        _write(own.withColumn("bits", F.lit(1).cast("long")), [run_id], path)
        fold(facts.sparkSession, path, loose)


def ever_listed(spark: SparkSession, path: str) -> DataFrame:
    """(domain, first_run, last_run, n_runs, n_feeds) of every name in the history.

    The rows without a feed tell in which runs a name was supplied at all. Runs have their bits in order of their ids, so
    a word's lowest and highest bit give its first and last run.
    """
    live = live_versions(spark, path)
    if not live:
        return spark.createDataFrame([], "domain string, first_run string, last_run string, n_runs long, n_feeds long")
    ids = spark.createDataFrame([(v, sorted(runs)) for v, runs in live.items()], "version int, ids array<string>")
    places = {r: bit for runs in live.values() for bit, r in enumerate(sorted(runs))}
    rows = _read(spark, path, live, places).join(F.broadcast(ids), "version").withColumn("any_feed", F.col("source_id").isNull())
    first, last = F.expr("ids[bit_count((bits & -bits) - 1)]"), F.expr("ids[length(bin(bits)) - 1]")
    return rows.groupBy("domain").agg(
        F.min(F.when(F.col("any_feed"), first)).alias("first_run"),
        F.max(F.when(F.col("any_feed"), last)).alias("last_run"),
        F.sum(F.when(F.col("any_feed"), F.bit_count("bits"))).cast("long").alias("n_runs"),
        F.countDistinct("source_id").cast("long").alias("n_feeds"))
