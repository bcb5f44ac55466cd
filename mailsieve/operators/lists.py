"""Set operations that form the lists: B, W, G, hashes, policy, build modes and provenance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.functions.domains import domain_sha1
from mailsieve.functions.shipping import ship_by_value
from mailsieve.session import materialize

ship_by_value(__name__)

LIST_COLUMNS = ["run_id", "kind", "value"]


def merge_domains(counted_entries: DataFrame) -> DataFrame:
    """(run_id, role, domain): B, W and G of each run; one mention by one feed suffices."""
    return counted_entries.select("run_id", "role", "domain").distinct()


def role_names(merged: DataFrame, role: str) -> DataFrame:
    return merged.where(F.col("role") == role).select("run_id", "domain")


def name_hashes(names: DataFrame) -> DataFrame:
    """(run_id, sha1) of names, leaving out names that cannot be encoded."""
    return (
        names.select("run_id", domain_sha1(F.col("domain")).alias("sha1"))
        .where(F.col("sha1").isNotNull())
    )


def merge_hashes(merged: DataFrame, hash_entries: DataFrame) -> DataFrame:
    """(run_id, sha1): h(B) union the hash entries of usable block hash-feed fetches."""
    feed = hash_entries.where(F.col("role") == "block").select("run_id", "sha1")
    return name_hashes(role_names(merged, "block")).unionByName(feed).distinct()


def _as_list(names: DataFrame, hashes: DataFrame) -> DataFrame:
    return names.select("run_id", F.lit("domain").alias("kind"), F.col("domain").alias("value")).unionByName(
        hashes.select("run_id", F.lit("sha1").alias("kind"), F.col("sha1").alias("value"))
    )


def _subtract(lst: DataFrame, merged: DataFrame, role: str) -> DataFrame:
    names = role_names(merged, role)
    drop = _as_list(names, name_hashes(names))
    return lst.join(drop, LIST_COLUMNS, "left_anti")


def apply_allowlist(merged: DataFrame, hashes: DataFrame) -> DataFrame:
    """B - W and (h(B) union F) - h(W), per run, by exact match (subdomains of W stay)."""
    lst = _as_list(role_names(merged, "block"), hashes)
    return _subtract(lst, merged, "allow")


def apply_greylist(allowed: DataFrame, merged: DataFrame, strict: bool = False) -> DataFrame:
    """Drop G and h(G) after the allowlist, unless strict, where the rows pass unchanged."""
    if strict:
        return allowed
    return _subtract(allowed, merged, "grey")


def dedicated_strict(normal: DataFrame, merged: DataFrame) -> DataFrame:
    """The normal list plus every G name of the run and its hash, even when in W or in no feed."""
    g = role_names(merged, "grey")
    return normal.unionByName(_as_list(g, name_hashes(g))).distinct()


def domain_sources(smap: DataFrame, catalog: DataFrame, normal: DataFrame) -> DataFrame:
    """Per (run_id, domain): the sorted distinct locations of the block feeds that supplied it,
    their number, whether any is managed, and whether the name is on the run's normal list.

    A name is supplied by at most every feed of the catalog, so each group is bounded by the catalog.
    """
    listed = normal.where(F.col("kind") == "domain").select(
        "run_id", F.col("value").alias("domain"), F.lit(True).alias("listed")
    )
    return (
        smap.join(catalog.select("source_id", "managed"), "source_id")
        .groupBy("run_id", "domain")
        .agg(
            F.sort_array(F.collect_set("location")).alias("locations"),
            F.bool_or("managed").alias("managed"),
        )
        .withColumn("n_feeds", F.size("locations").cast("long"))
        .join(listed, ["run_id", "domain"], "left")
        .select(
            "run_id",
            "domain",
            "locations",
            "n_feeds",
            "managed",
            F.coalesce("listed", F.lit(False)).alias("listed"),
        )
    )


def ever_listed(merged: DataFrame, smap: DataFrame) -> DataFrame:
    """Every B name of any run with its first and last run, run count and distinct feed count."""
    b = role_names(merged, "block")
    runs = b.groupBy("domain").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.countDistinct("run_id").alias("n_runs"),
    )
    feeds = smap.groupBy("domain").agg(F.countDistinct("source_id").alias("n_feeds"))
    return runs.join(feeds, "domain", "left").select(
        "domain",
        "first_run",
        "last_run",
        F.col("n_runs").cast("long"),
        F.coalesce("n_feeds", F.lit(0)).cast("long").alias("n_feeds"),
    )


def feed_exclusive_contribution(smap: DataFrame, normal: DataFrame) -> DataFrame:
    """Per run and block feed: distinct names, names no other feed supplied, and how many are listed.

    Each name is one row with the feeds that supply it, at most every feed of the catalog.
    """
    listed = normal.where(F.col("kind") == "domain").select(
        "run_id", F.col("value").alias("domain"), F.lit(True).alias("listed")
    )
    per_name = smap.groupBy("run_id", "domain").agg(F.collect_set("source_id").alias("feeds"))
    rows = per_name.join(listed, ["run_id", "domain"], "left").select(
        "run_id",
        F.explode("feeds").alias("source_id"),
        (F.size("feeds") == 1).alias("exclusive"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
    return rows.groupBy("run_id", "source_id").agg(
        F.count(F.lit(1)).alias("distinct_domains"),
        F.count_if("exclusive").alias("exclusive"),
        F.count_if("listed").alias("listed"),
        F.count_if(F.col("exclusive") & F.col("listed")).alias("exclusive_listed"),
    )


#: Pairs of feeds whose shared names one task counts at once: 128 MB.
PAIRS = 1 << 24


def _shared_names(feeds: int, parts: int):
    """A function that counts the names that each feed of a part shares with every feed, and keeps its best match.

    Feeds are numbers in the order of their ids, and the feeds of part p are p, p + parts, p + 2 * parts and so on.
    """
    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_id, part = (k.as_py() for k in key)
        own = np.arange(part, feeds, parts)
        shared = np.zeros((len(own), feeds), np.int64)
        for batch in batches:
            sets = batch.column("feeds")
            flat, ends = sets.flatten().to_numpy(), np.cumsum(sets.value_lengths().to_numpy())
            starts = np.concatenate([[0], ends[:-1]])
            at = np.flatnonzero(flat % parts == part)
            row = np.searchsorted(ends, at, "right")
            sizes = (ends - starts)[row]
            upto = np.cumsum(sizes)
            first = 0
            while first < len(at):  # a few million pairs at a time
                last = max(first + 1, int(np.searchsorted(upto, upto[first] + (1 << 22))))
                n = sizes[first:last]
                others = np.arange(n.sum()) + np.repeat(starts[row[first:last]] - (np.cumsum(n) - n), n)
                np.add.at(shared.reshape(-1), np.repeat(flat[at[first:last]] // parts * feeds, n) + flat[others], 1)
                first = last
        nth = np.arange(len(own))
        domains = shared[nth, own]
        shared[nth, own] = 0
        best = shared.argmax(axis=1)  # the first of equals
        table = pa.table({"run_id": pa.array([run_id] * len(own), pa.string()), "feed": own, "domains": domains, "best": best,
                          "shared": shared[nth, best]}).filter(pa.array(domains > 0))
        yield from table.to_batches()

    return count


def redundant_feeds(smap: DataFrame) -> DataFrame:
    """Per run and block feed the other feed that shares most of its names, to find feeds that only repeat others.

    Each name is one row with the feeds that supply it. Pairs of feeds are counted where these rows are read, a part of the
    feeds per task, so no pair is ever a row of its own, however many feeds share a name.
    """
    in_order = F.row_number().over(Window.orderBy("source_id")) - 1  # over one row per feed
    numbers = materialize(smap.select("source_id").distinct().select("source_id", in_order.cast("long").alias("feed")))
    feeds = numbers.count()
    parts = max(1, -(-feeds * feeds // PAIRS))
    sets = smap.join(F.broadcast(numbers), "source_id").groupBy("run_id", "domain").agg(F.collect_set("feed").alias("feeds"))
    dealt = sets.select("run_id", F.explode(F.array_distinct(F.transform("feeds", lambda f: f % parts))).alias("part"), "feeds")
    found = materialize(dealt.groupBy("run_id", "part").applyInArrow(
        _shared_names(feeds, parts), "run_id string, feed long, domains long, best long, shared long"))
    others = found.select("run_id", F.col("feed").alias("best"), F.col("domains").alias("_others"))
    other_names = numbers.select(F.col("source_id").alias("best_other"), F.col("feed").alias("best"))
    best = F.when(F.col("shared") > 0, F.col("best"))
    return found.withColumn("best", best).join(numbers, "feed").join(other_names, "best", "left").join(others, ["run_id", "best"], "left").select(
        "run_id", "source_id", "domains", "best_other", "shared", (F.col("shared") / F.col("domains")).alias("share"),
        (F.col("shared") / F.col("_others")).alias("other_share"))


def policy_conflicts(merged: DataFrame, smap: DataFrame) -> DataFrame:
    """Names allowed and greylisted at once, and allowed names block feeds supplied, per run."""
    w = role_names(merged, "allow")
    g = role_names(merged, "grey")
    fed = smap.groupBy("run_id", "domain").agg(F.countDistinct("source_id").alias("n_feeds"))
    both = w.join(g, ["run_id", "domain"], "left_semi").withColumn("kind", F.lit("allow_and_grey"))
    allowed_fed = w.join(fed, ["run_id", "domain"], "left_semi").withColumn("kind", F.lit("allowed_but_fed"))
    return (
        both.unionByName(allowed_fed)
        .join(fed, ["run_id", "domain"], "left")
        .select("run_id", "domain", "kind", F.coalesce("n_feeds", F.lit(0)).cast("long").alias("n_feeds"))
    )


HISTORY_COLUMNS = ["domain", "run_id", "source_id"]


def run_history_facts(merged: DataFrame, smap: DataFrame) -> DataFrame:
    """(domain, run_id, source_id) facts of runs: one row per block feed that supplied a B name,
    and a row with a null source_id for every B name, so runs without provenance still count."""
    b = role_names(merged, "block").select("domain", "run_id", F.lit(None).cast("string").alias("source_id"))
    return b.unionByName(smap.select(*HISTORY_COLUMNS))
