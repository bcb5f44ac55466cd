"""Screening sign-ups against a published list, and the reports built on the verdicts.

Sign-ups are the largest table and one provider's domain can carry a large share of all rows, so
verdicts are computed once per distinct domain (partial aggregation absorbs the hot domain) and the
reports aggregate sign-ups per (group, domain) before they meet the verdicts. Only the per-sign-up
screen joins rows back to verdicts; that join is on a domain key and AQE splits a skewed partition.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.functions.domains import address_parts, any_domain_sha1, idna_ascii
from mailsieve.functions.suffix import with_public_suffix
from mailsieve.operators.name_filter import fitted_filter, maybe_listed
from mailsieve.session import materialize


def prepare_signups(signups: DataFrame, dedupe: bool = True, keep: tuple[str, ...] = ("ts", "site")) -> DataFrame:
    """signup_id, the columns ``keep``, malformed, domain; repeated deliveries (identical rows) collapsed.

    Rows equal in signup_id are identical copies, so a distinct over the used columns removes them
    with a hash aggregate and map-side partial aggregation. Only the domain of an address is shuffled.
    """
    malformed, domain = address_parts(F.col("email"))
    used = signups.select("signup_id", *keep, malformed.alias("malformed"), domain.alias("domain"))
    return used.distinct() if dedupe else used


def domain_verdicts(domains: DataFrame, names: DataFrame, hashes: DataFrame) -> DataFrame:
    """(domain, matched_by) for the distinct domains that a list matches by name or by hash."""
    d = domains.select("domain").where(F.col("domain").isNotNull()).distinct()
    by_name = names.select("domain", F.lit(True).alias("_name")).distinct()
    by_hash = hashes.select(F.col("sha1").alias("_sha1"), F.lit(True).alias("_hash")).distinct()
    # d holds distinct domains, so the hash expression runs once per domain, not once per sign-up.
    v = d.join(by_name, "domain", "left").withColumn("_sha1", any_domain_sha1(F.col("domain"))).join(
        by_hash, "_sha1", "left"
    )
    matched = F.when(F.col("_name"), F.lit("name")).when(F.col("_hash"), F.lit("hash"))
    return v.select("domain", matched.alias("matched_by")).where(F.col("matched_by").isNotNull())


def list_parts(lst: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(names, hashes) of a (kind, value) list."""
    names = lst.where(F.col("kind") == "domain").select(F.col("value").alias("domain"))
    hashes = lst.where(F.col("kind") == "sha1").select(F.col("value").alias("sha1"))
    return names, hashes


# A domain holding more than 1/HOT_SHARE of the rows is hot; there can be at most HOT_SHARE of them.
HOT_SHARE = 1000


def hot_keys(counts: DataFrame, *key: str, n: str = "n") -> DataFrame:
    """Keys holding more than 1/HOT_SHARE of all rows; at most HOT_SHARE rows, so safe to broadcast."""
    total = counts.agg(F.sum(n).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).where(F.col(n) * HOT_SHARE > F.col("_total")).select(*key)


def skew_split_left_join(big: DataFrame, small: DataFrame, key: str | list[str], hot: DataFrame) -> DataFrame:
    """Left join of ``big`` to ``small`` on ``key`` with hot keys split off.

    Rows of hot keys meet a broadcast of the matching ``small`` rows (bounded by the hot-key count)
    without a shuffle, so no single task receives a hot key's rows; the rest use a shuffle join. Rows
    without a key match nothing and take no part in it.
    """
    hot_b = F.broadcast(hot)
    known = reduce(and_, [F.col(k).isNotNull() for k in ([key] if isinstance(key, str) else key)])
    hot_rows = big.join(hot_b, key, "left_semi").join(F.broadcast(small.join(hot_b, key, "left_semi")), key, "left")
    cold_rows = big.where(known).join(hot_b, key, "left_anti").join(small, key, "left")
    return hot_rows.unionByName(cold_rows).unionByName(big.where(~known), allowMissingColumns=True)


def with_verdicts(prepared: DataFrame, names: DataFrame, hashes: DataFrame) -> DataFrame:
    """Add is_listed and matched_by to prepared sign-ups, both null for malformed addresses.

    The sign-ups are read several times, so they should come from a written table.
    """
    counts = prepared.where(F.col("domain").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    v = domain_verdicts(counts, names, hashes)
    j = skew_split_left_join(prepared, v, "domain", hot_keys(counts, "domain"))
    return j.withColumn("is_listed", F.when(~F.col("malformed"), F.col("matched_by").isNotNull()))


def screen_addresses(signups: DataFrame, lst: DataFrame) -> DataFrame:
    """(signup_id, domain, is_listed, matched_by) against one list.

    The deduplicated sign-ups feed the domain counts and both sides of the hot-key split, so they
    are written once rather than deduplicated (one shuffle each) three times.
    """
    p = materialize(prepare_signups(signups))
    return with_verdicts(p, *list_parts(lst)).select("signup_id", "domain", "is_listed", "matched_by")


def _day_site_domain_counts(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy(F.to_date("ts").alias("day"), "site", "malformed", "domain").agg(
        F.count(F.lit(1)).alias("n")
    )


def screening_summary(signups: DataFrame, lst: DataFrame) -> DataFrame:
    """(day, site, total, listed, real, malformed) per UTC day and site."""
    p = prepare_signups(signups)
    names, hashes = list_parts(lst)
    counts = _day_site_domain_counts(p)
    v = domain_verdicts(counts, names, hashes)
    j = counts.join(v, "domain", "left").withColumn("_listed", F.col("matched_by").isNotNull())
    return j.groupBy("day", "site").agg(
        F.sum("n").cast("long").alias("total"),
        F.sum(F.when(~F.col("malformed") & F.col("_listed"), F.col("n")).otherwise(0)).cast("long").alias("listed"),
        F.sum(F.when(~F.col("malformed") & ~F.col("_listed"), F.col("n")).otherwise(0)).cast("long").alias("real"),
        F.sum(F.when(F.col("malformed"), F.col("n")).otherwise(0)).cast("long").alias("malformed"),
    )


def top_throwaway_domains(signups: DataFrame, lst: DataFrame, k: int = 20) -> DataFrame:
    """(day, rank, domain, signups): the k listed domains with the most sign-ups per UTC day.

    The rank filter lets Spark insert a partial per-partition top-k before the shuffle, so each day
    sends at most k rows per partition to its final ranking.
    """
    p = prepare_signups(signups).where(~F.col("malformed"))
    names, hashes = list_parts(lst)
    per = p.groupBy(F.to_date("ts").alias("day"), "domain").agg(F.count(F.lit(1)).alias("signups"))
    listed = per.join(domain_verdicts(per, names, hashes), "domain", "left_semi")
    w = Window.partitionBy("day").orderBy(F.col("signups").desc(), F.col("domain").asc())
    return (
        listed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "domain", F.col("signups").cast("long"))
    )


def screening_mode_impact(signups: DataFrame, mode_lists: dict[str, DataFrame]) -> DataFrame:
    """(mode, flagged, by_name, share) of well-formed sign-ups each mode's list would flag."""
    p = prepare_signups(signups).where(~F.col("malformed"))
    per = p.groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("well_formed"))
    rows = None
    for mode, lst in mode_lists.items():
        names, hashes = list_parts(lst)
        v = domain_verdicts(per, names, hashes)
        r = per.join(v, "domain").agg(
            F.sum("n").alias("flagged"),
            F.sum(F.when(F.col("matched_by") == "name", F.col("n")).otherwise(0)).alias("by_name"),
        ).withColumn("mode", F.lit(mode))
        rows = r if rows is None else rows.unionByName(r)
    return rows.crossJoin(total).select(
        "mode",
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        F.coalesce("by_name", F.lit(0)).cast("long").alias("by_name"),
        (F.coalesce("flagged", F.lit(0)) / F.col("well_formed")).alias("share"),
    )


def signup_domain_status(signups: DataFrame, lst: DataFrame, merged_latest: DataFrame) -> DataFrame:
    """(domain, status, signups, first_ts, last_ts) for every domain of well-formed sign-ups."""
    p = prepare_signups(signups).where(~F.col("malformed"))
    per = p.groupBy("domain").agg(
        F.count(F.lit(1)).alias("signups"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    names, hashes = list_parts(lst)
    v = domain_verdicts(per, names, hashes)
    grey = merged_latest.where(F.col("role") == "grey").select("domain", F.lit(True).alias("_grey")).distinct()
    allow = merged_latest.where(F.col("role") == "allow").select("domain", F.lit(True).alias("_allow")).distinct()
    j = per.join(v, "domain", "left").join(grey, "domain", "left").join(allow, "domain", "left")
    status = (
        F.when(F.col("matched_by") == "name", F.lit("listed"))
        .when(F.col("matched_by") == "hash", F.lit("hash_listed"))
        .when(F.col("_grey"), F.lit("greylisted"))
        .when(F.col("_allow"), F.lit("allowlisted"))
        .otherwise(F.lit("unknown"))
    )
    return j.select("domain", status.alias("status"), F.col("signups").cast("long"), "first_ts", "last_ts")


def related_signup_domains(signups: DataFrame, lst: DataFrame, policy: DataFrame, rules: DataFrame) -> DataFrame:
    """(domain, registrable, listed_names, under_listed, signups): unlisted sign-up domains whose registrable part is
    also that of listed names.

    under_listed tells that a listed name is a parent of the domain. ``policy`` holds the names that are never listed.
    """
    names, hashes = list_parts(lst)
    counts = prepare_signups(signups).where(~F.col("malformed")).groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    seen = materialize(counts.groupBy(idna_ascii(F.col("domain")).alias("domain")).agg(F.sum("n").cast("long").alias("signups")).where(
        "domain IS NOT NULL"))
    unlisted = seen.join(domain_verdicts(seen, names, hashes), "domain", "left_anti").join(policy.select("domain"), "domain", "left_anti")
    listed = names.distinct()
    sites = with_public_suffix(listed, rules).where("registrable IS NOT NULL").groupBy("registrable").agg(F.count(F.lit(1)).alias("listed_names"))
    related = materialize(with_public_suffix(unlisted, rules).drop("suffix").join(sites, "registrable"))
    # a parent can't have more labels than the longest listed name
    labels = F.size(F.split("domain", r"\."))
    deepest = listed.agg(F.max(labels)).first()[0] or 0
    tails = F.transform(F.sequence(F.lit(1), F.least(labels - 1, F.lit(deepest))), lambda i: F.call_function("substring_index", "domain", F.lit("."), -i))
    under = related.select(F.col("domain").alias("child"), F.explode(tails).alias("domain")).join(listed, "domain", "left_semi")
    under = under.select(F.col("child").alias("domain"), F.lit(True).alias("_under")).distinct()
    return related.join(under, "domain", "left").select(
        "domain", "registrable", "listed_names", F.coalesce("_under", F.lit(False)).alias("under_listed"), "signups")


def screen_signups_asof(
    signups: DataFrame, runs: DataFrame, run_lists: DataFrame, fallback_lists: DataFrame
) -> DataFrame:
    """(signup_id, day, domain, list_run, is_listed, matched_by) against the list in force on each sign-up's day.

    ``runs`` holds the run_id of every build, those with an empty list included, and run_lists
    (run_id, kind, value) their lists. The list in force on a day is the greatest run_id not after it;
    days before every build use fallback_lists, the latest published run. A published run can have the
    id of a build, so the two kinds of list are told apart by ``_built``.
    """
    p = materialize(prepare_signups(signups.withColumn("day", F.to_date("ts")), keep=("day",)))
    days = p.select("day").distinct().withColumn("rid", F.lit(None).cast("string"))
    timeline = days.unionByName(runs.select(F.to_date("run_id").alias("day"), F.col("run_id").alias("rid")).distinct())
    # Days and runs are few. A day comes after its own run, so that it sees it.
    upto = Window.orderBy("day", F.col("rid").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    mapping = (
        timeline.withColumn("in_force", F.max("rid").over(upto))
        .where(F.col("rid").isNull())
        .crossJoin(fallback_lists.agg(F.max("run_id").alias("pub_run")))
        .select("day", F.coalesce("in_force", "pub_run").alias("list_run"), F.col("in_force").isNotNull().alias("_built"))
    )
    lists = run_lists.select("run_id", "kind", "value", F.lit(True).alias("_built")).unionByName(
        fallback_lists.select("run_id", "kind", "value", F.lit(False).alias("_built"))
    ).withColumnRenamed("run_id", "list_run")
    with_run = p.withColumn("_day", F.coalesce("day", F.lit("0001-01-01").cast("date"))).join(
        F.broadcast(mapping.withColumn("_day", F.coalesce("day", F.lit("0001-01-01").cast("date"))).drop("day")), "_day"
    )
    key = ["list_run", "_built", "domain"]
    pairs = with_run.where(~F.col("malformed")).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    names = lists.where(F.col("kind") == "domain").withColumnRenamed("value", "domain").select(*key, F.lit(True).alias("_n"))
    hashes = lists.where(F.col("kind") == "sha1").select(
        "list_run", "_built", F.col("value").alias("_sha1"), F.lit(True).alias("_h"))
    v = (
        pairs.join(names.distinct(), key, "left")
        .withColumn("_sha1", any_domain_sha1(F.col("domain")))
        .join(hashes.distinct(), ["list_run", "_built", "_sha1"], "left")
        .select(*key, F.when(F.col("_n"), F.lit("name")).when(F.col("_h"), F.lit("hash")).alias("matched_by"))
        .where(F.col("matched_by").isNotNull())
    )
    j = skew_split_left_join(with_run, v, key, hot_keys(pairs, *key))
    is_listed = F.when(~F.col("malformed"), F.col("matched_by").isNotNull())
    return j.select("signup_id", "day", "domain", "list_run", is_listed.alias("is_listed"), "matched_by")


def recheck_signups(screened: DataFrame, run_lists: DataFrame, runs: DataFrame) -> DataFrame:
    """Sign-ups that passed on their day although a later run lists their domain.

    ``screened`` comes from ``screen_signups_asof``; ``runs`` and ``run_lists`` are the runs to check against.
    found_run is the first later run with the domain, still_listed tells whether the last run has it too.
    A domain's matches are one array with at most an entry per run.
    """
    passed = materialize(screened.where(~F.col("is_listed")).select("signup_id", "day", "domain", "list_run"))
    counts = materialize(passed.groupBy("domain").agg(F.count(F.lit(1)).alias("n")))
    names = run_lists.where(F.col("kind") == "domain").select("run_id", F.col("value").alias("domain"))
    hashes = run_lists.where(F.col("kind") == "sha1").select("run_id", F.col("value").alias("sha1"))
    hashed = counts.select("domain", any_domain_sha1(F.col("domain")).alias("sha1"))
    matches = (
        names.join(counts, "domain", "left_semi").select("domain", "run_id", F.lit(0).alias("by_hash"))
        .unionByName(hashed.join(hashes, "sha1").select("domain", "run_id", F.lit(1).alias("by_hash")))
        .groupBy("domain", "run_id").agg(F.min("by_hash").alias("by_hash"))
    )
    hits = matches.groupBy("domain").agg(F.sort_array(F.collect_list(F.struct("run_id", "by_hash"))).alias("hits"))
    joined = skew_split_left_join(passed, hits, "domain", hot_keys(counts, "domain"))
    later = joined.withColumn("later", F.filter("hits", lambda h: F.to_date(h["run_id"]) > F.col("day")))
    found = F.get("later", F.lit(0))
    last = F.broadcast(runs.agg(F.max("run_id").alias("_last")))
    return later.where(F.size("later") > 0).crossJoin(last).select(
        "signup_id", "domain", "list_run", found["run_id"].alias("found_run"),
        F.when(found["by_hash"] == 1, F.lit("hash")).otherwise(F.lit("name")).alias("matched_by"),
        (F.element_at("later", -1)["run_id"] == F.col("_last")).alias("still_listed"))


def approx_distinct_signup_domains(signups: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(day, estimate): HyperLogLog++ estimate of distinct well-formed sign-up domains per day.

    Repeated deliveries carry the same domain, so no deduplication is needed.
    """
    p = prepare_signups(signups, dedupe=False).where(~F.col("malformed"))
    return p.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("domain", rsd).cast("double").alias("estimate")
    )


#: Domains that a day's sketch of frequent ones tracks at once.
TRACKED = 10_000


def approx_top_signup_domains(signups: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """(day, domain, est_count): per-day heavy hitters among distinct well-formed sign-ups.

    A sketch of the most frequent domains counts each day in bounded memory; its error is below 0.1 % of the day's
    sign-ups. Domains that it puts above ``threshold`` of them are reported.
    """
    p = prepare_signups(signups).where(~F.col("malformed"))
    top = F.expr(f"approx_top_k(domain, {math.ceil(2 / threshold)}, {TRACKED})")
    days = p.groupBy(F.to_date("ts").alias("day")).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return days.select("day", "total", F.inline("top").alias("domain", "n")).where(F.col("n") > F.col("total") * threshold).select(
        "day", "domain", F.col("n").cast("double").alias("est_count"))


def bloom_screen(signups: DataFrame, names: DataFrame, fp_rate: float = 0.002) -> DataFrame:
    """(signup_id, maybe_listed) from a compact filter of the listed names: no false negatives.

    maybe_listed is null for malformed addresses.
    """
    parts, blocks, places = fitted_filter(names, fp_rate)
    p = materialize(prepare_signups(signups))
    d = p.where(~F.col("malformed")).groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    hits = maybe_listed(d.select("domain"), parts, blocks, places).withColumn("maybe", F.lit(True))
    return skew_split_left_join(p, hits, "domain", hot_keys(d, "domain")).select(
        "signup_id", F.when(~F.col("malformed"), F.coalesce("maybe", F.lit(False))).alias("maybe_listed")
    )
