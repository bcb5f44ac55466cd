"""Reviews over many runs: whether runs were sound, why names left the list, and when values were listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.functions.domains import domain_sha1, idna_ascii
from mailsieve.functions.text import strip_ws
from mailsieve.session import broadcast_if_small, materialize

#: What a service can ask of people who sign up; "none" makes the sign-up anonymous.
IDENTIFYING = ("email", "mobile", "payment", "other")


def sound_feeds(health: DataFrame) -> DataFrame:
    """(run_id, source_id, ok): whether at least one fetch of the feed gave results in the run."""
    return health.groupBy("run_id", "source_id").agg(F.bool_or(F.col("status") == "ok").alias("ok"))


def health_by_run(health: DataFrame, catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, required, failed, all_ok, policy_ok): required feeds, how many failed, and the policy gate.

    The gate is open when every policy feed, optional or not, is sound.
    """
    feeds = sound_feeds(health).join(catalog.select("source_id", "role", "optional"), "source_id")
    required = ~F.col("optional")
    counts = feeds.groupBy("run_id").agg(
        F.count_if(required).alias("required"),
        F.count_if(required & ~F.col("ok")).alias("failed"),
        F.bool_and(F.col("ok") | ~F.col("role").isin("allow", "grey")).alias("policy_ok"),
    )
    rows = runs.select("run_id").distinct().join(counts, "run_id", "left").fillna(0, ["required", "failed"])
    return rows.select("run_id", "required", "failed", (F.col("failed") == 0).alias("all_ok"),
                       F.coalesce("policy_ok", F.lit(True)).alias("policy_ok"))


def removal_causes(
    normal: DataFrame, merged: DataFrame, smap: DataFrame, health: DataFrame, runs: DataFrame
) -> DataFrame:
    """(run_id, domain, cause, suppliers, failed) of every name that the run before listed and this one doesn't.

    cause is the first that applies: allowlisted, greylisted, feed_failed (a feed that supplied the name has
    no sound fetch in this run), dropped.
    """
    following = F.lead("run_id").over(Window.orderBy("run_id"))  # over one row per day
    chain = runs.select("run_id").distinct().withColumn("next_run", following).where(F.col("next_run").isNotNull())

    def for_next_run(table: DataFrame) -> DataFrame:
        return table.join(F.broadcast(chain), "run_id").drop("run_id").withColumnRenamed("next_run", "run_id")

    key = ["run_id", "domain"]
    listed = normal.where(F.col("kind") == "domain").select("run_id", F.col("value").alias("domain"))
    left = materialize(for_next_run(listed).join(listed, key, "left_anti"))
    supplied = for_next_run(smap.select("run_id", "source_id", "domain")).join(broadcast_if_small(left), key, "left_semi")
    suppliers = supplied.join(sound_feeds(health), ["run_id", "source_id"], "left").groupBy(*key).agg(
        F.count(F.lit(1)).alias("suppliers"), F.count_if(~F.coalesce("ok", F.lit(False))).alias("failed"))
    policy = merged.where(F.col("role").isin("allow", "grey")).groupBy(*key).agg(F.min("role").alias("role"))
    cause = (
        F.when(F.col("role") == "allow", F.lit("allowlisted"))
        .when(F.col("role") == "grey", F.lit("greylisted"))
        .when(F.col("failed") > 0, F.lit("feed_failed"))
        .otherwise(F.lit("dropped"))
    )
    rows = left.join(suppliers, key, "left").fillna(0, ["suppliers", "failed"]).join(policy, key, "left")
    return rows.select(*key, cause.alias("cause"), "suppliers", "failed")


def listing_periods(lists: DataFrame, runs: DataFrame) -> DataFrame:
    """(kind, value, first_run, last_run, n_runs, is_open): the stretches of runs in which a value was listed.

    ``runs`` names all runs, also those with an empty list, which end every stretch.
    """
    order = runs.select("run_id").distinct().withColumn("nth", F.row_number().over(Window.orderBy("run_id")))
    last = order.agg(F.max("run_id").alias("_last"))
    earlier = F.row_number().over(Window.partitionBy("kind", "value").orderBy("nth"))
    placed = lists.select("run_id", "kind", "value").repartition("kind", "value").distinct().join(F.broadcast(order), "run_id")
    stretches = placed.withColumn("stretch", F.col("nth") - earlier).groupBy("kind", "value", "stretch").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.count(F.lit(1)).alias("n_runs"))
    return stretches.crossJoin(F.broadcast(last)).select(
        "kind", "value", "first_run", "last_run", "n_runs", (F.col("last_run") == F.col("_last")).alias("is_open"))


def recover_hash_names(lst: DataFrame, known: DataFrame) -> DataFrame:
    """(sha1, domain, seen_in) of every hash in the list that none of its names has.

    ``known`` holds names as seen, with their origin. domain is the one whose hash it is, else null.
    """
    hashes = lst.where(F.col("kind") == "sha1").select(F.col("value").alias("sha1")).distinct()
    named = lst.where(F.col("kind") == "domain").select(domain_sha1(F.col("value")).alias("sha1"))
    name = F.regexp_replace(F.lower("name"), r"\.\z", "")
    seen = known.select(name.alias("name"), "origin").distinct()
    encoded = seen.select(idna_ascii(F.col("name")).alias("domain"), "origin").where(F.col("domain").isNotNull())
    wanted = materialize(hashes.join(named, "sha1", "left_anti"))
    found = encoded.withColumn("sha1", F.sha1(F.col("domain").cast("binary"))).join(broadcast_if_small(wanted), "sha1")
    return wanted.join(found, "sha1", "left").groupBy("sha1").agg(
        F.max("domain").alias("domain"), F.array_sort(F.collect_set("origin")).alias("seen_in"))


def greylist_review(services: DataFrame, greylist: DataFrame, listed: DataFrame) -> DataFrame:
    """(service, host, finding, is_listed): hosts that the greylist misses, or holds without reason.

    It should hold the hosts of services that allow anonymous sign-up, and no hosts of services that don't.
    """
    anonymous = F.when(F.col("signup_verification") == "none", True).when(
        F.col("signup_verification").isin(*IDENTIFYING), False)
    hosts = services.select("service", anonymous.alias("anonymous"), F.explode("hosts").alias("host")).where(
        F.col("anonymous").isNotNull()).withColumn("host", F.lower(strip_ws(F.col("host")))).distinct()
    grey, block = (t.select(F.col("domain").alias("host")).distinct().withColumn(n, F.lit(True))
                   for t, n in ((greylist, "grey"), (listed, "listed")))
    judged = hosts.join(grey, "host", "left").where(F.col("anonymous") == F.col("grey").isNull())
    return judged.join(block, "host", "left").select(
        "service", "host", F.when(F.col("anonymous"), F.lit("missing")).otherwise(F.lit("unfounded")).alias("finding"),
        F.col("listed").isNotNull().alias("is_listed"))
