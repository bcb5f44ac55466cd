"""Jobs over all runs that have landed, those of ``payloads_next`` included."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import curation, dns, publish, reviews, screen
from mailsieve.plans.build import Build, shared_build
from mailsieve.plans.jobs import publish_run
from mailsieve.session import fresh_dir, materialize, path_exists


def _landed(spark: SparkSession, folder: str) -> Build:
    return shared_build(spark, folder, continued=True)


def _published(b: Build) -> DataFrame:
    """The names and hashes of previously published lists."""
    snapshot = publish.load_snapshot(b.table("published"))
    return snapshot.where(F.col("kind").isin("domain", "sha1")).select("run_id", "kind", "value")


def _sound(b: Build) -> DataFrame:
    """The runs whose policy feeds all arrived."""
    return b.health_by_run.where("policy_ok").select("run_id")


def feed_health_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every required feed of a run arrived soundly, and whether its list may be published."""
    return _landed(spark, folder).health_by_run


def removal_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each name left the list, so that a feed's outage isn't taken for a real removal."""
    b = _landed(spark, folder)
    return reviews.removal_causes(b.normal, b.merged, b.source_map, b.health, b.runs)


def listing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The periods during which each name and hash was listed, from sound runs and published lists."""
    b = _landed(spark, folder)
    older = b.table("published").select("run_id").distinct().join(b.runs, "run_id", "left_anti")
    lists = b.normal.join(_sound(b), "run_id", "left_semi").select("run_id", "kind", "value").unionByName(
        _published(b).join(older, "run_id", "left_semi"))
    return reviews.listing_periods(lists, _sound(b).unionByName(older))


def recover_hash_names(spark: SparkSession, folder: str) -> DataFrame:
    """The names behind hashes that hash feeds list, looked up among all names seen anywhere."""
    b = shared_build(spark, folder)
    signups = screen.prepare_signups(b.table("signups"), dedupe=False).where(~F.col("malformed"))
    seen = {
        "feeds": b.merged.where("role = 'block'").select("domain"),
        "signups": signups.select("domain"),
        "dns": b.table("dns_records").select("name"),
        "published": _published(b).where(F.col("kind") == "domain").select("value"),
    }
    known = None
    for origin, names in seen.items():
        rows = names.toDF("name").withColumn("origin", F.lit(origin))
        known = rows if known is None else known.unionByName(rows)
    return reviews.recover_hash_names(b.latest(b.normal), known)


def greylist_review(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of the mail-service catalog that the latest greylist misses or holds without reason."""
    b = _landed(spark, folder)
    services = curation.upsert_services(b.table("services_raw"), b.table("service_edits"))
    listed = b.latest(b.normal).where(F.col("kind") == "domain").select(F.col("value").alias("domain"))
    return reviews.greylist_review(services, b.latest(b.merged).where(F.col("role") == "grey"), listed)


def recheck_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups that passed on their day although a later run lists their domain."""
    b = _landed(spark, folder)
    runs, published = _sound(b), _published(b)
    lists = b.normal.join(runs, "run_id", "left_semi")
    fallback = published.join(published.agg(F.max("run_id").alias("run_id")), "run_id", "left_semi")
    screened = screen.screen_signups_asof(b.table("signups"), runs, lists, fallback)
    return screen.recheck_signups(screened, lists, runs)


def publish_run_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the runs that are due, read their files back and compare them with the lists item by item."""
    out = out_dir or fresh_dir(spark, "published")
    lines = publish_run(spark, folder, out_dir=out)
    runs = sorted(r.run_id for r in lines.select("run_id").distinct().collect())
    if not runs:
        return publish.check_run_files(lines, lines)
    found = publish.read_run_files(spark, {r: f"{out}/{r}" for r in runs})
    return publish.check_run_files(lines, found)


RELEASE = ("run_id string, action string, base_run string, domains_added long, domains_removed long, "
           "hashes_added long, hashes_removed long, files string")


def daily_release(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Go through the runs in order and publish, leave or refuse each one's list.

    A run is compared with the list last published, by the checksums beside its files; the files are read only where
    those differ. Files go to a new folder per published run, and a record of the run is written last. A run with a
    record is never done again.
    """
    b = _landed(spark, folder)
    root = out_dir or fresh_dir(spark, "releases")
    sound = {r.run_id for r in _sound(b).collect()}
    base = materialize(publish.latest_published(publish.load_snapshot(b.table("published"))))
    base_run, base_sums = base.agg(F.max("run_id")).first()[0], publish.bucket_sums(base)
    verified = dns.mx_verified(b.normal, dns.mx_verdicts(
        b.normal.where(F.col("kind") == "domain").select(F.col("value").alias("domain")).distinct(), b.table("dns_records")))
    lines = publish.run_files(b.normal, b.dedicated, verified, b.source_map)
    kinds, signs = {"domain": "domains", "sha1": "hashes"}, ("added", "removed")
    for run_id in b.run_ids:
        record = f"{root}/records/{run_id}"
        if not path_exists(spark, f"{record}/_SUCCESS"):
            own = F.col("run_id") == run_id
            changed = publish.changed_buckets(b.list_sums.where(own), base_sums.withColumn("run_id", F.lit(run_id)))
            diff = publish.snapshot_diff(b.listed.where(own), base.withColumn("run_id", F.lit(run_id)), changed)
            counts = diff.agg(*[F.count_if((F.col("kind") == k) & (F.col("change") == s)) for k in kinds for s in signs]).first()
            action = "refused" if run_id not in sound else "published" if any(counts) else "unchanged"
            files = None
            if action == "published":
                files = f"{root}/files/{run_id}-{uuid.uuid4().hex}"
                counted = spark.createDataFrame([(run_id, *counts)], ", ".join(RELEASE.split(", ")[i] for i in (0, 3, 4, 5, 6)))
                publish.write_run_files(lines.where(own), counted, files)
                b.list_sums.where(own).write.parquet(f"{files}-sums")
            row = spark.createDataFrame([(run_id, action, base_run, *counts, files)], RELEASE)
            row.coalesce(1).write.mode("append").parquet(record)
        done = spark.read.schema(RELEASE).parquet(record).first()
        if done.action == "published":
            base_run, base = run_id, publish.bucketed(publish.read_lists(spark, run_id, done.files))
            base_sums = spark.read.schema(base_sums.schema).parquet(f"{done.files}-sums")
    return spark.read.schema(RELEASE).option("recursiveFileLookup", "true").parquet(f"{root}/records").drop("files")
