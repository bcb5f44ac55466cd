"""Named jobs: each takes a SparkSession and the folder holding the raw tables, and returns one
DataFrame. They are thin compositions of the operators over a ``Build``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import curation, dns, lists, name_filter, publish, screen
from mailsieve.operators import ingest as ing
from mailsieve.operators.extract import (
    extract_address_domains as _x_addr,
    extract_frames as _x_frames,
    extract_hashes as _x_hashes,
    extract_html_options as _x_options,
    extract_html_rules as _x_rules,
    extract_json as _x_json,
    extract_lists as _x_lists,
)
from mailsieve.plans import outputs, run_bits
from mailsieve.plans.build import Build
from mailsieve.plans.build import shared_build as _b
from mailsieve.session import configure, fresh_dir, materialize, path_exists, stored
from mailsieve.sources.catalog import accepted_feeds
from mailsieve.sources.catalog import feed_catalog_check as _catalog_check
from mailsieve.sources.fetches import FETCH_KEY, SCAN_COLUMNS
from mailsieve.sources.plain_files import json_chunks, text_chunks, with_empty_files, write_files
from mailsieve.sources.tables import read_table, table_path
from mailsieve.streaming import jobs as streams


# Catalog and fetches ------------------------------------------------------------------------------
def feed_catalog_check(spark, folder, out_dir=None):
    """Write the accepted catalog and the rejected feeds, and return the latter with their reasons."""
    feeds = read_table(configure(spark), folder, "feeds")
    root = out_dir or fresh_dir(spark, "catalog")
    outputs.written(accepted_feeds(feeds), f"{root}/accepted")
    return outputs.written(_catalog_check(feeds), f"{root}/rejected")


def scan_feeds(spark, folder):
    return _b(spark, folder).scan.select(*SCAN_COLUMNS)


def select_sources(spark, folder, only=None, skip=()):
    return _b(spark, folder, only=only, skip=skip).scan.select(*SCAN_COLUMNS)


# Extraction ---------------------------------------------------------------------------------------
def extract_lists(spark, folder):
    return _x_lists(_b(spark, folder).fetches)


def extract_json(spark, folder):
    return _x_json(_b(spark, folder).fetches)


def extract_html_options(spark, folder):
    return _x_options(_b(spark, folder).fetches)


def extract_html_rules(spark, folder):
    return _x_rules(_b(spark, folder).fetches)


def extract_hashes(spark, folder):
    return _x_hashes(_b(spark, folder).fetches)


def extract_frames(spark, folder):
    return _x_frames(_b(spark, folder).fetches)


def extract_address_domains(spark, folder):
    return _x_addr(_b(spark, folder).fetches)


def extract_fallback(spark, folder):
    return _b(spark, folder).fallback.select(*FETCH_KEY, "candidates")


def validate_candidates(spark, folder):
    return _b(spark, folder).validated()


def match_public_suffix(spark, folder):
    return _b(spark, folder).validated().where("syntax_ok").select("domain", "suffix", "registrable").distinct()


def hash_domains(spark, folder):
    b = _b(spark, folder)
    valid = b.validated().where("is_valid").select("domain")
    policy = b.merged.where(F.col("role").isin("allow", "grey")).select("domain")
    return ing.hash_domains(valid.unionByName(policy))


def ingest_feeds(spark, folder, out_dir=None):
    """Write the entries of every run, and beside them the fetches that gave none."""
    b = _b(spark, folder)
    root = out_dir or fresh_dir(spark, "ingest")
    outputs.written(outputs.quarantine(b), f"{root}/quarantine", b.runs)
    return outputs.written(b.entries.select(*ing.ENTRY_COLUMNS), f"{root}/entries", b.runs)


# Build -------------------------------------------------------------------------------------------
def poll_convergence(spark, folder, first_only=False):
    return _b(spark, folder, first_only=first_only).polls


def source_yield(spark, folder):
    return _b(spark, folder).source_yield


def approx_source_yield(spark, folder):
    b = _b(spark, folder)
    return ing.approx_source_yield(b.counted_entries, b.scan)


def feed_health(spark, folder):
    return _b(spark, folder).health


def merge_domains(spark, folder):
    return _b(spark, folder).merged


def merge_hashes(spark, folder):
    return _b(spark, folder).hashes


def apply_allowlist(spark, folder):
    return _b(spark, folder).allowed


def apply_greylist(spark, folder, strict=False):
    b = _b(spark, folder)
    return lists.apply_greylist(b.allowed, b.merged, strict=strict)


def build_normal_list(spark, folder, only=None, skip=(), first_only=False, out_dir=None):
    b = _b(spark, folder, only=only, skip=skip, first_only=first_only)
    return outputs.write_build(b, "normal", out_dir or fresh_dir(spark, "build_normal_list"))


def build_strict_list(spark, folder, only=None, skip=(), first_only=False, out_dir=None):
    b = _b(spark, folder, only=only, skip=skip, first_only=first_only)
    return outputs.write_build(b, "strict", out_dir or fresh_dir(spark, "build_strict_list"))


def build_dedicated_strict_list(spark, folder, only=None, skip=(), first_only=False, out_dir=None):
    b = _b(spark, folder, only=only, skip=skip, first_only=first_only)
    return outputs.write_build(b, "dedicated_strict", out_dir or fresh_dir(spark, "build_dedicated_strict_list"))


def build_selected_list(spark, folder, only=None, skip=("agg_main",), first_only=True, out_dir=None):
    """Try out a selection of feeds: the normal list of these feeds alone, by default without the main aggregator
    and with one poll of each rotating feed."""
    b = _b(spark, folder, only=only, skip=skip, first_only=first_only)
    return outputs.write_build(b, "normal", out_dir or fresh_dir(spark, "build_selected_list"))


def source_map(spark, folder):
    return _b(spark, folder).source_map


def domain_sources(spark, folder):
    b = _b(spark, folder)
    return lists.domain_sources(b.source_map, b.catalog, b.normal)


def _history(b: Build, order: list[str], root: str) -> DataFrame:
    facts = lists.run_history_facts(b.merged, b.source_map)
    run_bits.merge_runs(facts, order, root)
    return run_bits.ever_listed(b.spark, root)


def ever_listed(spark, folder, history_dir=None):
    """The history of every name that a block feed has supplied, with the folder's runs merged in order."""
    b = _b(spark, folder)
    return _history(b, b.run_ids, history_dir or fresh_dir(spark, "ever_listed"))


def ever_listed_upsert(spark, folder, order=None, history_dir=None):
    """The same history with its runs merged in any ``order``, repeats included.

    By default the runs arrive latest first and then once more in order, as after a backfill.
    """
    b = _b(spark, folder)
    order = [*reversed(b.run_ids), *b.run_ids] if order is None else order
    return _history(b, order, history_dir or fresh_dir(spark, "ever_listed"))


def feed_exclusive_contribution(spark, folder):
    b = _b(spark, folder)
    return lists.feed_exclusive_contribution(b.source_map, b.normal)


def redundant_feeds(spark, folder):
    return lists.redundant_feeds(_b(spark, folder).source_map)


def policy_conflicts(spark, folder):
    b = _b(spark, folder)
    return lists.policy_conflicts(b.merged, b.source_map)


def approx_feed_distinct(spark, folder):
    """Estimated distinct names per run and block feed, straight from counted entries."""
    b = _b(spark, folder)
    return (
        b.counted_entries.where(F.col("role") == "block")
        .groupBy("run_id", "source_id")
        .agg(F.approx_count_distinct("domain", 0.01).cast("double").alias("estimate"))
    )


# DNS ---------------------------------------------------------------------------------------------
def _dns(b: Build) -> DataFrame:
    return b.table("dns_records")


def _normal_names(b: Build) -> DataFrame:
    return b.normal.where(F.col("kind") == "domain").select(F.col("value").alias("domain")).distinct()


def _latest_listed(b: Build) -> DataFrame:
    return b.latest(b.normal).where(F.col("kind") == "domain").select(F.col("value").alias("domain"))


def classify_addresses(spark, folder):
    configure(spark)
    return dns.classify_addresses(read_table(spark, folder, "dns_records"))


def mx_targets(spark, folder):
    b = _b(spark, folder)
    return dns.mx_targets(_normal_names(b), _dns(b))


def mx_verdicts(spark, folder):
    b = _b(spark, folder)
    return dns.mx_verdicts(_normal_names(b), _dns(b))


def _verified(b: Build) -> DataFrame:
    return dns.mx_verified(b.normal, dns.mx_verdicts(_normal_names(b), _dns(b)))


def build_mx_verified_list(spark, folder, out_dir=None):
    """Write the names whose mail routing passes and, beside them, those that fail."""
    root = out_dir or fresh_dir(spark, "mx_verified")
    b = _b(spark, folder)
    found = outputs.written(_verified(b), f"{root}/verdicts", b.runs)
    outputs.written(found.where("has_mx").select("run_id", "domain"), f"{root}/verified", b.runs)
    outputs.written(found.where(~F.col("has_mx")).select("run_id", "domain"), f"{root}/no_mx", b.runs)
    return found


def audit_allowlist_dns(spark, folder, strict=False):
    b = _b(spark, folder)
    return dns.audit_allowlist_dns(b.merged, _dns(b), strict=strict)


def dns_lookup_worklist(spark, folder):
    b = _b(spark, folder)
    policy = b.merged.where(F.col("role").isin("allow", "grey")).select("domain")
    return dns.dns_lookup_worklist(_normal_names(b).unionByName(policy), _dns(b))


def mx_host_concentration(spark, folder):
    b = _b(spark, folder)
    return dns.mx_host_concentration(_dns(b), _latest_listed(b))


def mx_sibling_candidates(spark, folder):
    b = _b(spark, folder)
    policy = b.latest(b.merged).where(F.col("role").isin("allow", "grey")).select("domain")
    return dns.mx_sibling_candidates(_dns(b), _latest_listed(b), policy)


def mx_operator_clusters(spark, folder):
    b = _b(spark, folder)
    return dns.mx_operator_clusters(_dns(b), _latest_listed(b))


# Snapshots and publishing ------------------------------------------------------------------------
def load_snapshot(spark, folder):
    configure(spark)
    return publish.load_snapshot(read_table(spark, folder, "published"))


def _diff(b: Build) -> DataFrame:
    published = materialize(publish.latest_published(publish.load_snapshot(b.table("published"))))
    before = publish.previous_lists(b.runs, b.list_sums, publish.bucket_sums(published))
    changed = publish.changed_buckets(b.list_sums, before)
    return publish.snapshot_diff(b.listed, publish.previous_lists(b.runs, b.listed, published), changed)


def snapshot_diff(spark, folder):
    return _diff(_b(spark, folder))


def _summary(b: Build, verified: DataFrame) -> DataFrame:
    return publish.change_summary(b.runs, b.normal, verified, _diff(b))


def change_summary(spark, folder):
    b = _b(spark, folder)
    return _summary(b, _verified(b))


def _publish_items(b: Build) -> DataFrame:
    return publish.publish_lists(b.normal, _verified(b))


def _list_groups(b: Build) -> DataFrame:
    kinds = b.spark.createDataFrame([("domains",), ("sha1",), ("mx",)], "list string")
    return b.runs.crossJoin(kinds)


def publish_text(spark, folder, out_dir=None):
    """Write each run's lists to one text file each, ``<run>/<list>.txt`` below a new folder, and return their lines."""
    b = _b(spark, folder)
    lines = materialize(publish.publish_text(_publish_items(b)))
    chunks = text_chunks(lines, F.concat_ws("/", "run_id", F.concat("list", F.lit(".txt"))))
    names = _list_groups(b).select(F.concat_ws("/", "run_id", F.concat("list", F.lit(".txt"))).alias("name"))
    write_files(with_empty_files(chunks, names), f"{out_dir or fresh_dir(spark, 'text')}/lists")
    return lines


def publish_json(spark, folder, out_dir=None):
    """Write each run's lists to one JSON file each, ``<run>/<list>.json`` below a new folder, and return the documents."""
    b = _b(spark, folder)
    items, groups = materialize(_publish_items(b)), _list_groups(b)
    name = F.concat_ws("/", "run_id", F.concat("list", F.lit(".json")))
    chunks = json_chunks(publish.publish_text(items), name, groups.select(name.alias("name")))
    write_files(chunks, f"{out_dir or fresh_dir(spark, 'json')}/lists")
    return publish.publish_json(items, groups)


def publish_source_map(spark, folder, out_dir=None):
    """Write each run's source map to one file, ``<run>/domains_source_map.txt`` below a new folder, and return its lines."""
    b = _b(spark, folder)
    lines = publish.source_map_lines(b.source_map)
    name = F.concat("run_id", F.lit("/domains_source_map.txt"))
    chunks = with_empty_files(text_chunks(lines, name), b.runs.select(name.alias("name")))
    write_files(chunks, f"{out_dir or fresh_dir(spark, 'source-map')}/lists")
    return lines


def publish_hash_ranges(spark, folder, out_dir=None):
    """Write the changed ranges of every run's hash list, ``<run>/<prefix>.txt`` below a new folder, and report all ranges."""
    b = _b(spark, folder)
    ranges = materialize(publish.hash_ranges(b.normal, b.runs))
    name = F.concat("run_id", F.lit("/"), "prefix", F.lit(".txt")).alias("name")
    chunks = ranges.where("changed").select(name, F.lit(0).cast("long").alias("nth"), F.col("content").cast("binary").alias("content"))
    write_files(chunks, f"{out_dir or fresh_dir(spark, 'hash-ranges')}/ranges")
    return ranges.select("run_id", "prefix", "items", "checksum", "changed")


def publish_run(spark, folder, force=False, out_dir=None):
    """Publish the runs that changed (or all, when forced) and whose policy feeds were sound.

    Each published run gets a new folder ``<out_dir>/<run_id>`` with its text files, their JSON twins and its change
    summary. The folder appears once all of them are complete, and is left as it is from then on. Returns the text lines
    written.
    """
    b = _b(spark, folder)
    out = out_dir or fresh_dir(spark, "published")
    verified = stored(_verified(b))
    summary = materialize(_summary(b, verified))
    gate = summary.join(b.health_by_run, "run_id").where(
        (F.col("changed") | F.lit(bool(force))) & F.col("policy_ok")
    ).select("run_id")
    due = sorted(r.run_id for r in gate.collect() if not path_exists(spark, f"{out}/{r.run_id}"))
    gate = spark.createDataFrame([(r,) for r in due], "run_id string")
    lines = publish.run_files(*[t.join(F.broadcast(gate), "run_id", "left_semi") for t in (b.normal, b.dedicated, verified, b.source_map)])
    if due:
        publish.write_runs(lines, summary.join(F.broadcast(gate), "run_id", "left_semi"), out)
    return lines


def list_size_per_run(spark, folder):
    b = _b(spark, folder)

    def sizes(lst, mode):
        return lst.groupBy("run_id").agg(
            F.count_if(F.col("kind") == "domain").alias("domains"),
            F.count_if(F.col("kind") == "sha1").alias("hashes"),
        ).withColumn("mode", F.lit(mode))

    verified = _verified(b)
    mx = verified.where("has_mx").groupBy("run_id").agg(F.count(F.lit(1)).alias("domains")).join(
        b.normal.where(F.col("kind") == "sha1").groupBy("run_id").agg(F.count(F.lit(1)).alias("hashes")),
        "run_id",
        "full_outer",
    ).withColumn("mode", F.lit("mx_verified"))
    parts = sizes(b.normal, "normal").unionByName(sizes(b.strict, "strict")).unionByName(
        sizes(b.dedicated, "dedicated_strict")
    ).unionByName(mx)
    modes = b.spark.createDataFrame([(m,) for m in ("normal", "strict", "dedicated_strict", "mx_verified")], "mode string")
    return b.runs.crossJoin(modes).join(parts, ["run_id", "mode"], "left").select(
        "run_id",
        "mode",
        F.coalesce("domains", F.lit(0)).cast("long").alias("domains"),
        F.coalesce("hashes", F.lit(0)).cast("long").alias("hashes"),
    )


# Curation ----------------------------------------------------------------------------------------
def audit_hostnames(spark, folder):
    return curation.audit_hostnames(_b(spark, folder).fetches)


def audit_services(spark, folder):
    configure(spark)
    return curation.audit_services(read_table(spark, folder, "services_raw"))


def upsert_services(spark, folder, out_dir=None):
    """Apply the queued edits to the catalog; rejected ones are written below ``out_dir`` with their reasons."""
    configure(spark)
    edits = read_table(spark, folder, "service_edits")
    outputs.written(curation.rejected_edits(edits), f"{out_dir or fresh_dir(spark, 'edits')}/rejected_edits")
    return curation.upsert_services(read_table(spark, folder, "services_raw"), edits)


class CatalogError(ValueError):
    """The audited catalog has errors."""


def curate_services(spark, folder, out_dir=None, check=False):
    """Apply queued edits, write the new catalog, audit what was written and write the errors found.

    With ``check``, any error raises CatalogError after all tables are written, so that a scheduled job fails.
    """
    out = out_dir or fresh_dir(spark, "services")
    services = outputs.written(curation.catalog_specs(upsert_services(spark, folder, out)), f"{out}/catalog")
    errors = outputs.written(curation.audit_services(services), f"{out}/errors")
    if check and not errors.isEmpty():
        raise CatalogError(f"the catalog has errors, listed in {out}/errors")
    return errors


def parse_reports(spark, folder):
    configure(spark)
    return curation.parse_reports(read_table(spark, folder, "fp_reports"))


def triage_reports(spark, folder, out_dir=None):
    """Write the triage of every report and return it."""
    b = _b(spark, folder)
    parsed = curation.parse_reports(b.table("fp_reports"))
    triaged = curation.triage_reports(parsed, b.latest(b.normal), b.latest(b.source_map), b.catalog)
    return outputs.written(triaged, out_dir or fresh_dir(spark, "triage"))


# Screening ---------------------------------------------------------------------------------------
def _signups(b: Build) -> DataFrame:
    return b.table("signups")


def _latest_normal(b: Build) -> DataFrame:
    return b.latest(b.normal).select("kind", "value")


def screen_addresses(spark, folder, out_dir=None):
    """Write the screened sign-ups and return them."""
    b = _b(spark, folder)
    screened = screen.screen_addresses(_signups(b), _latest_normal(b))
    return outputs.written(screened, out_dir or fresh_dir(spark, "screened"))


def screening_summary(spark, folder):
    b = _b(spark, folder)
    return screen.screening_summary(_signups(b), _latest_normal(b))


def top_throwaway_domains(spark, folder):
    b = _b(spark, folder)
    return screen.top_throwaway_domains(_signups(b), _latest_normal(b))


def screening_mode_impact(spark, folder):
    b = _b(spark, folder)
    verified = b.latest(_verified(b)).where("has_mx").select(F.lit("domain").alias("kind"), F.col("domain").alias("value"))
    normal = _latest_normal(b)
    mode_lists = {
        "normal": normal,
        "strict": b.latest(b.strict).select("kind", "value"),
        "dedicated_strict": b.latest(b.dedicated).select("kind", "value"),
        "mx_verified": verified.unionByName(normal.where(F.col("kind") == "sha1")),
    }
    return screen.screening_mode_impact(_signups(b), mode_lists)


def signup_domain_status(spark, folder):
    b = _b(spark, folder)
    return screen.signup_domain_status(_signups(b), _latest_normal(b), b.latest(b.merged))


def related_signup_domains(spark, folder):
    b = _b(spark, folder)
    policy = b.latest(b.merged).where(F.col("role").isin("allow", "grey"))
    return screen.related_signup_domains(_signups(b), _latest_normal(b), policy, b.rules)


def screen_signups_asof(spark, folder):
    b = _b(spark, folder)
    snap = publish.load_snapshot(b.table("published")).where(F.col("kind").isin("domain", "sha1"))
    latest_pub = snap.agg(F.max("run_id").alias("run_id"))
    fallback = snap.join(latest_pub, "run_id", "left_semi").select("run_id", "kind", "value")
    screened = screen.screen_signups_asof(_signups(b), b.runs, b.normal, fallback)
    return screened.select("signup_id", "list_run", "is_listed", "matched_by")


def approx_distinct_signup_domains(spark, folder):
    configure(spark)
    return screen.approx_distinct_signup_domains(read_table(spark, folder, "signups"))


def approx_top_signup_domains(spark, folder):
    configure(spark)
    return screen.approx_top_signup_domains(read_table(spark, folder, "signups"))


def screen_addresses_bloom(spark, folder):
    b = _b(spark, folder)
    return screen.bloom_screen(_signups(b), screen.list_parts(_latest_normal(b))[0])


def publish_name_filter(spark, folder, out_dir=None):
    """Write the compact filter of the latest list's names to the file ``names.filter`` below a new folder.

    Returns the filter's blocks as written: (block, set_bits, checksum), the checksum being the CRC-32 of its bytes.
    """
    b = _b(spark, folder)
    parts, _, places = name_filter.fitted_filter(screen.list_parts(_latest_normal(b))[0])
    chunks = materialize(name_filter.filter_chunks(parts, places, "names.filter"))
    write_files(chunks, f"{out_dir or fresh_dir(spark, 'name-filter')}/filter")
    set_bits = F.aggregate("words", F.lit(0), lambda n, w: n + F.bit_count(w))
    sums = chunks.select(F.col("nth").alias("block"), F.crc32("content").alias("checksum"))
    return parts.select("block", set_bits.alias("set_bits")).join(sums, "block")


# Streams -----------------------------------------------------------------------------------------
def _latest_parts(b: Build):
    return screen.list_parts(_latest_normal(b))


def screen_stream(spark, folder):
    """Screen sign-ups as a stream against the latest list; returns the screened sink table."""
    b = _b(spark, folder)
    names, hashes = _latest_parts(b)
    run = fresh_dir(spark, "screen_stream")
    return streams.screen_stream(
        spark, table_path(folder, "signups"), names, hashes, f"{run}/checkpoint", f"{run}/screened"
    )


def signup_rate_windows_stream(spark, folder):
    b = _b(spark, folder)
    names, hashes = _latest_parts(b)
    run = fresh_dir(spark, "signup_rates")
    return streams.signup_rate_windows_stream(
        spark, table_path(folder, "signups"), names, hashes, f"{run}/checkpoint", f"{run}/hourly"
    )


def landed_payload_stream(spark, folder):
    b = _b(spark, folder)
    run = fresh_dir(spark, "landed")
    return streams.landed_payload_stream(
        spark, table_path(folder, "payloads"), b.catalog, b.rules, f"{run}/checkpoint", f"{run}/out"
    )


def discover_stream(spark, folder):
    b = _b(spark, folder)
    run = fresh_dir(spark, "discover")
    streams.landed_payload_stream(
        spark, table_path(folder, "payloads"), b.catalog, b.rules, f"{run}/landed_checkpoint", f"{run}/landed"
    )
    return streams.discover_stream(spark, f"{run}/landed", f"{run}/checkpoint", f"{run}/events")


def discovered_names(spark, folder):
    """Batch form of the discovery result: names of kept polls with first poll and stopping poll."""
    b = _b(spark, folder)
    kept = b.polls.where("kept")
    stops = b.polls.where("stop").select("run_id", "source_id", F.col("fetch_seq").alias("stop_seq"))
    return (
        b.entries.join(kept.select(*FETCH_KEY), FETCH_KEY, "left_semi")
        .groupBy("run_id", "source_id", "domain")
        .agg(F.min("fetch_seq").alias("first_seq"))
        .join(stops, ["run_id", "source_id"], "left")
        .select("run_id", "source_id", "domain", F.col("first_seq").cast("int"), F.col("stop_seq").cast("int"))
    )
