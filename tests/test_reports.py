"""Reports on small tables made up for the tests, with results worked out by hand."""

import datetime as dt
import hashlib

import pytest

from mailsieve.functions.suffix import suffix_rules
from mailsieve.operators import ingest, lists, publish, screen
from mailsieve.plans import jobs
from mailsieve.sources.fetches import select_sources

ENTRIES = "run_id string, source_id string, fetch_seq int, role string, domain string, mentions long"
MAP = "run_id string, source_id string, location string, domain string"
LISTS = "run_id string, kind string, value string"
SIGNUPS = "signup_id long, ts timestamp, email string, site string"


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def runs(spark, *ids):
    return spark.createDataFrame([(r,) for r in ids], "run_id string")


def signups(spark, *emails, day=1):
    return spark.createDataFrame([(i, dt.datetime(2026, 12, day, 5), e, "web") for i, e in enumerate(emails)], SIGNUPS)


def test_source_yield_counts_what_earlier_fetches_lacked(spark):
    names = {("b", 0): "yz", ("a", 0): "xy", ("p", 0): "yw", ("p", 1): "wv", ("n", 0): "xuv"}
    entries = [("r", s, q, "block", d, 2 if d == "x" else 1) for (s, q), own in names.items() for d in own] + [("r", "g", 0, "grey", "q", 1)]
    scan = [("r", "a", 0, 2, False), ("r", "b", 0, 1, False), ("r", "p", 0, 3, True), ("r", "p", 1, 3, True), ("r", "n", 0, None, False), ("r", "g", 0, 0, False)]
    scan = spark.createDataFrame(scan, "run_id string, source_id string, fetch_seq int, priority int, polled boolean")
    assert rows(ingest.source_yield(spark.createDataFrame(entries, ENTRIES), scan)) == {
        ("r", "b", 0, 2, 2), ("r", "a", 0, 3, 1), ("r", "p", 0, 2, 2), ("r", "p", 1, 2, 1), ("r", "n", 0, 4, 1)}


@pytest.mark.parametrize("size", [2, 40_000])
def test_sketched_yield_is_near_the_exact_one(spark, size):
    """Feeds hold ranges of made-up names; sketches are exact while a run has few."""
    ranges = {("b", 0): (0, 2), ("a", 0): (1, 4), ("p", 0): (0, 3), ("p", 1): (2, 4), ("n", 0): (3, 5)}
    keys = spark.createDataFrame([("r", s, q, "block", lo * size, hi * size) for (s, q), (lo, hi) in ranges.items()],
                                 "run_id string, source_id string, fetch_seq int, role string, lo int, hi int")
    entries = keys.selectExpr("run_id", "source_id", "fetch_seq", "role", "explode(transform(sequence(lo, hi - 1), i -> concat('n', i))) domain", "1L mentions")
    scan = spark.createDataFrame([("r", "a", 0, 2, False), ("r", "b", 0, 1, False), ("r", "p", 0, 3, True), ("r", "p", 1, 3, True), ("r", "n", 0, None, False)],
                                 "run_id string, source_id string, fetch_seq int, priority int, polled boolean")
    exact = {r[1:3]: (r.found, r.added) for r in ingest.source_yield(entries, scan).collect()}
    assert exact == {("b", 0): (2 * size, 2 * size), ("a", 0): (3 * size, 2 * size), ("p", 0): (3 * size, 3 * size), ("p", 1): (2 * size, size), ("n", 0): (2 * size, size)}
    found = {r[1:3]: (r.names, r.added) for r in ingest.approx_source_yield(entries, scan).collect()}
    assert found.keys() == exact.keys()
    error = 0 if size == 2 else 3 * 0.008 * 5 * size
    assert all(abs(f - e) <= error for k in exact for f, e in zip(found[k], exact[k]))


def test_feed_health_names_the_first_fault(spark):
    scan = spark.createDataFrame([("r1", "a", 0, "list", "ok", False), ("r1", "a", 1, "list", "http_error", False), ("r1", "j", 0, "json", "ok", True),
                                  ("r1", "h", 0, "sha1", "ok", False), ("r2", "a", 0, "list", "ok", False)],
                                 "run_id string, source_id string, fetch_seq int, format string, state string, optional boolean")
    catalog = spark.createDataFrame([("a", False), ("j", True), ("h", False)], "source_id string, optional boolean")
    extracted = spark.createDataFrame([("r1", "a", 0, True), ("r1", "j", 0, False), ("r2", "a", 0, True)], "run_id string, source_id string, fetch_seq int, parsed boolean")
    entries = spark.createDataFrame([("r1", "a", 0, "block", d, 3) for d in "xy"], ENTRIES)
    hashes = spark.createDataFrame([("r1", "h", 0, "1"), ("r1", "h", 0, "2"), ("r1", "h", 0, "3")], "run_id string, source_id string, fetch_seq int, sha1 string")
    assert rows(ingest.feed_health(scan, catalog, runs(spark, "r1", "r2"), extracted, entries, hashes)) == {
        ("r1", "a", 0, "ok", 2, True), ("r1", "a", 1, "http_error", 0, True), ("r1", "j", 0, "unparsed", 0, False), ("r1", "h", 0, "ok", 3, True),
        ("r2", "a", 0, "no_results", 0, True), ("r2", "j", None, "missing", 0, False), ("r2", "h", None, "missing", 0, True)}


def test_change_summary_has_a_row_for_every_run(spark):
    normal = spark.createDataFrame([("r1", "domain", "a"), ("r1", "domain", "b"), ("r1", "sha1", "1")], LISTS)
    verified = spark.createDataFrame([("r1", "a", True), ("r1", "b", False)], "run_id string, domain string, has_mx boolean")
    diff = spark.createDataFrame([("r1", "domain", "b", "added"), ("r1", "sha1", "9", "removed"), ("r1", "sha1", "8", "removed")], LISTS + ", change string")
    assert rows(publish.change_summary(runs(spark, "r1", "r2"), normal, verified, diff)) == {
        ("r1", 2, 1, 1, 1, 0, 0, 2, True), ("r2", 0, 0, 0, 0, 0, 0, 0, False)}


def test_selection_keeps_policy_feeds_unless_they_are_skipped(spark):
    feeds = spark.createDataFrame([("a", "block"), ("b", "block"), ("w", "allow"), ("g", "grey")], "source_id string, role string")
    def kept(**rule): return {r.source_id for r in select_sources(feeds, **rule).collect()}
    assert kept() == {"a", "b", "w", "g"} and kept(only="a") == {"a", "w", "g"} and kept(only="a", skip=["a", "w"]) == {"g"} and kept(only="A") == {"w", "g"}


def test_what_feeds_contribute_alone_and_repeat(spark):
    pairs = {"a": "1234", "b": "123", "c": "34", "d": "9", "e": "12"}
    smap = spark.createDataFrame([("r", s, f"at {s}", d) for s, own in pairs.items() for d in own] + [("q", "a", "at a", "1")], MAP)
    normal = spark.createDataFrame([("r", "domain", d) for d in "129"], LISTS)
    assert rows(lists.feed_exclusive_contribution(smap, normal)) == {
        ("r", "a", 4, 0, 2, 0), ("r", "b", 3, 0, 2, 0), ("r", "c", 2, 0, 0, 0), ("r", "d", 1, 1, 1, 1), ("r", "e", 2, 0, 2, 0), ("q", "a", 1, 1, 0, 0)}
    assert rows(lists.redundant_feeds(smap)) == {
        ("r", "a", 4, "b", 3, 0.75, 1.0), ("r", "b", 3, "a", 3, 1.0, 0.75), ("r", "c", 2, "a", 2, 1.0, 0.5), ("r", "d", 1, None, 0, 0.0, None),
        ("r", "e", 2, "a", 2, 1.0, 0.5), ("q", "a", 1, None, 0, 0.0, None)}
    merged = spark.createDataFrame([("r", "allow", "1"), ("r", "grey", "1"), ("r", "allow", "8"), ("r", "grey", "8"), ("r", "allow", "9"), ("q", "grey", "1")], "run_id string, role string, domain string")
    assert rows(lists.policy_conflicts(merged, smap)) == {
        ("r", "1", "allow_and_grey", 3), ("r", "8", "allow_and_grey", 0), ("r", "1", "allowed_but_fed", 3), ("r", "9", "allowed_but_fed", 1)}


def test_feeds_that_repeat_others_are_found_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(lists, "PAIRS", 40)  # so that few feeds are counted in several parts
    held = {f"f{i:02}": {n for n in range(60) if (n * 7 + i) % (i % 5 + 2) == 0 or n == 59} for i in range(20)}
    smap = spark.createDataFrame([("r", s, f"at {s}", str(n)) for s, own in held.items() for n in own], MAP)
    want = set()
    for feed, own in held.items():
        shared, other = min((-len(own & names), s) for s, names in held.items() if s != feed)
        want.add(("r", feed, len(own), other, -shared, -shared / len(own), -shared / len(held[other])))
    assert rows(lists.redundant_feeds(smap)) == want


def test_hash_ranges_put_together_give_the_list(spark):
    listed = {"r1": ["00b", "00a", "ffc 1"], "r2": ["00a", "00b", "ffd"], "r0": []}
    found = publish.hash_ranges(spark.createDataFrame([(r, "sha1", v) for r, own in listed.items() for v in own] + [("r1", "domain", "00x")], LISTS), runs(spark, *listed))
    by_run = {r: [x for x in found.orderBy("prefix").collect() if x.run_id == r] for r in listed}
    for run_id, own in listed.items():
        assert len(by_run[run_id]) == 256
        assert [x.prefix + line for x in by_run[run_id] for line in x.content.splitlines()] == sorted(own)
        assert all(x.checksum == hashlib.sha1(x.content.encode()).hexdigest() and x.items == x.content.count("\n") for x in by_run[run_id])
    changed = {r: [x.prefix for x in by_run[r] if x.changed] for r in listed}
    assert len(changed["r0"]) == 256 and changed["r1"] == ["00", "ff"] and changed["r2"] == ["ff"]


def test_signup_reports(spark):
    # made-up addresses: a.com and b.com are listed by name, h.com by hash
    table = signups(spark, "1@A.com", "2@a.com.", "3@b.com", "4@h.com", "5@good.com", "6@grey.com", "7@ok.com", "broken").unionByName(signups(spark, "1@A.com"))
    listed = [("domain", "a.com"), ("domain", "b.com"), ("sha1", hashlib.sha1(b"h.com").hexdigest())]
    lst = spark.createDataFrame(listed, "kind string, value string")
    day = dt.date(2026, 12, 1)
    assert rows(screen.top_throwaway_domains(table, lst, k=2)) == {(day, 1, "a.com", 2), (day, 2, "b.com", 1)}
    assert rows(screen.screening_mode_impact(table, {"all": lst, "none": lst.limit(0)})) == {("all", 4, 3, 4 / 7), ("none", 0, 0, 0.0)}
    merged = spark.createDataFrame([("grey", "grey.com"), ("allow", "ok.com"), ("allow", "grey.com")], "role string, domain string")
    assert {(r.domain, r.status, r.signups) for r in screen.signup_domain_status(table, lst, merged).collect()} == {
        ("a.com", "listed", 2), ("b.com", "listed", 1), ("h.com", "hash_listed", 1), ("good.com", "unknown", 1), ("grey.com", "greylisted", 1), ("ok.com", "allowlisted", 1)}


def test_related_domains_share_a_registrable_part_with_listed_names(spark):
    lines = ["// ===BEGIN ICANN DOMAINS===", "com", "co.uk", "uk", "// ===END ICANN DOMAINS==="]
    rules = suffix_rules(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    # made-up addresses
    table = signups(spark, "1@x.y.bad.com", "2@X.Y.bad.com.", "3@bad.com", "4@side.bad.com", "5@new.site.co.uk", "6@other.co.uk", "7@h.bad.com", "8@ok.bad.com",
                    "9@mü.bad.com", "10@bad.com.x", "11@z9." + "l." * 60 + "bad.com")
    lst = spark.createDataFrame([("domain", "bad.com"), ("domain", "b.bad.com"), ("domain", "old.site.co.uk"), ("sha1", hashlib.sha1(b"h.bad.com").hexdigest())],
                                "kind string, value string")
    found = rows(screen.related_signup_domains(table, lst, spark.createDataFrame([("ok.bad.com",)], "domain string"), rules))
    assert found == {("x.y.bad.com", "bad.com", 2, True, 2), ("side.bad.com", "bad.com", 2, True, 1), ("new.site.co.uk", "site.co.uk", 1, False, 1),
                     ("xn--m-eha.bad.com", "bad.com", 2, True, 1), ("z9." + "l." * 60 + "bad.com", "bad.com", 2, True, 1)}


def test_heavy_hitters_are_estimated_within_bounds(spark):
    # made-up addresses: two frequent domains among thousands of rare ones, and a second delivery of all
    emails = ["a@big.com"] * 900 + ["a@mid.com"] * 200 + ["a@low.com"] * 20 + [f"a@r{i}.com" for i in range(8000)]
    table = signups(spark, *emails, "broken")
    found = {r.domain: r.est_count for r in screen.approx_top_signup_domains(table.unionByName(table)).collect()}
    assert set(found) == {"big.com", "mid.com"} and abs(found["big.com"] - 900) < 45 and abs(found["mid.com"] - 200) < 45


def test_curation_reports_rejected_edits_and_fails_on_errors(spark, tmp_path):
    services = [(1, "b", '{"hosts": ["one.com"]}'), (2, "a", '{"hosts": ["one.com", "-bad.com"], "type": "free"}'), (3, "c", '{"hosts": ["ok.com"]} trailing')]
    spark.createDataFrame(services, "service_pos long, service string, spec string").write.parquet(str(tmp_path / "in/services_raw.parquet"))
    edits = [(1, "b", ["two.com"], None, "odd", None), (2, "b", None, None, "paid", "sms"), (3, "b", ["two.com"], None, "paid", "")]
    spark.createDataFrame(edits, "edit_seq long, service string, hosts array<string>, mx_hosts array<string>, type string, signup_verification string").write.parquet(
        str(tmp_path / "in/service_edits.parquet"))
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    wanted = {("a", "hosts", 0, "-bad.com", "invalid"), ("b", "hosts", 0, "one.com", "duplicate")}
    assert rows(jobs.curate_services(spark, folder, out)) == wanted
    read = {name: spark.read.parquet(f"{out}/{name}/rows/version=0") for name in ("rejected_edits", "errors", "catalog")}
    assert rows(read["rejected_edits"]) == {(1, "b", "bad_type"), (2, "b", "bad_verification")} and rows(read["errors"]) == wanted
    assert rows(read["catalog"].select("service_pos", "service")) == {(1, "a"), (2, "b")}
    with pytest.raises(jobs.CatalogError):
        jobs.curate_services(spark, folder, out, check=True)


def test_names_are_shuffled_once_to_see_what_feeds_contribute(spark):
    smap = spark.createDataFrame([("r", "a", "at a", "1")], MAP)
    plan = lists.feed_exclusive_contribution(smap, spark.createDataFrame([("r", "domain", "1")], LISTS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("source_id") and plan.count("LogicalRDD") == 2  # the map and the list, each read once


def test_addresses_are_cut_to_their_domains_before_repeats_are_dropped(spark):
    table = signups(spark, "1@A.com", "broken")  # made-up addresses
    plan = screen.prepare_signups(table)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Aggregate") and "email" not in plan.splitlines()[0]
