"""Reviews over many runs, on small tables made up for the tests, and the release files read back."""

import datetime as dt
import hashlib

from mailsieve.operators import reviews, screen
from mailsieve.plans import history, jobs

HEALTH = "run_id string, source_id string, status string"
CATALOG = "source_id string, role string, optional boolean"
LISTS = "run_id string, kind string, value string"


def sha1(name):
    return hashlib.sha1(name.encode()).hexdigest()


def rows(df):
    return {tuple(r) for r in df.collect()}


def runs(spark, *ids):
    return spark.createDataFrame([(r,) for r in ids], "run_id string")


def test_health_by_run(spark):
    catalog = spark.createDataFrame([("a", "block", False), ("b", "block", True), ("w", "allow", True)], CATALOG)
    health = spark.createDataFrame([
        ("r1", "a", "ok"), ("r1", "a", "empty"), ("r1", "b", "missing"), ("r1", "w", "ok"),
        ("r2", "a", "missing"), ("r2", "b", "ok"), ("r2", "w", "empty")], HEALTH)
    assert rows(reviews.health_by_run(health, catalog, runs(spark, "r1", "r2"))) == {
        ("r1", 1, 0, True, True), ("r2", 1, 1, False, False)}


def test_removal_causes(spark):
    gone = ["allowed", "grey", "outage", "dropped"]
    normal = spark.createDataFrame([("r1", "domain", d) for d in [*gone, "kept"]] + [
        ("r1", "sha1", "hash"), ("r2", "domain", "kept")], LISTS)
    merged = spark.createDataFrame([("r2", "allow", "allowed"), ("r2", "grey", "allowed"), ("r2", "grey", "grey"),
                                    ("r1", "allow", "dropped")], "run_id string, role string, domain string")
    smap = spark.createDataFrame([("r1", "a", d) for d in gone] + [("r1", "b", "outage")],
                                 "run_id string, source_id string, domain string")
    health = spark.createDataFrame([("r2", "a", "ok"), ("r2", "b", "http_error")], HEALTH)
    assert rows(reviews.removal_causes(normal, merged, smap, health, runs(spark, "r1", "r2"))) == {
        ("r2", "allowed", "allowlisted", 1, 0), ("r2", "grey", "greylisted", 1, 0),
        ("r2", "outage", "feed_failed", 2, 1), ("r2", "dropped", "dropped", 1, 0)}


def test_listing_periods_end_at_empty_runs(spark):
    lists = spark.createDataFrame([(r, "domain", "a") for r in ("r1", "r2", "r4")] + [("r4", "sha1", "a")], LISTS)
    assert rows(reviews.listing_periods(lists, runs(spark, "r1", "r2", "r3", "r4"))) == {
        ("domain", "a", "r1", "r2", 2, False), ("domain", "a", "r4", "r4", 1, True), ("sha1", "a", "r4", "r4", 1, True)}


def test_recover_hash_names(spark):
    listed = spark.createDataFrame([("r", "domain", "a.com"), ("r", "sha1", sha1("a.com")), ("r", "sha1", sha1("b.com")),
                                    ("r", "sha1", sha1("xn--mnchen-3ya.de")), ("r", "sha1", sha1("b.com") + " note")], LISTS)
    known = spark.createDataFrame([("B.com.", "dns"), ("b.com", "signups"), ("b.com", "signups"), ("München.de", "feeds"),
                                   ("a..com", "dns"), ("a.com", "dns")], "name string, origin string")
    assert {(r[0], r[1], tuple(r[2])) for r in reviews.recover_hash_names(listed, known).collect()} == {
        (sha1("b.com"), "b.com", ("dns", "signups")), (sha1("xn--mnchen-3ya.de"), "xn--mnchen-3ya.de", ("feeds",)),
        (sha1("b.com") + " note", None, ())}


def test_greylist_review(spark):
    services = spark.createDataFrame([("free", ["A.com ", "b.com", "a.com"], "none"), ("paid", ["b.com", "c.com"], "payment"),
                                      ("odd", ["a.com"], "fax"), ("new", ["a.com"], None)],
                                     "service string, hosts array<string>, signup_verification string")
    grey, listed = (spark.createDataFrame([(d,)], "domain string") for d in ("b.com", "a.com"))
    assert rows(reviews.greylist_review(services, grey, listed)) == {
        ("free", "a.com", "missing", True), ("paid", "b.com", "unfounded", False)}


def test_recheck_signups(spark):
    day = dt.date(2026, 1, 2)
    screened = spark.createDataFrame(
        [(1, day, "late.com", "2026-01-02", False), (2, day, "brief.com", "2026-01-02", False),
         (3, day, "fine.com", "2026-01-02", False), (4, day, "late.com", "2026-01-02", True),
         (5, dt.date(2026, 1, 4), "late.com", "2026-01-04", False), (6, day, None, "2026-01-02", None)],
        "signup_id long, day date, domain string, list_run string, is_listed boolean")
    lists = spark.createDataFrame([("2026-01-02", "domain", "fine.com"), ("2026-01-03", "sha1", sha1("late.com")),
                                   ("2026-01-04", "domain", "late.com"), ("2026-01-03", "domain", "brief.com"),
                                   ("2026-01-03", "sha1", sha1("brief.com"))], LISTS)
    got = screen.recheck_signups(screened, lists, runs(spark, "2026-01-02", "2026-01-03", "2026-01-04"))
    assert rows(got) == {(1, "late.com", "2026-01-02", "2026-01-03", "hash", True),
                         (2, "brief.com", "2026-01-02", "2026-01-03", "name", False)}


def test_releases_are_done_once(spark, data_dir, tmp_path):
    out = str(tmp_path / "releases")
    first = rows(history.daily_release(spark, data_dir, out_dir=out))
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "releases").rglob("part-*")}
    assert rows(history.daily_release(spark, data_dir, out_dir=out)) == first
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "releases").rglob("part-*")} == files
    sound = {r.run_id for r in history.feed_health_by_run(spark, data_dir).where("policy_ok").collect()}
    assert {r[0] for r in first if r[1] != "refused"} == sound
    published = {r[0] for r in first if r[1] == "published"}
    assert {p.name[:10] for p in (tmp_path / "releases" / "files").iterdir()} == published


def test_published_files_hold_their_lists(spark, data_dir):
    checked = history.publish_run_files(spark, data_dir).collect()
    assert checked and sum(r["items"] for r in checked) and not any(r.mismatches for r in checked)


def test_history_does_not_depend_on_the_order_of_runs(spark, data_dir):
    assert rows(jobs.ever_listed_upsert(spark, data_dir)) == rows(jobs.ever_listed(spark, data_dir))
