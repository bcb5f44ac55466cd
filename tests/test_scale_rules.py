"""Rules that must hold for late rows, long chains, rare encodings and repeated runs."""

import datetime as dt

from pyspark.sql import functions as F

from mailsieve.functions import skew
from mailsieve.functions.graph import connected_components
from mailsieve.functions.text import decodable, java_charset
from mailsieve.operators import lists
from mailsieve.operators.dns import mx_operator_clusters
from mailsieve.operators.screen import screen_signups_asof
from mailsieve.plans import jobs
from mailsieve.plans.build import shared_build

SIGNUPS = "signup_id long, ts timestamp, ingested_at timestamp, email string, site string"


def signup(i, day, email="a@listed.example", late=0):
    at = dt.datetime(2026, 12, day, 10)
    return (i, at, at + dt.timedelta(days=late), email, "web")


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (7, 7)], "a long, b long")
    found = connected_components(chain).groupBy("component").count().collect()
    assert sorted(map(tuple, found)) == [(0, 301), (500, 2)]


def test_components_with_hot_nodes(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 4)
    links = [(0, i) for i in range(1, 40)] + [(39, 50), (50, 51), (90, 91)] + [(80, i) for i in range(60, 70)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in [*range(40), 50, 51]} | {90: 90, 91: 90, 80: 60} | {i: 60 for i in range(60, 70)}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want


def test_clusters_join_names_through_shared_exchangers(spark):
    rows = [(n, "MX", "ok", f"mx{t}.test.", 1) for n, t in (("c.test", 1), ("b.test", 1), ("b.test", 2), ("a.test", 2), ("z.test", 9))]
    dns = spark.createDataFrame(rows, "name string, rtype string, status string, value string, pref int")
    listed = dns.select(F.col("name").alias("domain")).distinct()
    assert sorted(map(tuple, mx_operator_clusters(dns, listed).collect())) == [
        ("a.test", "a.test", 3), ("b.test", "a.test", 3), ("c.test", "a.test", 3), ("z.test", "z.test", 1)]


def test_every_charset_of_the_jvm_is_read(spark):
    rows = [("gbk", "域名.example".encode("gbk"), True), ("Shift_JIS", "名.example".encode("shift_jis"), True),
            ("UTF-16", b"\xff\xfe" + "a.example".encode("utf-16-le"), True), ("utf-16", "a.example".encode("utf-16-be"), True),
            ("gbk", b"\xff\xff\xff", False), (None, b"\xff", False), ("u.t.f.8", b"a", None)]
    df = spark.createDataFrame([(e, bytearray(b), ok) for e, b, ok in rows], "encoding string, body binary, ok boolean")
    found = df.select("ok", decodable(F.col("body"), java_charset(df, "encoding")).alias("found")).collect()
    assert [r.found for r in found] == [r.ok for r in found]


def test_asof_screen_uses_the_list_of_the_day(spark):
    signups = spark.createDataFrame([signup(1, 1), signup(2, 2), signup(3, 3), signup(4, 4)], SIGNUPS)
    runs = spark.createDataFrame([("2026-12-02",), ("2026-12-03",), ("2026-12-04",)], "run_id string")
    kinds = "run_id string, kind string, value string"
    built = spark.createDataFrame([("2026-12-02", "domain", "listed.example"), ("2026-12-04", "domain", "x.example")], kinds)
    # the published run has the id of a build whose list it doesn't share
    published = spark.createDataFrame([("2026-12-04", "domain", "listed.example")], kinds)
    found = screen_signups_asof(signups, runs, built, published).collect()
    assert sorted((r.signup_id, r.list_run, r.is_listed) for r in found) == [
        (1, "2026-12-04", True), (2, "2026-12-02", True), (3, "2026-12-03", False), (4, "2026-12-04", False)]


def test_history_can_be_continued(spark, data_dir, tmp_path):
    first = jobs.ever_listed(spark, data_dir, str(tmp_path / "history")).collect()
    again = jobs.ever_listed(spark, data_dir, str(tmp_path / "history")).collect()
    build = shared_build(spark, data_dir)
    assert first and sorted(first) == sorted(again) == sorted(lists.ever_listed(build.merged, build.source_map).collect())


def test_patterns_mean_the_same_in_both_dialects(spark):
    """Patterns and pages are made up for the test."""
    import re

    from helpers import FEED_SCHEMA, feed
    from mailsieve.sources.catalog import accepted_feeds, feed_catalog_check

    page = '{"a":"x[1]&&y\\u00a0z"}\rone.example\ntwo.example\n'
    patterns = [r"(?P<my_name>o)ne", r"(?P<c>[[&&x]+)", r'{"a":"([^]"]+)"}', r"(.+)\.example", r"(\w{,3})\.", r"(t\S+)\s\Z", r"(x)(?!y)|(?P<l_l>e)(?P=l_l)"]
    bad = ["(", "nothing", r"(a)?(?(1)b|c)", None]
    feeds = spark.createDataFrame([feed(f"p{i}", "html", patterns=[p]) for i, p in enumerate(patterns + bad)], FEED_SCHEMA)
    assert {r.source_id for r in feed_catalog_check(feeds).collect()} == {f"p{i + len(patterns)}" for i in range(len(bad))}
    found = accepted_feeds(feeds).select("source_id", F.regexp_extract_all(F.lit(page), F.col("patterns")[0], F.lit(1)).alias("x"))
    assert {r.source_id: r.x for r in found.collect()} == {
        f"p{i}": [m[1] or "" for m in re.finditer(p, page)] for i, p in enumerate(patterns)}


def test_siblings_with_many_exchangers(spark):
    from mailsieve.operators.dns import mx_sibling_candidates

    hosts = {"many": range(40), "few": [0, 1], "near": [3], "l1": [0, 50], "l2": [1, 0], "l3": range(20), "l4": [3], "policy": [0]}
    dns = spark.createDataFrame([(n, "MX", "ok", f"m{h}") for n, own in hosts.items() for h in own],
                                "name string, rtype string, status string, value string")
    listed, policy = (spark.createDataFrame([(n,) for n in names], "domain string") for names in (["l1", "l2", "l3", "l4"], ["policy"]))
    found = {tuple(r) for r in mx_sibling_candidates(dns, listed, policy).collect()}
    assert found == {("many", 20, 4), ("few", 2, 3)}


def test_repeated_fetches_collapse_and_others_stay(spark):
    from mailsieve.sources.fetches import distinct_fetches

    rows = [("r", "a", 0, b"x"), ("r", "a", 0, b"x"), (None, "a", 0, b"y"), (None, "a", 0, b"y"), ("r", "a", 1, None), ("r", "b", 0, b"z")]
    table = spark.createDataFrame(rows, "run_id string, source_id string, fetch_seq int, body binary")
    assert sorted(map(tuple, distinct_fetches(table).collect()), key=str) == sorted(set(rows), key=str)


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    import pytest

    from mailsieve.session import checkpoint_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
