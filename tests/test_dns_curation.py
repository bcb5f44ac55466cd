"""Mail-routing verdicts, the exchanger graph, curation and report triage."""

from pyspark.sql import functions as F

from mailsieve.operators import curation, dns

DNS_SCHEMA = "name string, rtype string, status string, value string"


def test_mx_truth_table(spark):
    rows = [
        ("c0.com", "MX", "ok", "mx0.net."), ("mx0.net", "A", "ok", "8.8.8.8"),
        ("c1.com", "MX", "ok", "mxa.net."), ("c1.com", "MX", "ok", "MXB.net."),
        ("mxa.net", "A", "ok", "10.0.0.1"), ("mxb.net", "A", "ok", "9.9.9.9"),
        ("c2.com", "MX", "ok", "mx2.net."), ("mx2.net", "A", "ok", "1.1.1.1"), ("mx2.net", "A", "ok", "192.168.0.1"),
        ("c3.com", "MX", "ok", "."), ("c3.com", "MX", "ok", "mx0.net."),
        ("c4.com", "MX", "nxdomain", None),
        ("c5.com", "MX", "no_answer", None), ("c5.com", "A", "ok", "8.8.8.8"),
        ("c6.com", "MX", "error", None), ("c6.com", "A", "ok", "8.8.8.8"),
        ("c6b.com", "MX", "ok", None), ("c6b.com", "A", "ok", "8.8.4.4"),
        ("c7.com", "MX", "ok", "gone.net."), ("gone.net", "A", "timeout", None),
        ("c8.com", "MX", "ok", "localhost."), ("c8.com", "MX", "ok", "mx0.net."),
    ]
    d = spark.createDataFrame(rows, DNS_SCHEMA)
    names = spark.createDataFrame([(n,) for n in ["c0.com", "c1.com", "c2.com", "c3.com", "c4.com", "c5.com",
                                                   "c6.com", "c6b.com", "c7.com", "c8.com", "c9.com"]], "domain string")
    got = {r.domain: (r.valid, r.reason) for r in dns.mx_verdicts(names, d).collect()}
    assert got == {
        "c0.com": (True, "ok"), "c1.com": (True, "ok"), "c2.com": (False, "bad_address"),
        "c3.com": (False, "null_mx"), "c4.com": (False, "nxdomain"), "c5.com": (False, "no_answer"),
        "c6.com": (True, "ok"), "c6b.com": (True, "ok"), "c7.com": (False, "no_address"),
        "c8.com": (False, "null_mx"), "c9.com": (False, "not_resolved"),
    }


def test_worklist_holds_only_lookups_not_yet_made(spark):
    d = spark.createDataFrame([
        ("a.com", "MX", "ok", "MX1.net."), ("b.com", "MX", "ok", None), ("c.com", "MX", "error", None), ("d.com", "MX", "error", None),
        ("D.com.", "A", "timeout", None), ("e.com", "MX", "nxdomain", None), ("f.com", "MX", "ok", "."), ("f.com", "MX", "ok", "localhost."),
        ("g.com", "MX", "ok", "mx2.net."), ("mx2.net", "A", "no_answer", None), ("unasked.com", "MX", "ok", "mx3.net.")], DNS_SCHEMA)
    names = spark.createDataFrame([(f"{n}.com",) for n in "abcdefghh"], "domain string")
    got = [tuple(r) for r in dns.dns_lookup_worklist(names, d).collect()]
    assert sorted(got) == [("b.com", "A"), ("c.com", "A"), ("h.com", "MX"), ("mx1.net", "A")]


def test_exchangers_count_each_name_once(spark):
    d = spark.createDataFrame([
        ("a.com", "MX", "ok", "h.net."), ("A.com", "MX", "ok", "H.net"), ("b.com", "MX", "ok", "h.net."), ("b.com", "MX", "ok", "k.net."),
        ("c.com", "MX", "ok", "h.net."), ("c.com", "MX", "ok", "."), ("d.com", "MX", "ok", "h.net."), ("h.net", "A", "ok", "8.8.8.8")], DNS_SCHEMA)
    listed = spark.createDataFrame([("a.com",), ("z.com",)], "domain string")
    got = [tuple(r) for r in dns.mx_host_concentration(d, listed).collect()]
    assert sorted(got) == [("h.net", 4, 1, 0.25), ("k.net", 1, 0, 0.0)]


def test_policy_names_without_mail_are_reported(spark):
    d = spark.createDataFrame([("good.com", "MX", "ok", "h.net."), ("h.net", "A", "ok", "8.8.8.8"), ("gone.com", "MX", "nxdomain", None),
                               ("inner.com", "MX", "ok", "i.net."), ("i.net", "A", "ok", "10.0.0.1")], DNS_SCHEMA)
    merged = spark.createDataFrame([("r1", "allow", "good.com"), ("r1", "allow", "gone.com"), ("r2", "allow", "gone.com"), ("r1", "grey", "inner.com"),
                                    ("r1", "grey", "gone.com"), ("r1", "allow", "example.org"), ("r1", "block", "unknown.com")],
                                   "run_id string, role string, domain string")
    allowed = [("r1", "gone.com", "nxdomain"), ("r2", "gone.com", "nxdomain")]
    assert sorted(map(tuple, dns.audit_allowlist_dns(merged, d, strict=True).collect())) == allowed
    assert sorted(map(tuple, dns.audit_allowlist_dns(merged, d).collect())) == sorted([*allowed, ("r1", "inner.com", "bad_address")])


def _graph(spark):
    rows = [(f"l{i}.com", "MX", "ok", t) for i, t in [(1, "h1."), (2, "h1."), (3, "h1."), (3, "h2."), (4, "h2."),
                                                     (5, "h3."), (6, "h3.")]]
    rows += [("u1.com", "MX", "ok", "h1."), ("u1.com", "MX", "ok", "h2."), ("u2.com", "MX", "ok", "h3.")]
    listed = spark.createDataFrame([(f"l{i}.com",) for i in range(1, 7)], "domain string")
    return spark.createDataFrame(rows, DNS_SCHEMA), listed


def test_sibling_candidates_by_inclusion_exclusion(spark):
    d, listed = _graph(spark)
    none = spark.createDataFrame([], "domain string")
    got = {r.name: (r.shared_targets, r.listed_neighbors) for r in dns.mx_sibling_candidates(d, listed, none).collect()}
    assert got == {"u1.com": (2, 4)}


def test_operator_clusters(spark):
    d, listed = _graph(spark)
    got = {r.domain: (r.cluster, r.size) for r in dns.mx_operator_clusters(d, listed).collect()}
    assert got == {"l1.com": ("l1.com", 4), "l2.com": ("l1.com", 4), "l3.com": ("l1.com", 4),
                   "l4.com": ("l1.com", 4), "l5.com": ("l5.com", 2), "l6.com": ("l5.com", 2)}


def test_audit_services_errors(spark):
    specs = [
        (1, "a", '{"hosts": ["ok.com", 5, "-bad.com", "dup.com"], "type": "free"}'),
        (2, "b", '{"hosts": ["dup.com"], "mx_hosts": "x", "type": "weird"}'),
        (3, "c", '{"hosts": "x.com"}'),
        (4, "d", "[1]"),
        (5, "e", "{bad"),
        (6, "f", '{"hosts": [], "mx_hosts": ["m.com", "m.com"], "type": "", "signup_verification": "sms"}'),
    ]
    df = spark.createDataFrame(specs, "service_pos long, service string, spec string")
    got = {(r.service, r.field, r.pos, r.error) for r in curation.audit_services(df).collect()}
    assert got == {
        ("a", "hosts", 1, "not_string"), ("a", "hosts", 2, "invalid"), ("b", "hosts", 0, "duplicate"),
        ("b", "mx_hosts", None, "mx_not_list"), ("c", "service", None, "hosts_not_list"),
        ("d", "service", None, "not_object"), ("e", "service", None, "unparsed"),
        ("f", "mx_hosts", 1, "duplicate"), ("f", "signup_verification", None, "bad_verification"),
    }


def test_upserts_are_idempotent(spark):
    raw = spark.createDataFrame([(1, "a", '{"hosts": ["z.com", "a.com"], "type": "free"}')],
                                "service_pos long, service string, spec string")
    edits = spark.createDataFrame(
        [(1, "a", ["b.com"], None, "paid", None), (2, "a", ["c.com"], ["mx.a.com"], "bogus", None),
         (3, "n", ["n.com"], [], None, "email")],
        "edit_seq long, service string, hosts array<string>, mx_hosts array<string>, type string, signup_verification string",
    )
    once = curation.upsert_services(raw, edits)
    got = {r.service: (list(r.hosts), r.mx_hosts, r.type, r.signup_verification) for r in once.collect()}
    assert got == {"a": (["a.com", "b.com", "z.com"], None, "paid", None), "n": (["n.com"], None, None, "email")}
    again = curation.upsert_services(curation.catalog_specs(once), edits)
    assert {r.service: (list(r.hosts), r.mx_hosts, r.type) for r in again.collect()} == {
        k: v[:3] for k, v in got.items()
    }


def test_parse_and_triage_reports(spark):
    # Made-up report bodies for the test.
    bodies = [
        (1, "### Source list\r\nfeed\r\n"),
        (2, "### Domain name\n\nnot-listed.com\n\n### Source list\nx"),
        (3, "### Domain name\next.com\n### Source list\n"),
        (4, "### Domain name   \r\n  man.com  \r\n### Other\nmore"),
        (5, "### Domain name\n### Source list\nlist"),
    ]
    parsed = curation.parse_reports(spark.createDataFrame(bodies, "report_id long, body string"))
    p = {r.report_id: (r.domain, r.claimed_source) for r in parsed.collect()}
    assert p == {1: ("", "feed"), 2: ("not-listed.com", "x"), 3: ("ext.com", ""), 4: ("man.com", ""), 5: ("", "list")}
    normal = spark.createDataFrame([("r", "domain", "ext.com"), ("r", "domain", "man.com")], "run_id string, kind string, value string")
    smap = spark.createDataFrame([("r", "e1", "https://e1", "ext.com"), ("r", "m1", "https://m1", "man.com"),
                                  ("r", "e1", "https://e1", "man.com")],
                                 "run_id string, source_id string, location string, domain string")
    catalog = spark.createDataFrame([("e1", False), ("m1", True)], "source_id string, managed boolean")
    t = {r.report_id: (r.verdict, list(r.actual_sources)) for r in curation.triage_reports(parsed, normal, smap, catalog).collect()}
    assert t == {1: ("no_domain", []), 2: ("not_listed", []), 3: ("external_only", ["https://e1"]),
                 4: ("managed", ["https://e1", "https://m1"]), 5: ("no_domain", [])}


def test_neighbours_are_counted_without_pairing_names(spark, monkeypatch):
    """Made-up names behind one shared exchanger, each with a few of 40 others, against the union worked out name by name."""
    mx = {f"{'ln'[i % 2]}{i}.com": {"hot"} | {f"m{(i * k * k + k) % 40}" for k in range(i % 5)} for i in range(300)}
    records = spark.createDataFrame([(n, "MX", "ok", t) for n, own in mx.items() for t in own], "name string, rtype string, status string, value string")
    listed = spark.createDataFrame([(n,) for n in mx if n[0] == "l"], "domain string")
    linking = {t for n, own in mx.items() if n[0] == "l" for t in own}
    want = {(n, len(own & linking), sum(1 for o, other in mx.items() if o[0] == "l" and own & other)) for n, own in mx.items() if n[0] == "n"}
    for narrow in (8, 2):  # with 2, some names have more exchangers than are counted by subsets
        monkeypatch.setattr(dns, "NARROW", narrow)
        assert {tuple(r) for r in dns.mx_sibling_candidates(records, listed, listed.limit(0)).collect()} == want
    monkeypatch.setattr(dns, "NARROW", 8)
    asked = spark.range(500).select(F.array(F.lit("hot"), F.concat(F.lit("m"), "id")).alias("targets"))
    parts = dns._neighbours(asked, asked.withColumn("n", F.lit(1)))
    assert parts.count() == 1500  # not a row for each of the 250,000 pairs of sets
