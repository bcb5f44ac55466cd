"""Domain, address and IPv4 rules as column expressions."""

import random
import time

from pyspark.sql import functions as F

from mailsieve.functions import domains
from mailsieve.functions.domains import (
    address_parts,
    domain_sha1,
    domain_syntax_ok,
    hostname_ok,
    ipv4_public,
    normalize_domain,
)
from mailsieve.functions.text import strip_ws


def _col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_strips_edges_and_lowercases(spark):
    assert _col(spark, [" @Foo.COM.;", "www.A.com", "\tx.com"], normalize_domain) == ["foo.com", "www.a.com", "\tx.com"]


def test_syntax_rule(spark):
    ok = ["sub.example.com", "my-domain.org", "xn--example-9q9a.com", "163.com", "a..b.com", "-a.com"]
    bad = ["not_a_domain", "", ".example.com", "invalid..", "-", "mail.163.com", "tëst.org", "a.com\n", "a.b"]
    assert all(_col(spark, ok, domain_syntax_ok))
    assert not any(_col(spark, bad, domain_syntax_ok))


def test_syntax_rule_is_fast_on_many_dots(spark):
    tricky = ["a" + ".b" * 60 + "!", "a" + ".bc" * 40 + ".", "x" + "." * 80 + "y"]
    assert _col(spark, tricky, domain_syntax_ok) == [False, True, True]


def test_hostname_rule(spark):
    assert _col(spark, ["mail.htl22.at", "-a.com", "a.b.com", "A1.Example.COM"], hostname_ok) == [True, False, False, True]


def test_long_names_are_judged_like_short_ones(spark, monkeypatch):
    rng = random.Random(6)
    names = ["a" + "".join("." + rng.choice(["", "b", "cd", "e" * rng.randint(55, 64)]) for _ in range(rng.randint(1, 6))) for _ in range(2000)]
    by_pattern = _col(spark, names, domain_syntax_ok)
    monkeypatch.setattr(domains, "_SHORT", 0)
    assert _col(spark, names, domain_syntax_ok) == by_pattern and 0 < sum(by_pattern) < 2000


def test_no_line_is_too_long(spark):
    # lines made up to be as bad as possible: very many labels and blanks
    many, blanks = "a" + ".bcd" * 300_000, "x" + " " * 1_000_000 + "y"
    began = time.monotonic()
    assert _col(spark, [many, many + "1", blanks], hostname_ok) == [True, True, False]
    assert _col(spark, [many, many + ".", blanks], domain_syntax_ok) == [True, True, False]
    assert _col(spark, [f"\t{blanks}\u3000", None], lambda c: F.length(strip_ws(c))) == [1_000_002, None]
    assert time.monotonic() - began < 30


def test_sha1_of_names(spark):
    assert _col(spark, ["example.com", "a..b.com", "a" * 64 + ".com"], domain_sha1) == [
        "0caaf24ab1a0c33440c06afe99df986365b0781f",
        None,
        None,
    ]


def test_ipv4_public(spark):
    vals = ["8.8.8.8", "192.168.1.1", "127.0.0.1", "not_an_ip", "100.64.0.1", "192.0.0.9", "192.0.0.8",
            "01.2.3.4", " 8.8.4.4 ", "224.0.0.1", "255.255.255.255", "172.31.0.1", "172.32.0.1", ""]
    assert _col(spark, vals, ipv4_public) == [True, False, False, False, True, True, False,
                                              False, True, False, False, False, True, False]


def test_address_parts(spark):
    df = spark.createDataFrame(
        # Made-up addresses for the test.
        [(" U@Ex.COM. ",), ("a@b@c.com",), ("@x.com",), ("x@",), ("",), (None,), ("nobody",)], "email string"
    )
    m, d = address_parts(F.col("email"))
    rows = df.select(m.alias("m"), d.alias("d")).collect()
    assert [(r.m, r.d) for r in rows] == [(False, "ex.com"), (True, None), (True, None), (True, None),
                                          (True, None), (True, None), (True, None)]
