"""Extractors, the fallback search and validation, on small literal payloads."""

import pytest
from pyspark.sql import functions as F

from helpers import feed, fetches
from mailsieve.functions.suffix import suffix_rules, with_public_suffix
from mailsieve.operators import extract as x
from mailsieve.operators import ingest as ing
from mailsieve.session import materialize

def _cands(df):
    return {(r.source_id, r.fetch_seq): (r.parsed, list(r.candidates)) for r in df.collect()}


def test_list_lines(spark):
    body = b"#top\n\tquick-inbox.com \r\r\n   \n#one.com\ntwo.org  # old\x0b\n@three.net;"
    f = fetches(spark, [feed("l")], [("l", 7, body), ("l", 8, b"\n")])
    assert _cands(x.extract_lists(f)) == {("l", 7): (True, ["quick-inbox.com", "two.org  # old", "@three.net;"]), ("l", 8): (True, [])}


JSON_BODIES = {
    # made-up bodies and what they give; None is unparsed
    b'["a1.com","a1.com",["b.com"],{"domains":["c.com"]},true,"d.com"]': ["a1.com", "a1.com", "d.com"],
    b' {"next": null, "domains": ["in.org", 5, ""], "total": 2} ': ["in.org"],
    b'{"domains": {"x.com": 1}}': None,
    b'{"domains": "x.com"}': None,
    b'{"domains": []}': None,
    b'{"email": "box.7@mailbag.net", "expires": 60}': ["mailbag.net"],
    b'{"email": "a@Upper.Case"}': ["ase"],
    b'{"email": "z"}': None,
    b'{"email": 12}': None,
    '\ufeff["\u00fc.com", "tab\\t.com", "\\ud83d\\ude00.com"]'.encode(): ["\u00fc.com", "tab\t.com", "\U0001f600.com"],
    b'[1.5e3, -2]': [],
    b'[]': None,
    b'"just-text.com"': None,
    b'["cut.com", "of': None,
    b'["a.com"] ["b.com"]': None,
    b'["a.com"],["b.com"]': None,
    b'["a.com"]]': None,
    b'["a.com",]': None,
    b'[{"k": 1, "k": 2}, "a.com"]': None,
    b'{"domains": ["a.com"], "domains": ["b.com"]}': None,
}


@pytest.mark.parametrize("most", [x.MAX_JSON_BYTES, 0])
def test_json_forms(spark, monkeypatch, most):
    """Bodies of any size give the same, whether the JVM parses them whole or a task reads them piece by piece."""
    monkeypatch.setattr(x, "MAX_JSON_BYTES", most)
    got = _cands(x.extract_json(fetches(spark, [feed("j", "json")], [("j", i, b) for i, b in enumerate(JSON_BODIES)])))
    for i, (body, names) in enumerate(JSON_BODIES.items()):
        assert got[("j", i)] == (names is not None, names or []), body


def test_html_options_and_rules(spark):
    feeds = [
        feed("o", "html"),
        feed("r", "html", patterns=[r"(?s)<ul>(.*?)</ul>", r"<li>([^<]+)"]),
        feed("e", "html", patterns=[r"data-host='([^']*)'"], unescape=True),
        feed("k", "html", patterns=[r"data-host='([^']*)'"]),
    ]
    bodies = [
        ("o", 0, b"<OPTION selected>@fast-post.com\n(PW)</option><option>drop&#x2e;org</option><option> pad.com</option><option>a b</option>"),
        ("r", 0, b"<li>menu<ul>\n<li>one.com<li>two.com</ul><li>foot<ul><li>three.com</ul>"),
        ("e", 0, b"<i data-host='r&amp;d.com'>"), ("k", 0, b"<i data-host='r&amp;d.com'>"),
    ]
    f = fetches(spark, feeds, bodies)
    assert _cands(x.extract_html_options(f)) == {("o", 0): (True, ["fast-post.com", "drop.org"])}
    assert _cands(x.extract_html_rules(f)) == {
        ("r", 0): (True, ["one.com", "two.com\n", "three.com"]), ("e", 0): (True, ["r&d.com"]), ("k", 0): (True, ["r&amp;d.com"])}


def test_hashes_frames_addresses(spark):
    feeds = [feed("h", "sha1"), feed("f", "frames"), feed("a", "addresses")]
    bodies = [
        ("h", 0, b"0123456789ABCDEF" * 2 + b"01234567 seen\n " + b"c" * 40 + b"\r" + b"d" * 39 + b"\n" + b"e" * 41),
        ("f", 0, b"O1\r\nDleft.com,,right.com \nDlater.com"), ("f", 1, b" Dnot.com\nd.com"), ("f", 2, b"D"),
        # Made-up addresses for the test.
        ("a", 0, b"x y@first.com z\nplain.com\r@second.com\nq@@third.com"),
    ]
    f = fetches(spark, feeds, bodies)
    assert _cands(x.extract_hashes(f)) == {("h", 0): (True, ["0123456789abcdef" * 2 + "01234567 seen", "e" * 41])}
    assert _cands(x.extract_frames(f)) == {("f", 0): (True, ["left.com", "", "right.com "]), ("f", 1): (True, []), ("f", 2): (True, [""])}
    assert _cands(x.extract_address_domains(f)) == {("a", 0): (True, ["first.com z", "second.com", "@third.com"])}


def test_fallback_search(spark):
    feeds = [feed("p", "html", patterns=[r"<li>(x)</li>"]), feed("l")]
    bodies = [("p", 0, b"<b>'mail-1.com'</b>\n>odd.net<'x.c'"), ("l", 0, b"x a.com b.com y\n")]
    f = fetches(spark, feeds, bodies).withColumn("polled", F.lit(False))
    got = {r.source_id: list(r.candidates) for r in x.fallback_candidates(f).collect()}
    assert got == {"p": ["mail-1.com", "odd.net"], "l": ["a.com"]}


def _rules(spark):
    lines = ["// ===BEGIN ICANN DOMAINS===", "com", "net", "org", "io", "uk", "co.uk", "*.ck", "!www.ck",
             "// ===END ICANN DOMAINS===", "// ===BEGIN PRIVATE DOMAINS===", "pages.example"]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no long, line string")
    return suffix_rules(df)


def test_public_suffix(spark):
    names = ["a.co.uk", "a.b.ck", "www.ck", "co.uk", "b.ck", "a.invalid", "x.pages.example", "a..com", ".com", "x.y.www.ck", "ck", "", None, "a." * 200_000 + "co.uk"]
    df = spark.createDataFrame([(n,) for n in names], "domain string")
    got = {r.domain: (r.suffix, r.registrable) for r in with_public_suffix(df, _rules(spark)).collect()}
    assert got["a.co.uk"] == ("co.uk", "a.co.uk")
    assert got["a.b.ck"] == ("b.ck", "a.b.ck")
    assert got["www.ck"] == ("ck", "www.ck")
    assert got["co.uk"] == ("co.uk", None)
    assert got["b.ck"] == ("b.ck", None)
    assert got["a.invalid"] == (None, None)
    assert got["x.pages.example"] == (None, None)
    assert got["a..com"] == got[".com"] == ("com", None)
    assert got["x.y.www.ck"] == ("ck", "www.ck") and got["ck"] == got[""] == got[None] == (None, None)
    assert got["a." * 200_000 + "co.uk"] == ("co.uk", "a.co.uk")


def test_ingest_uses_fallback_only_without_valid_names(spark):
    feeds = [feed("p", "html", patterns=[r"<li>(.*?)</li>"]), feed("q", "html", patterns=[r"<li>(.*?)</li>"])]
    bodies = [
        ("p", 0, b'<li>nothing</li> "hidden.com" '),
        ("q", 0, b'<li>Shown.COM</li><li>shown.com</li> "other.com" '),
    ]
    f = fetches(spark, feeds, bodies)
    entries = ing.ingest(f, _rules(spark), materialize)["entries"]
    got = {(r.source_id, r.domain, r.mentions) for r in entries.collect()}
    assert got == {("p", "hidden.com", 1), ("q", "shown.com", 2)}


def test_fetch_states(spark):
    feeds = [feed("l"), feed("w", encoding="windows-1252"), feed("z", encoding="no-such-charset")]
    bodies = [
        ("l", 0, b"a.com", 200), ("l", 1, b"x", 404), ("l", 2, None, None, "missing"),
        ("l", 3, b"", 200), ("l", 4, b"\xff\xfe", 200), ("l", 5, None, None, "timeout"),
        ("w", 0, b"caf\xe9.com", 200), ("z", 0, b"a.com", 200),
    ]
    st = {(r.source_id, r.fetch_seq): r.state for r in fetches(spark, feeds, bodies).collect()}
    assert st == {("l", 0): "ok", ("l", 1): "http_error", ("l", 2): "missing", ("l", 3): "empty",
                  ("l", 4): "undecodable", ("l", 5): "fetch_error", ("w", 0): "ok"}


def test_repeats_within_a_fetch_are_counted_without_a_shuffle(spark, capsys):
    names, hashes = b"b.com\nA.com\n\na.com.\nb.com\nnot a name\nb.com\n", b"a" * 40 + b"\n" + b"b" * 40 + b"\n" + b"A" * 40
    f = materialize(fetches(spark, [feed("names"), feed("hashes", "sha1")], [("names", 0, names), ("hashes", 0, hashes)]))
    entries, found = ing.fetch_entries(x.extract_lists(f, True), _rules(spark)), ing.hash_entries(f)
    assert {(r.domain, r.mentions) for r in entries.collect()} == {("a.com", 2), ("b.com", 3)}
    assert {(r.sha1, r.mentions) for r in found.collect()} == {("a" * 40, 2), ("b" * 40, 1)}
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
