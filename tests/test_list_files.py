"""List files of all states and sizes."""

from urllib.parse import quote_plus

from helpers import FEED_SCHEMA, feed, fetches
from mailsieve.functions.suffix import suffix_rules
from mailsieve.operators import ingest as ing
from mailsieve.session import materialize
from mailsieve.sources.catalog import accepted_feeds
from mailsieve.sources.list_files import ingest_list_files


def rules(spark):
    lines = ["// ===BEGIN ICANN DOMAINS===", "com", "org", "// ===END ICANN DOMAINS==="]
    return suffix_rules(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))


def test_files_give_what_a_fetch_with_their_bytes_gives(spark, tmp_path):
    # made-up lists; the last ones hold names only in other text
    bodies = {
        "big": b"".join(b"Name-%d.com\r\n" % (i % 5000) for i in range(40_000)) + b"# end\rlast.org",
        "odd a/b%20c+é": b"\xef\xbb\xbfbom.com\nsecond.com ; \n\n", "latin": "caf\xe9.com\nplain.com".encode("latin-1"),
        "wide": "wide.com\nallĊ.com\nok.org\n".encode("utf-16-le"), "broken": b"good.com\n\xff\xfe.com\n", "zero": b"", "optional_zero": b"",
        "quoted": b"see.com and 'x.com' y\n>tail.org", "ended": b"see.com and y\n>tail.org\n", "double": b"it's me.com' or\n", "both": b"\"it's me.com' or\nno.com\"", "nothing": b"# a.com\n...",
    }
    charsets = {"latin": "ISO-8859-1", "wide": "UTF-16LE"}
    names = [*bodies, "gone", "optional_gone"]
    feeds = [feed(n, encoding=charsets.get(n), optional=n.startswith("optional")) for n in names]
    (tmp_path / "landing" / "r1").mkdir(parents=True)
    for name, body in bodies.items():
        (tmp_path / "landing" / "r1" / quote_plus(name)).write_bytes(body)
    expected = ing.ingest(fetches(spark, feeds, [(n, 0, b) for n, b in bodies.items()]), rules(spark), materialize)["entries"]
    wanted = {}
    for r in expected.collect():
        found, domains = wanted.get(r.source_id, (0, 0))
        wanted[r.source_id] = found + r.mentions, domains + 1

    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        out = str(tmp_path / "out")
        runs, catalog = spark.createDataFrame([("r1",)], "run_id string"), accepted_feeds(spark.createDataFrame(feeds, FEED_SCHEMA))
        report = {r.source_id: r for r in ingest_list_files(spark, str(tmp_path / "landing"), runs, catalog, rules(spark), out).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    states = {"gone": "missing", "zero": "empty", "optional_zero": "empty", "optional_gone": "empty", "broken": "undecodable", "nothing": "no_results"}
    assert set(report) == set(names) and report["big"].domains == 5001 and report["big"].found == 40_001
    for name in names:
        r = report[name]
        assert r.bytes == len(bodies.get(name, b"")) and (r.found, r.domains) == wanted.get(name, (0, 0)), name
        assert r.state == states.get(name, "ok" if name in wanted else "no_results"), name
    assert [r.source_id for r in spark.read.parquet(f"{out}/errors").collect()] == ["gone"]
    assert spark.read.parquet(f"{out}/entries").count() == sum(d for _, d in wanted.values())
