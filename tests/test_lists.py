"""Policy, build modes, polling and the distributed line numbering."""

import random

from pyspark.sql import functions as F

from mailsieve.operators import lists, publish
from mailsieve.plans import run_bits
from mailsieve.plans.build import shared_build
from mailsieve.operators import ingest as ing
from mailsieve.operators.publish import publish_json, ranked


def _merged(spark, rows):
    return spark.createDataFrame(rows, "run_id string, role string, domain string")


def test_policy_modes(spark):
    m = _merged(spark, [("r", "block", "example.com"), ("r", "block", "grey.com"), ("r", "block", "x.a.com"),
                        ("r", "allow", "example.com"), ("r", "allow", "a.com"), ("r", "grey", "grey.com"),
                        ("r", "grey", "grey1.com"), ("r", "allow", "both.com"), ("r", "grey", "both.com")])
    empty = spark.createDataFrame([], "run_id string, source_id string, fetch_seq int, role string, sha1 string")
    hashes = lists.merge_hashes(m, empty)
    allowed = lists.apply_allowlist(m, hashes)
    normal = lists.apply_greylist(allowed, m)
    strict = lists.apply_greylist(allowed, m, strict=True)
    dedicated = lists.dedicated_strict(normal, m)
    names = lambda df: {r.value for r in df.where("kind = 'domain'").collect()}
    assert names(normal) == {"x.a.com"}
    assert names(strict) == {"x.a.com", "grey.com"}
    assert names(dedicated) == {"x.a.com", "grey.com", "grey1.com", "both.com"}
    assert normal.where("kind = 'sha1'").count() == 1
    assert strict.where("kind = 'sha1'").count() == 2


def test_poll_convergence_cuts_after_four_idle_polls(spark):
    new_per_poll = [2, 0, 1, 0, 0, 0, 0, 5]
    scan, entries, n = [], [], 0
    for seq, k in enumerate(new_per_poll):
        scan.append(("r", "s", seq, True, True))
        names = [f"d{i}.com" for i in range(n, n + k)] or ["d0.com"]
        n += k
        entries += [("r", "s", seq, "block", d, 1) for d in names]
    scan_df = spark.createDataFrame(scan, "run_id string, source_id string, fetch_seq int, usable boolean, polled boolean")
    ext = scan_df.select("run_id", "source_id", "fetch_seq", F.lit(True).alias("parsed"))
    ent = spark.createDataFrame(entries, "run_id string, source_id string, fetch_seq int, role string, domain string, mentions long")
    polls = {r.fetch_seq: (r.new_names, r.kept, r.stop) for r in ing.poll_convergence(scan_df, ext, ent).collect()}
    assert [polls[i][1] for i in range(8)] == [True] * 7 + [False]
    assert polls[6][2] and sum(p[2] for p in polls.values()) == 1
    assert [polls[i][0] for i in range(8)] == new_per_poll


def test_ranked_matches_row_number(spark):
    # Made-up items spread over many partitions on purpose.
    items = spark.range(0, 5000).select(
        (F.col("id") % 3).cast("string").alias("g"), F.sha1(F.col("id").cast("string")).alias("line")
    ).repartition(7)
    got = ranked(items, ["g"], "line").select("g", "line", "line_no")
    from pyspark.sql import Window
    want = items.withColumn("line_no", F.row_number().over(Window.partitionBy("g").orderBy("line")).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_publish_json_round_trip(spark):
    import json

    items = spark.createDataFrame([("r", "domains", "b.com"), ("r", "domains", "A.com"), ("r", "domains", 'q"x.com')],
                                  "run_id string, list string, line string")
    groups = spark.createDataFrame([("r", "domains"), ("r", "mx")], "run_id string, list string")
    got = {r.list: (r.n_items, json.loads(r.json)) for r in publish_json(items, groups, block=2).collect()}
    assert got == {"domains": (3, ["A.com", "b.com", 'q"x.com']), "mx": (0, [])}


def test_history_runs_can_be_merged_again_in_any_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(run_bits, "WORD", 3)  # so that a few runs fill several words
    pick, path = random.Random(5), str(tmp_path / "history")
    held, names = {}, [f"n{i}.com" for i in range(8)]
    def facts(run_id, supplied): return [(d, run_id, f) for d, f in supplied] + [(d, run_id, None) for d in {d for d, _ in supplied}]
    for run_id in ("r3", "r1", "r2", "r5", "r2", "r4", "r3", "r1"):
        held[run_id] = {(pick.choice(names), pick.choice("fgh")) for _ in range(pick.randint(1, 9))} if run_id != "r1" or run_id not in held else set()
        table = spark.createDataFrame(facts(run_id, held[run_id]), "domain string, run_id string, source_id string")
        run_bits.merge_runs(table, [run_id], path, loose=3)
    (tmp_path / "history/rows/version=99").mkdir()  # as left by a write that was cut short
    want = set()
    for name in names:
        runs = sorted(r for r, rows in held.items() if any(d == name for d, _ in rows))
        feeds = {f for rows in held.values() for d, f in rows if d == name}
        want |= {(name, runs[0], runs[-1], len(runs), len(feeds))} if runs else set()
    assert {tuple(r) for r in run_bits.ever_listed(spark, path).collect()} == want
    live = run_bits.live_versions(spark, path)
    assert len(live) < 5 and {r for runs in live.values() for r in runs} == set(held)


def test_merging_a_run_writes_its_names_alone(spark, tmp_path):
    path, schema = str(tmp_path / "history"), "domain string, run_id string, source_id string"
    many = spark.range(1000).select(F.concat("id", F.lit(".com")).alias("domain"), F.lit("r1").alias("run_id"), F.lit(None).cast("string").alias("source_id"))
    run_bits.merge_runs(many, ["r1"], path)
    run_bits.merge_runs(spark.createDataFrame([("1.com", "r2", None), ("1.com", "r2", "f")], schema), ["r2"], path)
    assert spark.read.parquet(f"{path}/rows/version=1").count() == 2
    assert run_bits.ever_listed(spark, path).where("n_runs = 2").collect() == [("1.com", "r1", "r2", 2, 1)]
    run_bits.merge_runs(many.limit(0), ["r1", "r2"], path)
    assert run_bits.ever_listed(spark, path).isEmpty() and run_bits.ever_listed(spark, str(tmp_path / "none")).isEmpty()


def test_only_changed_buckets_are_compared(spark):
    schema, runs = "run_id string, kind string, value string", spark.createDataFrame([("r1",), ("r2",), ("r3",)], "run_id string")
    held = {"r0": {f"n{i}.com" for i in range(900)}}
    held["r1"] = held["r0"] - {"n5.com"} | {"new.com"}
    held["r2"] = held["r1"]
    held["r3"] = set()
    rows = {r: [(r, "domain", v) for v in names] for r, names in held.items()}
    lists_now = publish.bucketed(spark.createDataFrame(rows["r1"] + rows["r2"] + rows["r3"], schema))
    published = publish.latest_published(spark.createDataFrame(rows["r0"] + [("a", "domain", "old.com")], schema))
    sums = publish.bucket_sums(lists_now)
    changed = publish.changed_buckets(sums, publish.previous_lists(runs, sums, publish.bucket_sums(published)))
    assert len([c for c in changed if c[0] == "r1"]) <= 2 and not [c for c in changed if c[0] == "r2"]
    before = publish.previous_lists(runs, lists_now, published)
    found = {tuple(r) for r in publish.snapshot_diff(lists_now, before, changed).collect()}
    assert found == {("r1", "domain", "n5.com", "removed"), ("r1", "domain", "new.com", "added")} | {
        ("r3", "domain", v, "removed") for v in held["r2"]}
    same = publish.snapshot_diff(lists_now, before, [])
    assert same.isEmpty() and "LocalTableScan <empty>" in same._jdf.queryExecution().executedPlan().toString()


def test_a_build_keeps_one_row_per_feed_and_name(spark, data_dir):
    build = shared_build(spark, data_dir)
    supplies = build.supplies
    assert supplies.count() == supplies.select("domain", "source_id").distinct().count()
    wanted = build.counted_entries.select("run_id", "source_id", "role", "domain").distinct()
    found = build.by_run(supplies).select(*wanted.columns)
    assert not found.isEmpty() and found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_repeated_items_are_numbered_once(spark):
    items = spark.createDataFrame([("r", x) for x in "bab" for _ in range(50)], "g string, line string").repartition(3)
    assert sorted((r.line, r.line_no) for r in ranked(items, ["g"], "line").collect()) == [("a", 1), ("b", 2)]
    wanted = spark.createDataFrame([("r", "domains.txt", n, f"n{n}") for n in (1, 2, 3)], "run_id string, file string, line_no long, line string")
    found = wanted.where("line_no < 3").withColumn("line", F.when(F.col("line_no") == 2, "other").otherwise(F.col("line")))
    checked = {r.file: (r["items"], r.first_item, r.last_item, r.mismatches) for r in publish.check_run_files(wanted, found).collect()}
    assert checked["domains.txt"] == (2, "n1", "other", 2) and checked["domains.json"] == (0, None, None, 3)
