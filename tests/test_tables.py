"""Laws of the jobs over the smallest data folder."""

from pyspark.sql import functions as F

from mailsieve.plans import jobs
from mailsieve.plans.build import Build


def _set(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_mode_laws(spark, data_dir):
    b = Build(spark, data_dir)
    normal, strict, dedicated = (_set(x, "run_id", "kind", "value") for x in (b.normal, b.strict, b.dedicated))
    assert normal and normal <= strict <= dedicated
    policy = _set(b.merged.where(F.col("role").isin("allow", "grey")), "run_id", "domain")
    assert not {(r, v) for r, k, v in normal if k == "domain"} & policy
    block = _set(b.merged.where(F.col("role") == "block"), "run_id", "domain")
    assert {(r, v) for r, k, v in normal if k == "domain"} <= block


def test_diff_law(spark, data_dir):
    diff = _set(jobs.snapshot_diff(spark, data_dir), "run_id", "kind", "value", "change")
    b = Build(spark, data_dir)
    lists = _set(b.normal, "run_id", "kind", "value")
    runs = sorted({r for r, _, _ in lists})
    for prev, cur in zip(runs, runs[1:]):
        before = {(k, v) for r, k, v in lists if r == prev}
        after = {(k, v) for r, k, v in lists if r == cur}
        added = {(k, v) for r, k, v, c in diff if r == cur and c == "added"}
        removed = {(k, v) for r, k, v, c in diff if r == cur and c == "removed"}
        assert (before | added) - removed == after


def test_screening_counts_add_up(spark, data_dir):
    s = jobs.screening_summary(spark, data_dir).collect()
    assert s and all(r.total == r.listed + r.real + r.malformed for r in s)
    screened = jobs.screen_addresses(spark, data_dir)
    assert screened.count() == screened.select("signup_id").distinct().count()
    assert sum(r.total for r in s) == screened.count()


def test_bloom_has_no_false_negatives(spark, data_dir):
    exact = jobs.screen_addresses(spark, data_dir).where(F.col("matched_by") == "name").select("signup_id")
    bloom = jobs.screen_addresses_bloom(spark, data_dir)
    assert exact.join(bloom.where("maybe_listed"), "signup_id", "left_anti").count() == 0


def test_screen_stream_equals_batch(spark, data_dir):
    stream = jobs.screen_stream(spark, data_dir)
    batch = jobs.screen_addresses(spark, data_dir)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_discovery_stream_equals_batch(spark, data_dir):
    stream = jobs.discover_stream(spark, data_dir)
    batch = jobs.discovered_names(spark, data_dir)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_publish_run_writes_what_it_returns(spark, data_dir, tmp_path):
    out = str(tmp_path / "pub")
    lines = jobs.publish_run(spark, data_dir, force=True, out_dir=out)
    written = spark.read.text(f"{out}/*/*.txt").select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("run_id"), F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))
    assert _set(written, "run_id", "file", "line") == _set(lines, "run_id", "file", "line")
    smap = lines.where(F.col("file") == "domains_source_map.txt")
    back = smap.select(F.substring_index("line", ":", -1).alias("domain"))
    assert back.count() == smap.count()
    import json
    docs = spark.read.text(f"{out}/*/domains.json", wholetext=True).collect()
    normal = jobs.build_normal_list(spark, data_dir).where("kind = 'domain'")
    assert sum(len(json.loads(r.value)) for r in docs) == normal.count()


def test_laws_hold_on_dirty_tables(spark):
    """The copy of the tables with nulls, repeated rows and repeated keys, where it is present."""
    import os

    import pytest

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    b = Build(spark, odd)
    normal, strict, dedicated = (_set(x, "run_id", "kind", "value") for x in (b.normal, b.strict, b.dedicated))
    assert normal <= strict <= dedicated
    s = jobs.screening_summary(spark, odd).collect()
    assert all(r.total == r.listed + r.real + r.malformed for r in s)
    screened = jobs.screen_addresses(spark, odd)
    assert screened.count() == screened.select("signup_id").distinct().count()
    polls = jobs.poll_convergence(spark, odd)
    assert polls.count() == polls.select("run_id", "source_id", "fetch_seq").distinct().count()
