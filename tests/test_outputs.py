"""What the daily jobs write, read back."""

import json

import pytest
from pyspark.sql import functions as F

from mailsieve.operators import publish
from mailsieve.plans import jobs, outputs


def test_dedicated_build_writes_its_tables_and_can_be_repeated(spark, data_dir, tmp_path):
    out = str(tmp_path / "build")
    n = jobs.build_dedicated_strict_list(spark, data_dir, out_dir=out).count()
    again = jobs.build_dedicated_strict_list(spark, data_dir, out_dir=out)
    assert n and again.count() == n
    assert outputs.newest(spark, f"{out}/list", again.schema).count() == n
    sources = outputs.newest(spark, f"{out}/source_map", spark.read.parquet(f"{out}/source_map/rows/version=0").schema)
    grey = sources.where("source_id = 'greylist'").select("domain")
    assert grey.count() and grey.join(again.where("kind = 'domain'").withColumnRenamed("value", "domain"), "domain", "left_anti").isEmpty()
    assert spark.read.parquet(f"{out}/quarantine/rows").where(F.col("reason") == "ok").isEmpty()
    assert not spark.read.parquet(f"{out}/feed_health/rows").isEmpty()


def test_published_runs_are_left_alone(spark, data_dir, tmp_path):
    out = str(tmp_path / "published")
    assert jobs.publish_run(spark, data_dir, force=True, out_dir=out).count()
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "published").rglob("*.*")}
    assert jobs.publish_run(spark, data_dir, force=True, out_dir=out).count() == 0
    assert {p: p.stat().st_mtime_ns for p in before} == before
    assert before and len({p.name for p in before}) == 12


def test_a_repeated_run_replaces_its_rows_even_if_it_is_empty_now(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "run_id string, value long"
    def write(rows, *runs): return outputs.written(spark.createDataFrame(rows, schema), path, spark.createDataFrame([(r,) for r in runs], "run_id string"))
    assert write([("a", 1), ("b", 2), ("b", 3)], "a", "b").count() == 3
    assert write([("a", 4)], "a", "b", "c").count() == 1
    write([], "d")
    (tmp_path / "table/rows/version=3/run_id=a").mkdir(parents=True)  # as left by a write that was cut short
    assert sorted(map(tuple, outputs.newest(spark, path, spark.createDataFrame([], schema).schema).collect())) == [("a", 4)]


def test_runs_are_published_at_once_and_each_folder_is_new(spark, tmp_path):
    rows = [(r, f, i + 1, f"{r}{i:05}\u00e9\"") for r in "ab" for f in ("domains.txt", "domains_source_map.txt") for i in range(12_000)]
    lines = spark.createDataFrame(rows, "run_id string, file string, line_no long, line string").repartition(3).sortWithinPartitions("run_id", "file", "line_no")
    summary = spark.createDataFrame([("a", True), ("b", True), ("c", True)], "run_id string, changed boolean")
    publish.write_runs(lines, summary, str(tmp_path))
    for run_id in "abc":
        items = [r[3] for r in rows if r[:2] == (run_id, "domains.txt")]
        assert (tmp_path / run_id / "domains.txt").read_text() == "".join(f"{i}\n" for i in items)
        assert json.loads((tmp_path / run_id / "domains.json").read_text()) == items
        assert (tmp_path / run_id / "domains.json").read_text().count("\n") == 1 + (len(items) > 10_000)
        assert json.loads((tmp_path / run_id / "change_summary.json").read_text())["run_id"] == run_id
    assert sorted(p.name for p in tmp_path.iterdir()) == ["a", "b", "c"]
    with pytest.raises(FileExistsError):
        publish.write_runs(lines, summary, str(tmp_path))
