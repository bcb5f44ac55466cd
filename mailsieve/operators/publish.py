"""Snapshots, run-to-run diffs, change summaries and the published text and JSON renderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.functions.text import strip_ws
from mailsieve.operators.lists import LIST_COLUMNS
from mailsieve.session import broadcast_if_small, materialize, stored
from mailsieve.sources.plain_files import CHUNK_LINES, json_chunks, text_chunks, with_empty_files, write_files

SNAPSHOT_FILES = {
    "domains.txt": "domain",
    "domains_sha1.txt": "sha1",
    "domains_source_map.txt": "source_map",
}


def load_snapshot(published: DataFrame) -> DataFrame:
    """(run_id, kind, location, value) from the lines of published list files.

    Lines are trimmed and blank ones dropped; source-map lines split at their last colon.
    """
    kind = F.create_map(*[F.lit(x) for kv in SNAPSHOT_FILES.items() for x in kv])[F.col("file")]
    lines = published.select("run_id", kind.alias("kind"), strip_ws(F.col("line")).alias("line")).where(
        F.col("kind").isNotNull() & (F.length("line") > 0)
    )
    is_map = F.col("kind") == "source_map"
    last_colon = F.length("line") - F.locate(":", F.reverse(F.col("line"))) + 1
    has_colon = F.locate(":", F.col("line")) > 0
    return (
        lines.where(~is_map | has_colon)
        .select(
            "run_id",
            "kind",
            F.when(is_map, F.col("line").substr(F.lit(1), last_colon - 1)).alias("location"),
            F.when(is_map, F.col("line").substr(last_colon + 1, F.lit(1 << 30)))
            .otherwise(F.col("line"))
            .alias("value"),
        )
        .distinct()
    )


#: Parts of a list that are compared by checksum.
BUCKETS = 256


def bucketed(rows: DataFrame) -> DataFrame:
    """(run_id, kind, value, bucket): list rows with the part of their list that they belong to, by hash."""
    return rows.select(*LIST_COLUMNS, F.pmod(F.xxhash64("kind", "value"), F.lit(BUCKETS)).cast("int").alias("bucket"))


def bucket_sums(rows: DataFrame) -> DataFrame:
    """(run_id, bucket, items, check, second_check) of distinct list rows; the two 64-bit checksums don't depend on order."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "kind", "value")) for seed in (1, 2)]
    return rows.groupBy("run_id", "bucket").agg(F.count(F.lit(1)).alias("items"), hashes[0].alias("check"), hashes[1].alias("second_check"))


def changed_buckets(current: DataFrame, previous: DataFrame) -> list[tuple[str, int]]:
    """(run_id, bucket) of the buckets whose checksums differ or that only one side has: at most 256 a run."""
    sums = F.struct("items", "check", "second_check")
    sides = current.unionByName(previous).groupBy("run_id", "bucket").agg(
        F.count(F.lit(1)).alias("sides"), F.min(sums).alias("least"), F.max(sums).alias("greatest"))
    return [tuple(r) for r in sides.where("sides < 2 OR least != greatest").select("run_id", "bucket").collect()]


def latest_published(snapshot: DataFrame) -> DataFrame:
    """The list rows of the latest published run, with their buckets."""
    rows = snapshot.where(F.col("kind").isin("domain", "sha1"))
    latest = rows.agg(F.max("run_id").alias("run_id"))
    return bucketed(rows.join(F.broadcast(latest), "run_id", "left_semi")).distinct()


def previous_lists(runs: DataFrame, lists: DataFrame, published: DataFrame) -> DataFrame:
    """The rows of ``lists`` or of their checksums that each run is compared with, keyed by that run's id.

    The previous list of a run is the next lower run's list; the lowest run is compared with the published one.
    Runs are build days, so the ordered window over them is small.
    """
    order = Window.orderBy("run_id")
    chain = runs.select("run_id").distinct().withColumn("next_run", F.lead("run_id").over(order)).where("next_run IS NOT NULL")
    first_run = runs.agg(F.min("run_id").alias("next_run"))
    rest = [c for c in lists.columns if c != "run_id"]
    shifted = lists.join(F.broadcast(chain), "run_id").select(F.col("next_run").alias("run_id"), *rest)
    return shifted.unionByName(published.crossJoin(F.broadcast(first_run)).select(F.col("next_run").alias("run_id"), *rest))


def snapshot_diff(current: DataFrame, previous: DataFrame, changed: list[tuple[str, int]]) -> DataFrame:
    """(run_id, kind, value, change): values only in the run's list (added) or only in the previous one (removed).

    Both lists have their buckets, and only rows of ``changed`` buckets are read.
    """
    wanted = current.sparkSession.createDataFrame(changed, "run_id string, bucket int")
    runs, buckets = (sorted(set(c)) for c in zip(*changed)) if changed else ([], [])

    def read(rows: DataFrame, mark: str) -> DataFrame:
        rows = rows.where(F.col("run_id").isin(runs) & F.col("bucket").isin(buckets))
        return rows.join(F.broadcast(wanted), ["run_id", "bucket"], "left_semi").select(*LIST_COLUMNS, F.lit(True).alias(mark))

    both = read(current, "in_cur").join(read(previous, "in_prev"), LIST_COLUMNS, "full_outer")
    return both.where(F.col("in_cur").isNull() | F.col("in_prev").isNull()).select(
        *LIST_COLUMNS,
        F.when(F.col("in_cur").isNotNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def change_summary(runs: DataFrame, normal: DataFrame, verified: DataFrame, diff: DataFrame) -> DataFrame:
    """One row per run: list sizes, no-MX count, churn counts and whether anything changed."""
    sizes = normal.groupBy("run_id").agg(
        F.count_if(F.col("kind") == "domain").alias("domains"),
        F.count_if(F.col("kind") == "sha1").alias("hashes"),
    )
    no_mx = verified.groupBy("run_id").agg(F.count_if(~F.col("has_mx")).alias("no_mx"))
    churn = diff.groupBy("run_id").agg(
        F.count_if((F.col("kind") == "domain") & (F.col("change") == "added")).alias("domains_added"),
        F.count_if((F.col("kind") == "domain") & (F.col("change") == "removed")).alias("domains_removed"),
        F.count_if((F.col("kind") == "sha1") & (F.col("change") == "added")).alias("hashes_added"),
        F.count_if((F.col("kind") == "sha1") & (F.col("change") == "removed")).alias("hashes_removed"),
    )
    counts = ["domains", "hashes", "no_mx", "domains_added", "domains_removed", "hashes_added", "hashes_removed"]
    out = runs.select("run_id").distinct().join(sizes, "run_id", "left").join(no_mx, "run_id", "left").join(
        churn, "run_id", "left"
    )
    out = out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    return out.withColumn(
        "changed",
        (F.col("domains_added") + F.col("domains_removed") + F.col("hashes_added") + F.col("hashes_removed")) > 0,
    )


def ranked(items: DataFrame, groups: list[str], order: str) -> DataFrame:
    """The distinct rows of ``items`` with a 1-based ``line_no`` by ``order`` (code-point order) within each group, without
    one task per group: the items are range-partitioned and sorted, each partition numbers its rows, and the
    per-partition counts (a table of partitions x groups) give every partition its offset.
    """
    keys = [*groups, order]
    sorted_items = stored(
        items.repartitionByRange(*keys)
        .distinct()  # equal rows lie in one partition
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    per_part = sorted_items.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return (
        sorted_items.join(F.broadcast(offsets.select("_pid", *groups, "_offset", "_first")), ["_pid", *groups])
        .withColumn("line_no", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_offset", "_first")
    )


def publish_lists(normal: DataFrame, verified: DataFrame) -> DataFrame:
    """(run_id, list, line) for the domains, sha1 and mx lists of every run."""
    base = normal.select(
        "run_id",
        F.when(F.col("kind") == "domain", F.lit("domains")).otherwise(F.lit("sha1")).alias("list"),
        F.col("value").alias("line"),
    )
    mx = verified.where("has_mx").select("run_id", F.lit("mx").alias("list"), F.col("domain").alias("line"))
    return base.unionByName(mx)


def publish_text(items: DataFrame) -> DataFrame:
    """(run_id, list, line_no, line): each list's distinct items in code-point order."""
    return ranked(items, ["run_id", "list"], "line").select("run_id", "list", "line_no", "line")


def publish_json(items: DataFrame, groups: DataFrame, block: int = 10000) -> DataFrame:
    """(run_id, list, n_items, json): each list as one sorted JSON array document.

    Items are rendered in blocks of ``block`` consecutive ranks, each block a JSON fragment built in
    its own group; the document joins the fragments of a list in rank order. ``groups`` lists every
    (run_id, list) to render, so an empty list gives '[]'.
    """
    numbered = publish_text(items)
    frags = (
        numbered.withColumn("_blk", F.floor((F.col("line_no") - 1) / block))
        .groupBy("run_id", "list", "_blk")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.regexp_replace(
                F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"])),
                r"^\[|\]$",
                "",
            ).alias("_frag"),
        )
    )
    docs = frags.groupBy("run_id", "list").agg(
        F.sum("_n").cast("long").alias("n_items"),
        F.concat(
            F.lit("["),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_blk", "_frag"))), lambda s: s["_frag"]), ","),
            F.lit("]"),
        ).alias("json"),
    )
    return groups.select("run_id", "list").distinct().join(docs, ["run_id", "list"], "left").select(
        "run_id",
        "list",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("json", F.lit("[]")).alias("json"),
    )


def source_map_lines(smap: DataFrame) -> DataFrame:
    """(run_id, line_no, line) of 'location:domain' lines ordered by location, then domain."""
    ordered = ranked(smap.select("run_id", F.struct("location", "domain").alias("_k")), ["run_id"], "_k")
    return ordered.select("run_id", "line_no", F.concat_ws(":", "_k.location", "_k.domain").alias("line"))


# Reference SQL (DuckDB) for the snapshot rows of load_snapshot, over a view named published.
SNAPSHOT_ROWS_SQL = r"""
WITH lines AS (
  SELECT run_id,
         CASE file WHEN 'domains.txt' THEN 'domain'
                   WHEN 'domains_sha1.txt' THEN 'sha1'
                   WHEN 'domains_source_map.txt' THEN 'source_map' END AS kind,
         trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
                    || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
                    || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
                    || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
                    || chr(8287) || chr(12288)) AS line
  FROM published
)
SELECT DISTINCT run_id, kind,
       CASE WHEN kind = 'source_map' THEN left(line, length(line) - strpos(reverse(line), ':')) END AS location,
       CASE WHEN kind = 'source_map' THEN right(line, strpos(reverse(line), ':') - 1) ELSE line END AS value
FROM lines
WHERE kind IS NOT NULL AND length(line) > 0 AND (kind <> 'source_map' OR strpos(line, ':') > 0)
"""


SOURCE_MAP_FILE = "domains_source_map.txt"
LIST_NAMES = ("domains", "domains_sha1", "domains_mx", "domains_strict", "domains_strict_sha1")
LIST_FILES = {
    "domains.txt": ("normal", "domain"),
    "domains_sha1.txt": ("normal", "sha1"),
    "domains_strict.txt": ("dedicated", "domain"),
    "domains_strict_sha1.txt": ("dedicated", "sha1"),
}


def run_files(normal: DataFrame, dedicated: DataFrame, verified: DataFrame, smap: DataFrame) -> DataFrame:
    """(run_id, file, line_no, line) of every file a publishing run writes."""
    items = None
    for mode, rows in {"normal": normal, "dedicated": dedicated}.items():
        file = F.create_map(*[F.lit(x) for f, (m, kind) in LIST_FILES.items() if m == mode for x in (kind, f)])[F.col("kind")]
        part = rows.select("run_id", file.alias("file"), F.col("value").alias("line")).where("file IS NOT NULL")
        items = part if items is None else items.unionByName(part)
    items = items.unionByName(
        verified.where("has_mx").select("run_id", F.lit("domains_mx.txt").alias("file"), F.col("domain").alias("line"))
    )
    text = ranked(items, ["run_id", "file"], "line").select("run_id", "file", "line_no", "line")
    smap_lines = source_map_lines(smap).select(
        "run_id", F.lit("domains_source_map.txt").alias("file"), "line_no", "line"
    )
    return text.unionByName(smap_lines)


def write_run_files(lines: DataFrame, summary: DataFrame, folder: str) -> None:
    """Write one run's text files, the JSON twins of its lists and its change summary to the new ``folder``.

    The folder appears with all files complete. A list without items has an empty text file and the array [].
    """
    write_files(_run_chunks(lines, summary, F.lit("")), folder)


def write_runs(lines: DataFrame, summary: DataFrame, folder: str) -> None:
    """Write the same files for every run of ``summary`` at once, each run's to the new folder ``<folder>/<run_id>``."""
    write_files(_run_chunks(lines, summary, F.concat("run_id", F.lit("/"))), folder, apart=True)


def _run_chunks(lines: DataFrame, summary: DataFrame, place: Column) -> DataFrame:
    def named(*names: str) -> DataFrame:
        return summary.select(place.alias("place"), F.explode(F.array(*map(F.lit, names))).alias("name")).select(F.concat("place", "name").alias("name"))

    twins = lines.where(F.col("file") != SOURCE_MAP_FILE)
    facts = summary.select(F.concat(place, F.lit("change_summary.json")).alias("name"), F.lit(0).cast("long").alias("nth"),
                           F.concat(F.to_json(F.struct(*summary.columns)), F.lit("\n")).cast("binary").alias("content"))
    empty = named(*(f"{n}.txt" for n in LIST_NAMES), SOURCE_MAP_FILE)
    return with_empty_files(text_chunks(lines, F.concat(place, "file")), empty).unionByName(facts).unionByName(
        json_chunks(twins, F.concat(place, F.regexp_replace("file", r"txt\z", "json")), named(*(f"{n}.json" for n in LIST_NAMES))))


def read_run_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """(run_id, file, line_no, line) of the files that ``write_run_files`` wrote to each run's folder.

    A text file may be read in several splits; each counts its own lines, and the lines of the splits before it are added.
    JSON files hold an item list over several lines, so they are read whole.
    """
    found = None
    for run_id, folder in folders.items():
        text = spark.read.option("lineSep", "\n").text(f"{folder}/*.txt").select(
            F.lit(run_id).alias("run_id"), F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_at"))
        docs = spark.read.text(f"{folder}/domains*.json", wholetext=True).select(
            F.lit(run_id).alias("run_id"), F.col("_metadata.file_name").alias("file"),
            F.posexplode(F.from_json("value", "array<string>")).alias("line_no", "line"))
        both = text.unionByName(docs, allowMissingColumns=True)
        found = both if found is None else found.unionByName(both)
    found = stored(found)
    splits = found.where("_at IS NOT NULL").groupBy("run_id", "file", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("run_id", "file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)  # over one row per split
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = found.drop("line_no").join(F.broadcast(splits), ["run_id", "file", "_split"]).select(
        "run_id", "file", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), "line")
    items = found.where("_at IS NULL").select("run_id", "file", (F.col("line_no") + 1).cast("long").alias("line_no"), "line")
    return numbered.unionByName(items)


def check_run_files(expected: DataFrame, found: DataFrame) -> DataFrame:
    """(run_id, file, items, first_item, last_item, mismatches) of every file of the runs in ``expected``.

    ``expected`` holds the lines of the text files; each list's JSON twin has to hold the same items. Lines are first compared
    by the checksums of blocks of them, then one by one where these differ.
    """
    twins = expected.where(F.col("file") != SOURCE_MAP_FILE).withColumn("file", F.regexp_replace("file", r"txt\z", "json"))
    block = F.floor(F.col("line_no") / CHUNK_LINES).alias("block")
    found, wanted = found.select("*", block), expected.unionByName(twins).select("*", block)
    key = ["run_id", "file", "block"]

    def sums(lines: DataFrame, name: str) -> DataFrame:
        hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (1, 2)]
        return lines.groupBy(*key).agg(F.struct(F.count(F.lit(1)), *hashes).alias(name))

    differ = materialize(sums(found, "a").join(sums(wanted, "b"), key, "full_outer").where("NOT a <=> b").select(*key))
    few = broadcast_if_small(differ)
    both = found.join(few, key, "left_semi").join(wanted.join(few, key, "left_semi").withColumnRenamed("line", "wanted"),
                                                  ["run_id", "file", "line_no"], "full_outer")
    mismatches = both.groupBy("run_id", "file").agg(F.count_if(~F.col("line").eqNullSafe(F.col("wanted"))).alias("mismatches"))
    checked = found.groupBy("run_id", "file").agg(
        F.count(F.lit(1)).alias("items"), F.min_by("line", "line_no").alias("first_item"), F.max_by("line", "line_no").alias("last_item"))
    names = [SOURCE_MAP_FILE, *(f"{n}.{end}" for n in LIST_NAMES for end in ("txt", "json"))]
    files = expected.select("run_id").distinct().select("run_id", F.explode(F.array(*map(F.lit, names))).alias("file"))
    return files.join(checked, ["run_id", "file"], "left").join(mismatches, ["run_id", "file"], "left").fillna(0, ["items", "mismatches"])


def read_lists(spark: SparkSession, run_id: str, folder: str) -> DataFrame:
    """(run_id, kind, value) of the normal lists whose files ``write_run_files`` wrote to the run's ``folder``."""
    lines = spark.read.option("lineSep", "\n").text([f"{folder}/domains.txt", f"{folder}/domains_sha1.txt"])
    kind = F.when(F.col("_metadata.file_name") == "domains.txt", F.lit("domain")).otherwise(F.lit("sha1"))
    return lines.select(F.lit(run_id).alias("run_id"), kind.alias("kind"), "value")


def hash_ranges(lists: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, prefix, items, content, checksum, changed): each run's hash list in 256 files by its first two digits.

    content is a file's text: the hashes without their prefix in code-point order, one per line. A service fetches the
    range of an address it checks, so it neither loads the list nor tells the domain. A range is changed if its checksum
    differs from that in the next lower run, and in the lowest run always. Each range is one value: a 256th of a list.
    """
    digits = F.explode(F.array(*[F.lit(f"{i:02x}") for i in range(256)]))
    rest = F.array_sort(F.collect_list(F.expr("substring(value, 3)")))
    found = lists.where("kind = 'sha1'").select("run_id", "value").distinct().groupBy("run_id", F.substring("value", 1, 2).alias("prefix")).agg(
        F.count(F.lit(1)).alias("items"), F.array_join(F.transform(rest, lambda v: F.concat(v, F.lit("\n"))), "").alias("content"))
    ranges = runs.select("run_id").distinct().select("run_id", digits.alias("prefix")).join(found, ["run_id", "prefix"], "left").fillna(
        {"items": 0, "content": ""}).withColumn("checksum", F.sha1(F.col("content").cast("binary")))
    before = F.lag("checksum").over(Window.partitionBy("prefix").orderBy("run_id"))
    return ranges.withColumn("changed", ~F.col("checksum").eqNullSafe(before))
