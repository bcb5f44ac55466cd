"""Landed list files: one plain file per run and feed, of any size.

A file ``<run_id>/<source_id>`` below the landing folder, its names percent-encoded, holds a feed's list of that run.
Spark cuts large files at line ends, so that many tasks read one list.
"""

from __future__ import annotations

import re
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.text import decodable, decode_text, escaped_bytes
from mailsieve.operators import ingest as ing
from mailsieve.operators.extract import FALLBACK_TOKEN, line_candidates
from mailsieve.session import fresh_dir, materialize, stored
from mailsieve.sources.plain_files import file_sizes

#: Charsets in which the byte of a line feed is always one. Files in others are read whole.
BY_LINE = r"(?i)^(UTF-8|US-ASCII|ISO-8859-.*|windows-.*|IBM.*|KOI8-.*|GBK|GB18030|Big5.*|Shift_JIS|EUC-.*|TIS-620|x-Mac.*)\z"
MARK = b"\xef\xbb\xbf"
FILE = ["run_id", "source_id"]


def _owner(path: Column) -> list[Column]:
    return [F.url_decode(F.element_at(F.split(path, "/"), i)).alias(c) for i, c in ((-2, "run_id"), (-1, "source_id"))]


def _pieces(spark: SparkSession, folder: str, known: DataFrame) -> DataFrame:
    """Every file's bytes in pieces that end at line ends, with their place in the file.

    ``known`` has a row per file. Only files in charsets without a fixed line feed are read whole.
    """
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(folder)
    path = F.url_decode("_metadata.file_path")  # the reader encodes paths once more
    place = F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("nth")).alias("place")
    lines = lines.select(*_owner(path), place, F.col("value").cast("binary").alias("bytes"))
    lines = lines.join(F.broadcast(known.where("by_line").drop("path")), FILE)
    wide = known.where("NOT by_line AND file_bytes > 0")
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", row.path) for row in wide.select("path").collect()]
    if not paths:
        return lines
    whole = spark.read.format("binaryFile").load(paths).select(
        *_owner(F.col("path")), F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("nth")).alias("place"),
        F.col("content").alias("bytes"))
    return lines.unionByName(whole.join(F.broadcast(wide.drop("path")), FILE))


def _file_facts(lines: DataFrame) -> DataFrame:
    """What is known of each file once all its pieces are seen.

    Pieces are summed up by the part of the file that a task read, then by file. So the many rows have plain numbers only,
    which Spark adds up in place instead of sorting the pieces.
    """
    double, single = (F.bool_or(F.contains("bytes", F.lit(q))).alias(n) for q, n in ((b'"', "double"), (b"'", "single")))
    parts = lines.groupBy(*FILE, "file_bytes", F.col("place.start").alias("start")).agg(
        F.min("place.nth").alias("low"), F.max("place.nth").alias("high"), F.bool_and("decodes").alias("decode"), double, single,
        F.sum(F.length("bytes") + 1).alias("read"))
    first, last = (F.struct("start", F.col(n).alias("nth")) for n in ("low", "high"))
    facts = parts.groupBy(*FILE).agg(
        F.bool_and("decode").alias("all_decode"), (F.bool_or("single") & ~F.bool_or("double")).alias("in_double"),
        F.min(first).alias("first"), F.max(last).alias("last"), (F.first("file_bytes") - F.sum("read")).alias("unread"))
    # The reader leaves out a byte-order mark at a file's start, and no line feed is read after an unended last line.
    return facts.withColumns({"marked": F.col("unread") > 1, "ended": F.col("unread").isin(0, len(MARK))})


def ingest_list_files(spark: SparkSession, folder: str, runs: DataFrame, feeds: DataFrame, rules: DataFrame,
                      out_dir: str | None = None) -> DataFrame:
    """(run_id, source_id, state, bytes, found, domains) of every run and list feed, with a file or without.

    state is the first that applies: missing (no file, although the feed isn't optional), empty (no bytes, or no file),
    undecodable, no_results, ok. found counts the valid names with repeats, domains without. A file without a valid name
    is searched for names in other text, like any fetch. Below ``out_dir``, ``entries`` gets the valid names by run, and
    ``errors`` the required files that are missing. Runs and feeds are short lists, and so are their files.
    """
    out = out_dir or fresh_dir(spark, "list-files")
    sizes = [(*map(unquote_plus, path.split("/")[-2:]), path, size) for path, size in file_sizes(spark, folder)]
    landed = spark.createDataFrame(sizes, "run_id string, source_id string, path string, file_bytes long")
    files = runs.select("run_id").distinct().crossJoin(feeds.select("source_id", "role", "charset", "optional")).join(landed, FILE, "left")
    known = files.where("file_bytes IS NOT NULL").withColumn("by_line", F.col("charset").rlike(BY_LINE))

    lines_path = f"{out}/lines"
    _pieces(spark, folder, known).withColumn("decodes", decodable(F.col("bytes"), F.col("charset"))).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    facts = materialize(_file_facts(lines))
    is_first, is_last = F.col("place") == F.col("first"), F.col("place") == F.col("last")
    lines = lines.join(F.broadcast(facts.where("all_decode")), FILE).withColumn(
        "bytes", F.when(is_first & F.col("marked"), F.concat(F.lit(MARK), "bytes")).otherwise(F.col("bytes")))

    def entries(candidates: Column, of: DataFrame) -> DataFrame:
        rows = of.select(*FILE, F.lit(0).alias("fetch_seq"), "role", candidates.alias("candidates"))
        return ing.valid_entries(rows, rules).select(*FILE, "role", "domain", "mentions")

    entries(line_candidates(decode_text(F.col("bytes"), F.col("charset"))), lines).write.partitionBy("run_id").parquet(f"{out}/named")
    named = _read(spark, f"{out}/named")
    # a file's first and last line border on the quotes around its literal, the others on escaped line ends
    quote = F.when(F.col("in_double"), '"').otherwise("'")
    literal = F.concat(F.when(is_first, quote).otherwise(""), escaped_bytes(F.col("bytes"), F.col("in_double")),
                       F.when(is_last & ~F.col("ended"), quote).otherwise(""))
    # These lines are stored, else the costly search below would run over all lines before the join leaves most of them out.
    nameless = stored(lines.join(F.broadcast(materialize(named.select(*FILE).distinct())), FILE, "left_anti"))
    searched = entries(F.regexp_extract_all(literal, F.lit(FALLBACK_TOKEN), 1), nameless)
    named.unionByName(searched).write.partitionBy("run_id").parquet(f"{out}/entries")

    counts = _read(spark, f"{out}/entries").groupBy(*FILE).agg(F.sum("mentions").alias("found"), F.count(F.lit(1)).alias("domains"))
    state = (
        F.when(F.col("file_bytes").isNull() & ~F.col("optional"), "missing")
        .when(F.coalesce("file_bytes", F.lit(0)) == 0, "empty")
        .when(~F.col("all_decode"), "undecodable")
        .when(F.col("domains").isNull(), "no_results")
        .otherwise("ok")
    )
    report = files.join(facts.select(*FILE, "all_decode"), FILE, "left").join(counts, FILE, "left").select(
        *FILE, state.alias("state"), *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in (
            ("file_bytes", "bytes"), ("found", "found"), ("domains", "domains"))])
    report.write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    report.where("state = 'missing'").select(*FILE, F.lit("a required file is missing").alias("error")).write.parquet(f"{out}/errors")
    return report


def _read(spark: SparkSession, path: str) -> DataFrame:
    schema = "source_id string, role string, domain string, mentions long, run_id string"
    return spark.read.schema(schema).parquet(path)
