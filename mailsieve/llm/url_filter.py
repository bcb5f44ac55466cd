"""Filtering URLs by rules, and by character models where no rule fits.

The URLs that rules allow and those that they block train one model each: a Markov model whose contexts have 0 to 4
characters, each smoothed by the next shorter one. A URL's score is the difference of its log-likelihoods per
character. It is let through if the score reaches a threshold that tells held-out URLs of both kinds apart best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.session import fresh_dir

#: Characters in the longest context. URLs start with as many of these marks.
ORDER = 4
START = "\x02" * ORDER
#: Characters that a model without counts deems equally likely.
ALPHABET = 1 << 16
#: One URL in this many calibrates the threshold instead of training the models.
HELD_OUT = 10
SIDES = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case, and the path after it up to
    ``?`` or ``#``. Both are empty for a null URL and for one without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(verdict, rule) of the longest rule that fits, else nulls.

    A rule such as ``example.com/en/`` fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        own, slash, rest = rule.partition("/")
        fits.append((((host == own) | host.endswith("." + own)) & path.startswith(slash + rest), verdict, rule))
    return tuple(F.coalesce(*[F.when(f[0], F.lit(f[i])) for f in fits], F.lit(None).cast("string")) for i in (1, 2))


def grams(url: str) -> list[str]:
    """Each character of a URL with the characters before it."""
    marked = START + url
    return [marked[i : i + ORDER + 1] for i in range(len(url))]


def gram_counts(urls: DataFrame) -> DataFrame:
    """(gram, allow, block): how often each gram occurs in the URLs of either ``side``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = {side: Counter() for side in SIDES}
            for url, side in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                found[side].update(grams(url))
            keys = list({**found["allow"], **found["block"]})
            yield pa.RecordBatch.from_pydict({"gram": pa.array(keys, pa.string())} | {
                s: pa.array([found[s][k] for k in keys], pa.int64()) for s in SIDES})

    rows = urls.select("url", "side").mapInArrow(counted, "gram string, allow long, block long")
    return rows.groupBy("gram").agg(*[F.sum(s).alias(s) for s in SIDES])


def gram_weights(counts: DataFrame) -> DataFrame:
    """(gram, weight): by how many bits a gram's last character is likelier in allowed URLs than in blocked ones.

    With t different characters seen n times in all after a context, the next shorter context decides t times in n + t.
    Every group below holds one row per character at most.
    """
    known = None
    for length in range(1, ORDER + 2):
        rows = counts.groupBy(F.expr(f"right(gram, {length})").alias("gram")).agg(*[F.sum(s).alias(s) for s in SIDES])
        context = Window.partitionBy(F.expr(f"left(gram, {length - 1})"))
        rows = rows.select("gram", *SIDES, *[
            f(s).over(context).alias(f"{name}_{s}") for s in SIDES
            for name, f in (("seen", F.sum), ("kinds", lambda s: F.count_if(F.col(s) > 0)))])
        if known is None:
            rows = rows.withColumns({f"p_{s}": F.lit(1 / ALPHABET) for s in SIDES})
        else:
            rows = rows.withColumn("shorter", F.expr(f"right(gram, {length - 1})")).join(
                known.withColumnRenamed("gram", "shorter"), "shorter")
        chance = {s: F.when(F.col(f"kinds_{s}") == 0, F.col(f"p_{s}")).otherwise(
            (F.col(s) + F.col(f"kinds_{s}") * F.col(f"p_{s}")) / (F.col(f"seen_{s}") + F.col(f"kinds_{s}"))) for s in SIDES}
        path = fresh_dir(counts.sparkSession, "gram-chances")
        rows.select("gram", *[c.alias(f"p_{s}") for s, c in chance.items()]).write.parquet(path)
        known = counts.sparkSession.read.parquet(path)
    return known.select("gram", (F.log2("p_allow") - F.log2("p_block")).alias("weight"))


def _asked(rows: DataFrame) -> DataFrame:
    """(block, gram): the distinct grams of each block of rows."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = {}
            for block, url in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                own.setdefault(block, set()).update(grams(url or ""))
            for block, keys in own.items():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block] * len(keys), pa.int64()), "gram": pa.array(list(keys), pa.string())})

    return rows.select("block", "url").mapInArrow(found, "block long, gram string").distinct()


def _scored(rows: pa.Table, weights: pa.Table) -> pa.Table:
    weight = dict(zip(weights["gram"].to_pylist(), weights["weight"].to_pylist()))
    scores = [sum(map(weight.__getitem__, grams(u))) / len(u) if u else 0.0 for u in rows["url"].to_pylist()]
    return rows.select(["page_id", "url"]).append_column("score", pa.array(scores, pa.float64()))


def threshold(scored: DataFrame) -> float:
    """The score that parts URLs of both sides with the smallest sum of error rates; 0 if one side has none."""
    bins = scored.groupBy(F.round(F.col("score") * 100).cast("long").alias("bin")).agg(
        *[F.count_if(F.col("side") == s).alias(s) for s in SIDES]).orderBy("bin").collect()
    allowed, blocked = (sum(r[s] for r in bins) for s in SIDES)
    if not allowed or not blocked:
        return 0.0
    errors, best = 1.0, (1.0, 0.0)  # with the cut below all bins, every blocked URL passes
    for row, after in zip(bins, [*bins[1:], None]):
        errors += row["allow"] / allowed - row["block"] / blocked
        cut = (row["bin"] + (after["bin"] if after else row["bin"] + 1)) / 200
        best = min(best, (errors, cut), key=lambda e: (round(e[0], 9), abs(e[1])))
    return best[1]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, url, host, path, rule, score, verdict) of every page.

    ``rules`` are pairs of a verdict, allow or block, and a host with the start of a path. The verdict is that of the
    longest fitting rule, else the models'. Each URL counts once in the models, however many pages have it. Null and
    empty URLs score 0. Without any URL that a rule decides, all pass. Repeated rows come out repeated.

    The pages are scored in blocks of 8192 rows, each of which gets the weights of its own grams; so a gram that most
    URLs share is sent once per block, not once per URL.
    """
    spark, path = pages.sparkSession, fresh_dir(pages.sparkSession, "urls")
    block = F.shiftright(F.monotonically_increasing_id(), 13)
    pages.select(block.alias("block"), "page_id", "url").write.parquet(path)
    rows = spark.read.parquet(path)
    verdict, rule = fitting_rule(*host_and_path(F.col("url")), rules)
    known = rows.select("url", verdict.alias("side")).where("side IS NOT NULL").distinct()
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    asked_path = fresh_dir(spark, "asked-grams")
    _asked(rows).write.parquet(asked_path)
    asked = spark.read.parquet(asked_path)
    unseen = asked.select("gram", *[F.lit(0).cast("long").alias(s) for s in SIDES]).distinct()
    weights = asked.join(gram_weights(gram_counts(known.where(~held_out)).unionByName(unseen)), "gram")
    kind = pages.schema["page_id"].dataType.simpleString()
    scored_path = fresh_dir(spark, "scored-urls")
    rows.groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(
        _scored, f"page_id {kind}, url string, score double").write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    cut = threshold(scored.select("url", verdict.alias("side"), "score").where(held_out & F.col("side").isNotNull()).distinct())
    host, path_ = host_and_path(F.col("url"))
    judged = F.coalesce(verdict, F.when(F.col("score") >= cut, F.lit("allow")).otherwise(F.lit("block")))
    return scored.select("page_id", "url", host.alias("host"), path_.alias("path"), rule.alias("rule"), "score", judged.alias("verdict"))
