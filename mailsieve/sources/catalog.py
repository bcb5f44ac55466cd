"""The feed catalog: validation, quarantine and the normalized accepted catalog."""

from __future__ import annotations

import json
import re
import warnings

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.functions.text import java_charset, strip_ws

ROLES = ("block", "allow", "grey")
FORMATS = ("list", "json", "html", "sha1", "frames", "addresses")


#: What the two regex dialects read differently: escapes, named groups, braces and character classes.
DIALECT = re.compile(
    r"\\.|\(\?P<\w+>|\(\?P=\w+\)|\{(?=,\d*\})|\{(?!\d+\}|\d*,\d*\})|\[\^?\]?(?:\\.|[^\]\\])*\]", re.S)


def to_java_regex(pattern):
    """A Python pattern in the Java dialect that Spark runs, or None if it is invalid or captures nothing.

    Named groups become numbered ones, and characters that only Java reads as syntax are escaped. The flags make
    line ends and character classes mean what they do in Python.
    """
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", FutureWarning)  # of set notation that the escapes below keep literal
            compiled = re.compile(pattern or "")
    except (re.error, OverflowError, RecursionError):
        return None
    if compiled.groups < 1:
        return None

    def in_java(match):
        part = match[0]
        if part.startswith("(?P<"):
            return "("
        if part.startswith("(?P="):
            return rf"(?:\{compiled.groupindex[part[4:-1]]})"
        if part == "{":
            return "{0" if pattern.startswith(",", match.end()) else r"\{"
        if part.startswith("["):
            head = 2 if part.startswith("[^") else 1
            return part[:head] + re.sub(r"(?s)\\.|^\]|\[|&(?=&)", lambda c: c[0] if len(c[0]) > 1 else "\\" + c[0], part[head:-1]) + "]"
        return {r"\Z": r"\z", r"\v": r"\x0B"}.get(part, part)

    return "(?dU)" + DIALECT.sub(in_java, pattern)


def _usable_patterns(feeds: DataFrame) -> Column:
    """Each feed's regex chain in the Java dialect, with null for a pattern that can't be used.

    The catalog's distinct patterns are few, so each is translated and compiled by the JVM once, before any
    job runs it. Java refuses some that Python takes, such as conditional groups.
    """
    compiled = feeds.sparkSession.sparkContext._jvm.java.util.regex.Pattern.compile
    found = {}
    for (pattern,) in feeds.select(F.explode("patterns")).distinct().collect():
        translated = to_java_regex(pattern)
        try:
            if translated is not None and compiled(translated):
                found[pattern] = translated
        except IllegalArgumentException:
            continue
    known = F.from_json(F.lit(json.dumps(found)), "map<string,string>")
    return F.transform("patterns", lambda p: F.try_element_at(known, p))


def _normalized(feeds: DataFrame) -> DataFrame:
    # The catalog is keyed by source_id; should a name ever repeat, one row is chosen
    # deterministically so that every job sees the same catalog.
    w = Window.partitionBy("source_id").orderBy(
        F.col("priority").asc_nulls_last(), "location", "format", "role"
    )
    return (
        feeds.withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .drop("_n")
        .withColumn("role_n", F.lower(strip_ws(F.col("role"))))
        .withColumn("format_n", F.lower(strip_ws(F.col("format"))))
        .withColumn("charset", java_charset(feeds, "encoding"))
        .withColumn("java_patterns", F.when(F.col("format_n") == "html", _usable_patterns(feeds)))
    )


def feed_catalog_check(feeds: DataFrame) -> DataFrame:
    """One row per rejected feed and reason (source_id, reason)."""
    return _rejections(_normalized(feeds))


def _rejections(f: DataFrame) -> DataFrame:
    checks = [
        ("bad_role", ~F.col("role_n").isin(*ROLES) | F.col("role_n").isNull()),
        ("bad_format", ~F.col("format_n").isin(*FORMATS) | F.col("format_n").isNull()),
        (
            "bad_pattern",
            (F.col("format_n") == "html") & F.col("patterns").isNotNull()
            & F.exists("java_patterns", lambda p: p.isNull()),
        ),
        ("bad_encoding", F.col("encoding").isNotNull() & F.col("charset").isNull()),
        ("bad_location", F.coalesce(F.length(strip_ws(F.col("location"))), F.lit(0)) == 0),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        f.select("source_id", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def accepted_feeds(feeds: DataFrame) -> DataFrame:
    """The catalog rows no check rejected, with role and format normalized.

    Columns: source_id, priority, location (trimmed), format, role, patterns (Java dialect),
    unescape, charset, polled, optional, managed.
    """
    f = _normalized(feeds)
    rejected = _rejections(f).select("source_id").distinct()
    return f.join(rejected, "source_id", "left_anti").select(
        "source_id",
        "priority",
        strip_ws(F.col("location")).alias("location"),
        F.col("format_n").alias("format"),
        F.col("role_n").alias("role"),
        F.col("java_patterns").alias("patterns"),
        F.coalesce(F.col("unescape"), F.lit(False)).alias("unescape"),
        "charset",
        F.coalesce(F.col("polled"), F.lit(False)).alias("polled"),
        F.coalesce(F.col("optional"), F.lit(False)).alias("optional"),
        F.coalesce(F.col("managed"), F.lit(False)).alias("managed"),
    )
