"""Landed fetches: one row per fetch with its catalog facts and a usability state."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.text import decodable
from mailsieve.session import broadcast_if_small, materialize

FETCH_KEY = ["run_id", "source_id", "fetch_seq"]


def distinct_fetches(payloads: DataFrame) -> DataFrame:
    """Collapse repeated landings: rows equal in (run_id, source_id, fetch_seq) are copies.

    Repeats are found from the key columns alone, so only their bodies are shuffled.
    """
    counts = payloads.groupBy(*FETCH_KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = materialize(counts.select(*[F.col(c).alias(f"_{c}") for c in FETCH_KEY]))
    if repeated.isEmpty():
        return payloads
    keys = broadcast_if_small(repeated)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FETCH_KEY])
    return payloads.join(keys, same, "left_anti").unionByName(
        payloads.join(keys, same, "left_semi").dropDuplicates(FETCH_KEY))


def fetch_states(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct fetch of an accepted feed, with its state, its catalog facts and its body.

    state is the first that applies: missing, fetch_error, http_error (status 400 or more), empty,
    undecodable (not valid in the feed's charset), ok. The body is kept for the extractors and is
    nulled for unusable fetches so that nothing downstream decodes them.
    """
    feeds = broadcast_if_small(catalog)
    landed = payloads.select(*FETCH_KEY, "http_status", "fetch_error", "body").join(feeds, "source_id", "left_semi")
    joined = distinct_fetches(landed).join(feeds, "source_id")
    body = F.col("body")
    state = (
        F.when(F.col("fetch_error") == "missing", F.lit("missing"))
        .when(F.col("fetch_error").isNotNull(), F.lit("fetch_error"))
        .when(F.coalesce(F.col("http_status") >= 400, F.lit(False)), F.lit("http_error"))
        .when(body.isNull() | (F.length(body) == 0), F.lit("empty"))
        .when(~F.coalesce(decodable(body, F.col("charset")), F.lit(False)), F.lit("undecodable"))
        .otherwise(F.lit("ok"))
    )
    return (
        joined.withColumn("state", state)
        .withColumn("usable", F.col("state") == "ok")
        .withColumn("bytes", F.coalesce(F.length(body), F.lit(0)).cast("long"))
        .withColumn("body", F.when(F.col("usable"), body))
    )


SCAN_COLUMNS = [*FETCH_KEY, "format", "role", "priority", "state", "usable", "bytes"]


def scan_feeds(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """The scan report: one row per distinct fetch of an accepted feed, without the body."""
    return fetch_states(payloads, catalog).select(*SCAN_COLUMNS)


def select_sources(fetches: DataFrame, only: str | None = None, skip: Iterable[str] = ()) -> DataFrame:
    """Restrict a build to one feed and/or drop named feeds.

    Skip wins over only, and policy feeds (allow, grey) are exempt from only but not from skip.
    Comparison is exact. With the defaults the input passes unchanged.
    """
    skip = list(skip)
    out = fetches
    if skip:
        out = out.where(~F.col("source_id").isin(skip))
    if only is not None:
        out = out.where((F.col("source_id") == F.lit(only)) | F.col("role").isin("allow", "grey"))
    return out
