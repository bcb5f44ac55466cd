"""Validation of candidates and ingestion of fetches into role-tagged domain entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.functions.domains import domain_sha1, domain_syntax_ok, normalize_domain
from mailsieve.functions.suffix import with_public_suffix
from mailsieve.operators.extract import CARRIED, extract_all, extract_hashes, fallback_candidates
from mailsieve.session import broadcast_if_small
from mailsieve.sources.fetches import FETCH_KEY

ENTRY_COLUMNS = [*FETCH_KEY, "role", "domain", "mentions"]


def validate_candidates(raws: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct raw candidate: raw, domain, syntax_ok, suffix, registrable, is_valid."""
    distinct_raw = raws.select("raw").where(F.col("raw").isNotNull()).distinct()
    normalized = distinct_raw.withColumn("domain", normalize_domain(F.col("raw"))).withColumn(
        "syntax_ok", domain_syntax_ok(F.col("domain")))
    known = with_public_suffix(normalized.withColumn("_name", F.when(F.col("syntax_ok"), F.col("domain"))), rules, "_name")
    return known.drop("_name").withColumn("is_valid", F.col("registrable").isNotNull()).select(
        "raw", "domain", "syntax_ok", "suffix", "registrable", "is_valid")


def _mentions(extracted: DataFrame) -> DataFrame:
    """Syntax-checked names of each fetch with their mention counts, repeats folded map-side."""
    return (
        extracted.select(*FETCH_KEY, "role", F.explode("candidates").alias("raw"))
        .select(*FETCH_KEY, "role", normalize_domain(F.col("raw")).alias("domain"))
        .where(domain_syntax_ok(F.col("domain")))
        .groupBy(*FETCH_KEY, "role", "domain")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def valid_entries(extracted: DataFrame, rules: DataFrame) -> DataFrame:
    """The valid names among the candidates of each fetch, with their mention counts.

    A fetch may be spread over several rows.
    """
    return with_public_suffix(_mentions(extracted), rules).where(F.col("registrable").isNotNull()).select(*ENTRY_COLUMNS)


def _counted_items(rows: DataFrame, items: Column, name: str) -> DataFrame:
    """The distinct items of each fetch with their number of mentions, where a fetch is one row.

    Repeats are counted within the row's sorted items, so nothing is shuffled.
    """
    rows = rows.select(*FETCH_KEY, "role", F.array_sort(F.array_compact(items)).alias("_items"))
    is_first = F.transform("_items", lambda x, i: F.when((i == 0) | (x != F.get("_items", i - 1)), i))
    rows = rows.withColumn("_firsts", F.array_compact(is_first))
    counted = F.transform("_firsts", lambda at, i: F.struct(
        F.get("_items", at).alias(name), (F.coalesce(F.get("_firsts", i + 1), F.size("_items")) - at).cast("long").alias("mentions")))
    return rows.select(*FETCH_KEY, "role", F.inline(counted))


def fetch_entries(extracted: DataFrame, rules: DataFrame) -> DataFrame:
    """The valid names among the candidates of each fetch, with their mention counts, where a fetch is one row."""
    names = _counted_items(extracted, F.transform("candidates", normalize_domain), "domain").where(domain_syntax_ok(F.col("domain")))
    return with_public_suffix(names, rules).where(F.col("registrable").isNotNull()).select(*ENTRY_COLUMNS)


def fallback_fetches(parsed: DataFrame, primary_entries: DataFrame) -> DataFrame:
    """Keys of parsed fetches whose extractor gave no valid name."""
    with_valid = primary_entries.select(*FETCH_KEY).distinct()
    return parsed.where("parsed").select(*FETCH_KEY).join(with_valid, FETCH_KEY, "left_anti")


def ingest(fetches: DataFrame, rules: DataFrame, keep=None) -> dict[str, DataFrame]:
    """Extraction, fallback search and validation of every usable fetch.

    Returns the intermediate tables by name: ``extracted`` (one row per usable name-bearing fetch),
    ``parsed`` (whether each of these could be read), ``fallback`` (fallback candidates of the fetches that
    needed them) and ``entries`` (run_id, source_id, fetch_seq, role, domain, mentions), one row per name of a fetch.
    ``keep`` (for example a checkpoint) is applied to what several later stages read. The candidates aren't among it: they
    take as much room as the bodies and are read again from these.
    """
    keep = keep or (lambda df: df)
    extracted = extract_all(fetches)
    parsed = keep(extracted.select(*FETCH_KEY, "parsed"))
    # The primary entries decide which fetches need the fallback search, so they are written once
    # and read by both the decision and the result.
    primary = keep(fetch_entries(extracted, rules))
    need = keep(fallback_fetches(parsed, primary))
    bodies = fetches.join(broadcast_if_small(need), FETCH_KEY, "left_semi")
    fallback = keep(fallback_candidates(bodies.select(*FETCH_KEY, *CARRIED, "body")))
    secondary = fetch_entries(fallback, rules)
    return {
        "extracted": extracted,
        "parsed": parsed,
        "fallback": fallback,
        "entries": primary.unionByName(keep(secondary)),
    }


def hash_entries(fetches: DataFrame) -> DataFrame:
    """(run_id, source_id, fetch_seq, role, sha1) of usable hash-feed fetches, repeats folded."""
    return _counted_items(extract_hashes(fetches, True), F.col("candidates"), "sha1")


def poll_convergence(scan: DataFrame, extracted: DataFrame, entries: DataFrame, first_only: bool = False) -> DataFrame:
    """Which polls of each rotating feed count, per run.

    A poll's new_names counts its distinct names that no lower poll of the feed and run had. A feed
    stops at its first poll that is unusable, unparsed, without entries, or the fourth poll in a row
    with nothing new; polls up to and including that one are kept. With first_only, only the lowest
    poll of each feed and run is kept.
    """
    polls = scan.where(F.col("polled") if "polled" in scan.columns else F.lit(True))
    polled_entries = entries.join(broadcast_if_small(polls.select(*FETCH_KEY)), FETCH_KEY, "left_semi")
    first_seen = polled_entries.groupBy("run_id", "source_id", "domain").agg(
        F.min("fetch_seq").alias("fetch_seq")
    )
    new_names = first_seen.groupBy(*FETCH_KEY).agg(F.count(F.lit(1)).alias("new_names"))
    has_rows = polled_entries.select(*FETCH_KEY).distinct().withColumn("has_rows", F.lit(True))
    parsed = extracted.select(*FETCH_KEY, "parsed")
    by_feed = Window.partitionBy("run_id", "source_id").orderBy("fetch_seq")
    last4 = by_feed.rowsBetween(-3, 0)
    df = (
        polls.select(*FETCH_KEY, "usable")
        .join(parsed, FETCH_KEY, "left")
        .join(has_rows, FETCH_KEY, "left")
        .join(new_names, FETCH_KEY, "left")
        .withColumn("new_names", F.coalesce("new_names", F.lit(0)).cast("long"))
        .withColumn(
            "_zero4",
            F.sum((F.col("new_names") == 0).cast("int")).over(last4) == 4,
        )
        .withColumn(
            "_stops",
            ~F.col("usable")
            | ~F.coalesce("parsed", F.lit(False))
            | F.col("has_rows").isNull()
            | F.col("_zero4"),
        )
    )
    feed = Window.partitionBy("run_id", "source_id")
    df = df.withColumn("_stop_seq", F.min(F.when(F.col("_stops"), F.col("fetch_seq"))).over(feed))
    kept = F.col("_stop_seq").isNull() | (F.col("fetch_seq") <= F.col("_stop_seq"))
    if first_only:
        kept = kept & (F.col("fetch_seq") == F.min("fetch_seq").over(feed))
    return df.select(
        *FETCH_KEY,
        "new_names",
        kept.alias("kept"),
        F.coalesce(F.col("fetch_seq") == F.col("_stop_seq"), F.lit(False)).alias("stop"),
    )


def counted_fetches(scan: DataFrame, polls: DataFrame) -> DataFrame:
    """Keys of the fetches a build counts: usable, and kept for polled feeds."""
    kept = polls.where("kept").select(*FETCH_KEY)
    usable = scan.where("usable")
    return usable.where(~F.col("polled")).select(*FETCH_KEY).unionByName(
        usable.where("polled").select(*FETCH_KEY).join(kept, FETCH_KEY, "left_semi")
    )


def source_yield(counted_entries: DataFrame, scan: DataFrame) -> DataFrame:
    """found and added per counted block fetch.

    Counted block fetches of a run are ordered by priority (nulls last), source_id and fetch_seq. A
    non-polled fetch adds the names no earlier counted fetch of the run had; a polled fetch adds the
    names no earlier poll of its own feed had.
    """
    facts = scan.select(*FETCH_KEY, "priority", "polled")
    block = counted_entries.where(F.col("role") == "block").join(facts, FETCH_KEY)
    found = block.groupBy(*FETCH_KEY).agg(F.sum("mentions").cast("long").alias("found"))
    order = F.struct(
        F.col("priority").isNull().alias("p_null"),
        F.col("priority").alias("p"),
        F.col("source_id").alias("s"),
        F.col("fetch_seq").alias("q"),
    )
    first_any = (
        block.where(~F.col("polled"))
        .select("run_id", "domain", order.alias("o"))
        .unionByName(
            block.where("polled")
            .groupBy("run_id", "source_id", "domain")
            .agg(F.min(order).alias("o"))
            .select("run_id", "domain", "o")
        )
        .groupBy("run_id", "domain")
        .agg(F.min("o").alias("o"))
        .select("run_id", F.col("o.s").alias("source_id"), F.col("o.q").alias("fetch_seq"))
    )
    first_own = (
        block.where("polled")
        .groupBy("run_id", "source_id", "domain")
        .agg(F.min("fetch_seq").alias("fetch_seq"))
    )
    nonpolled_keys = facts.where(~F.col("polled")).select(*FETCH_KEY)
    added = (
        first_any.join(nonpolled_keys, FETCH_KEY, "left_semi")
        .select(*FETCH_KEY)
        .unionByName(first_own.select(*FETCH_KEY))
        .groupBy(*FETCH_KEY)
        .agg(F.count(F.lit(1)).alias("added"))
    )
    return found.join(added, FETCH_KEY, "left").select(
        *FETCH_KEY, "found", F.coalesce("added", F.lit(0)).cast("long").alias("added")
    )


def approx_source_yield(counted_entries: DataFrame, scan: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct names per counted block fetch, and how many of them earlier fetches lacked.

    Fetches are ordered and compared as in ``source_yield``. Each fetch's names become one sketch, so only small sketches
    are shuffled and compared, however many names the feeds hold. Sketches keep 2^``lg_entries`` hashes: up to so many
    names in a run the results are exact. Beyond, their standard error is below 2^(-lg_entries / 2) of the names that the
    compared fetches hold together: 0.8 % by default.
    """
    facts = scan.select(*FETCH_KEY, "priority", "polled")
    own = F.theta_sketch_agg("domain", lg_entries).alias("own")
    fetches = counted_entries.where(F.col("role") == "block").groupBy(*FETCH_KEY).agg(own).join(facts, FETCH_KEY)
    order = [F.col("priority").asc_nulls_last(), "source_id", "fetch_seq"]
    in_run = Window.partitionBy("run_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    in_feed = Window.partitionBy("run_id", "source_id").orderBy("fetch_seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.when(F.col("polled"), F.theta_union_agg("own", lg_entries).over(in_feed)).otherwise(
        F.theta_union_agg("own", lg_entries).over(in_run))
    return fetches.withColumn("earlier", earlier).select(
        *FETCH_KEY, F.theta_sketch_estimate("own").cast("double").alias("names"),
        F.theta_sketch_estimate(F.theta_difference("own", "earlier")).cast("double").alias("added"))


def feed_health(
    scan: DataFrame,
    catalog: DataFrame,
    runs: DataFrame,
    extracted: DataFrame,
    entries: DataFrame,
    hashes: DataFrame,
) -> DataFrame:
    """One health status per fetch, plus a 'missing' row for every feed without a fetch in a run.

    ``entries`` and ``hashes`` have one row per name or hash of a fetch.
    """
    parsed = extracted.select(*FETCH_KEY, "parsed")
    n_domains = entries.groupBy(*FETCH_KEY).agg(F.count("domain").alias("n_dom"))
    n_hashes = hashes.groupBy(*FETCH_KEY).agg(F.count("sha1").alias("n_hash"))
    per_fetch = (
        scan.select(*FETCH_KEY, "format", "state", "optional")
        .join(parsed, FETCH_KEY, "left")
        .join(n_domains, FETCH_KEY, "left")
        .join(n_hashes, FETCH_KEY, "left")
    )
    n = F.when(F.col("format") == "sha1", F.col("n_hash")).otherwise(F.col("n_dom"))
    status = (
        F.when(F.col("state") != "ok", F.col("state"))
        .when(F.col("format").isin("json") & ~F.coalesce("parsed", F.lit(True)), F.lit("unparsed"))
        .when(F.coalesce(n, F.lit(0)) == 0, F.lit("no_results"))
        .otherwise(F.lit("ok"))
    )
    fetched = per_fetch.select(
        *FETCH_KEY,
        status.alias("status"),
        F.when(status == "ok", n).otherwise(F.lit(0)).cast("long").alias("n"),
        (~F.col("optional")).alias("required"),
    )
    # The catalog and the run list are both dimension tables (feeds x build days), so their
    # product is small; fetched pairs are then removed with an anti join.
    expected = F.broadcast(runs.select("run_id").distinct()).crossJoin(
        catalog.select("source_id", "optional")
    )
    seen = scan.select("run_id", "source_id").distinct()
    missing = expected.join(seen, ["run_id", "source_id"], "left_anti").select(
        "run_id",
        "source_id",
        F.lit(None).cast("int").alias("fetch_seq"),
        F.lit("missing").alias("status"),
        F.lit(0).cast("long").alias("n"),
        (~F.col("optional")).alias("required"),
    )
    return fetched.unionByName(missing)


def hash_domains(names: DataFrame) -> DataFrame:
    """(domain, sha1) for distinct names; sha1 null when the name has an empty or over-long label."""
    return names.select("domain").distinct().withColumn("sha1", domain_sha1(F.col("domain")))
