"""The daily build as one lazy plan over the raw tables of a data folder.

``Build`` names every intermediate table of the list build once; each is a lazily defined DataFrame,
so jobs that use only part of the build only plan that part, and Catalyst prunes the rest. Nothing
is collected: every stage is a DataFrame over the previous ones.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.suffix import suffix_rules
from mailsieve.operators import ingest as ing
from mailsieve.operators import lists, publish, reviews
from mailsieve.plans import run_bits
from mailsieve.session import broadcast_if_small, configure, input_fingerprint, materialize, stored
from mailsieve.sources.catalog import accepted_feeds
from mailsieve.sources.fetches import FETCH_KEY, SCAN_COLUMNS, fetch_states, select_sources
from mailsieve.sources.tables import read_table, table_path


class Build:
    """All stages of the list build for the runs of one payload table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        only: str | None = None,
        skip: Iterable[str] = (),
        first_only: bool = False,
        payloads: DataFrame | None = None,
        continued: bool = False,
    ):
        self.spark = configure(spark)
        self.folder = folder
        self.only = only
        self.skip = tuple(skip)
        self.first_only = first_only
        self._payloads = payloads
        self.continued = continued

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # Inputs -------------------------------------------------------------------------------------
    @cached_property
    def feeds(self) -> DataFrame:
        return self.table("feeds")

    @cached_property
    def payloads(self) -> DataFrame:
        """All fetches; a continued build adds the runs that only ``payloads_next`` has."""
        landed = self._payloads if self._payloads is not None else self.table("payloads")
        if not self.continued:
            return landed
        known = landed.select("run_id").distinct()  # one row per day
        return landed.unionByName(self.table("payloads_next").join(F.broadcast(known), "run_id", "left_anti"))

    @cached_property
    def catalog(self) -> DataFrame:
        return materialize(accepted_feeds(self.feeds))

    @cached_property
    def rules(self) -> DataFrame:
        return materialize(suffix_rules(self.table("suffix_list")))

    @cached_property
    def runs(self) -> DataFrame:
        return self.payloads.select("run_id").distinct()

    @cached_property
    def run_ids(self) -> list[str]:
        return [r.run_id for r in self.runs.orderBy("run_id").collect()]

    # Fetches ------------------------------------------------------------------------------------
    @cached_property
    def fetches(self) -> DataFrame:
        """Distinct fetches of accepted, selected feeds with state, catalog facts and body.

        Written once, in a folder per format: each extractor reads the bodies of its own format, and the
        scan report reads none.
        """
        feeds = select_sources(self.catalog, self.only, self.skip)
        return stored(fetch_states(self.payloads, feeds), "format")

    @cached_property
    def scan(self) -> DataFrame:
        return self.fetches.select(*SCAN_COLUMNS, "polled", "optional")

    # Extraction and validation -----------------------------------------------------------------
    @cached_property
    def _ingested(self) -> dict[str, DataFrame]:
        return ing.ingest(self.fetches, self.rules, stored)

    @cached_property
    def extracted(self) -> DataFrame:
        return self._ingested["extracted"]

    @cached_property
    def parsed(self) -> DataFrame:
        """Whether each usable name-bearing fetch could be read."""
        return self._ingested["parsed"]

    @cached_property
    def fallback(self) -> DataFrame:
        return self._ingested["fallback"]

    @cached_property
    def entries(self) -> DataFrame:
        return self._ingested["entries"]

    @cached_property
    def hash_entries(self) -> DataFrame:
        return materialize(ing.hash_entries(self.fetches))

    @cached_property
    def candidates(self) -> DataFrame:
        """Every raw candidate of the name-bearing extractors and of the fallback search."""
        prim = self.extracted.select(F.explode("candidates").alias("raw"))
        return prim.unionByName(self.fallback.select(F.explode("candidates").alias("raw")))

    def validated(self) -> DataFrame:
        return ing.validate_candidates(self.candidates, self.rules)

    # Polling and counting ----------------------------------------------------------------------
    @cached_property
    def polls(self) -> DataFrame:
        return materialize(ing.poll_convergence(self.scan.where("polled"), self.parsed, self.entries, self.first_only))

    @cached_property
    def counted_entries(self) -> DataFrame:
        """The entries without those of polls that don't count. Only usable fetches have entries."""
        left_out = broadcast_if_small(self.polls.where("NOT kept").select(*FETCH_KEY))
        return self.entries.join(left_out, FETCH_KEY, "left_anti")

    @cached_property
    def supplies(self) -> DataFrame:
        """(domain, source_id, role, word, bits): the runs in which each feed supplied a name, as one bit per run.

        A feed's names hardly change from day to day, so this is far smaller than the entries. The rows of a name lie together.
        """
        roles = broadcast_if_small(self.catalog.select("source_id", "role"))
        rows = self.counted_entries.join(F.broadcast(run_bits.run_places(self.spark, self.run_ids)), "run_id")
        packed = rows.select("domain", "source_id", "word", "bit").repartition("domain").groupBy("domain", "source_id", "word").agg(
            F.bit_or("bit").alias("bits"))
        return stored(packed.join(roles, "source_id").select("domain", "source_id", "role", "word", "bits"))

    def by_run(self, rows: DataFrame) -> DataFrame:
        """A row for each run that the bits of ``rows`` stand for."""
        return run_bits.spread(rows, run_bits.run_places(self.spark, self.run_ids))

    # Lists ---------------------------------------------------------------------------------------
    @cached_property
    def merged(self) -> DataFrame:
        """(run_id, role, domain): the block, allow and grey names of each run; one mention by one feed suffices."""
        names = self.supplies.groupBy("domain", "role", "word").agg(F.bit_or("bits").alias("bits"))
        return materialize(self.by_run(names).select("run_id", "role", "domain"))

    @cached_property
    def hashes(self) -> DataFrame:
        return materialize(lists.merge_hashes(self.merged, self.hash_entries))

    @cached_property
    def allowed(self) -> DataFrame:
        return lists.apply_allowlist(self.merged, self.hashes)

    @cached_property
    def listed(self) -> DataFrame:
        """The normal list with the bucket of each row, written in bucket order so that a comparison reads changed ones alone."""
        rows = publish.bucketed(lists.apply_greylist(self.allowed, self.merged, strict=False))
        return stored(rows.repartition("run_id", "bucket").sortWithinPartitions("run_id", "bucket"), "run_id")

    @cached_property
    def list_sums(self) -> DataFrame:
        """The checksums of the normal list's buckets."""
        return materialize(publish.bucket_sums(self.listed))

    @cached_property
    def normal(self) -> DataFrame:
        return self.listed.select(*lists.LIST_COLUMNS)

    @cached_property
    def strict(self) -> DataFrame:
        return lists.apply_greylist(self.allowed, self.merged, strict=True)

    @cached_property
    def dedicated(self) -> DataFrame:
        return lists.dedicated_strict(self.normal, self.merged)

    def mode_list(self, mode: str) -> DataFrame:
        return {"normal": self.normal, "strict": self.strict, "dedicated_strict": self.dedicated}[mode]

    @cached_property
    def source_map(self) -> DataFrame:
        """(run_id, source_id, location, domain) of the names that counted block feeds supplied, before policy."""
        locations = broadcast_if_small(self.catalog.select("source_id", "location"))
        supplied = self.supplies.where("role = 'block'").drop("role").join(locations, "source_id")
        return self.by_run(supplied).select("run_id", "source_id", "location", "domain")

    @cached_property
    def latest_run(self) -> DataFrame:
        """One row: the greatest run_id of the payloads."""
        return self.payloads.agg(F.max("run_id").alias("run_id"))

    def latest(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` that belong to the latest run (a one-row semi join)."""
        return df.join(F.broadcast(self.latest_run), "run_id", "left_semi")

    @cached_property
    def health(self) -> DataFrame:
        return ing.feed_health(
            self.scan, self.catalog, self.runs, self.parsed, self.entries, self.hash_entries
        )

    @cached_property
    def health_by_run(self) -> DataFrame:
        return materialize(reviews.health_by_run(self.health, self.catalog, self.runs))

    @cached_property
    def source_yield(self) -> DataFrame:
        return ing.source_yield(self.counted_entries, self.scan)


_BUILDS: dict = {}
_BUILDS_LOCK = threading.Lock()


def shared_build(spark: SparkSession, folder: str, **options) -> Build:
    """The build of a folder, shared by the jobs of one session.

    Its stage tables are written once and read by every job on the same inputs; the key includes a
    fingerprint of the input files, so new or changed inputs give a new build.
    """
    configure(spark)
    options = {k: v for k, v in options.items() if v}  # defaults share the build without options
    tables = ["feeds", "payloads", "suffix_list"] + ["payloads_next"] * ("continued" in options)
    key = (
        id(spark),
        folder,
        tuple(sorted((k, tuple(v) if isinstance(v, (list, tuple)) else v) for k, v in options.items())),
        input_fingerprint(spark, [table_path(folder, t) for t in tables]),
    )
    with _BUILDS_LOCK:
        cached = _BUILDS.get(key)
        if cached is None or cached.spark is not spark:
            cached = _BUILDS[key] = Build(spark, folder, **options)
        return cached
