"""The operators applied to whole tables: each query takes (spark, folder) and returns a digest per row.

The folder holds ``documents``, ``embeddings``, ``pages``, ``conversations`` and ``labels`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm import (
    alignment,
    fingerprints,
    mixing,
    packing,
    search,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
    whitening,
)
from mailsieve.llm.common import gapless
from mailsieve.llm.tokens import read_tokenizer
from mailsieve.session import materialize

SHARDS = 24
#: Which sites and sections are let through or kept out; other URLs are judged by the models fitted on these.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_tokenizer() -> str:
    """The text of the byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each document the mix takes."""
    sizes = materialize(mixing.weighed(read(spark, folder, "documents")))
    mixed = mixing.with_copies(sizes, mixing.source_rates(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with its shard and its slot there; the shards hold nearly equal bytes."""
    docs = read(spark, folder, "documents")
    dimensions = sharding.metadata_dimensions()
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        *[c.alias(n) for n, c in dimensions.items()])
    placed = sharding.kd_shards(rows, list(dimensions), "size", SHARDS, F.xxhash64("doc_id", "text_crc32"))
    return gapless(placed, "shard", ["doc_id", "size", "text_crc32"], "slot", placed.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with a checksum of the latter."""
    found = fingerprints.fingerprint_documents(read(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _of(*kinds: str) -> Column:
    return F.filter("findings", lambda f: f["kind"].isin(*kinds))


def _spans(*kinds: str) -> Column:
    return F.array_join(F.transform(_of(*kinds), lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document; ends are exclusive and in code points."""
    base = secret_scan.KINDS[:3]
    found = secret_scan.scan_secrets(read(spark, folder, "documents"))
    counts = [F.size(_of(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(_spans(*base).cast("binary"), 256).alias("base_sha256"),
                        _spans(*secret_scan.KINDS).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the 5 vectors with the highest inner product for every 50th vector."""
    vectors = read(spark, folder, "embeddings").select("vec_id", search.quantised(F.col("embedding")).alias("vector"))
    found = search.exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, toxic_chance, severity, is_toxic) of every document, by a model fitted on the labelled ones."""
    docs = read(spark, folder, "documents")
    graded = toxicity.with_severity(docs.select("doc_id", "text"), toxicity.fit_severity(docs, read(spark, folder, "labels")))
    return graded.select("doc_id", "toxic_chance", "severity", (F.col("toxic_chance") >= 0.5).alias("is_toxic"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable vector and component, for the 16 strongest components of the embeddings.

    Entries become whole numbers, floor(64 x) + 1,000,000, so that sums are exact. Those of 2^46 or more count as not
    finite, as they have no such number.
    """
    whole = read(spark, folder, "embeddings").select("vec_id", search.quantised(F.col("embedding"), 64).alias("vector"))
    whole = whole.where(F.forall("vector", lambda x: F.abs(x) < 1 << 52))
    found = whitening.whiten(whole.select("vec_id", F.transform("vector", lambda x: x + 1_000_000).alias("vector")))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("nth", "value")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("nth") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of a byte-level and a sentencepiece tokenizer meet in every document."""
    tokenizer = default_tokenizer()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = read(spark, folder, "documents")
    return alignment.align_documents(docs, lambda: (alignment.byte_level(tokenizer), alignment.sentence_pieces(model)))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page's URL."""
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")
