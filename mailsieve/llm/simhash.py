"""Near-duplicates by SimHash, with an exact comparison of fingerprints in tiles.

Two fingerprints within r bits agree on at least one of r + 1 bands of bits, so only fingerprints that share
a band meet. There they are sorted by population count and compared tile by tile with exclusive-or and bit
counts; tiles whose population counts differ by more than r are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.functions.graph import connected_components
from mailsieve.functions.skew import join_counted
from mailsieve.session import materialize

SEED = 42
TILE = 1024
#: Words of a text that are hashed at once.
SLICE = 1 << 18


def fingerprint(text: str, shingle: int = 3) -> int:
    """The text's 64 bits: each is 1 if it is set in over half of the shingles' hashes. No words give 0.

    Words are taken in slices, so that a text of any length needs little memory beside its own bytes.
    """
    from xxhash import xxh64_intdigest

    rest = text.encode(errors="replace").lower()
    words, counts, total = [], np.zeros(64, np.int64), 0
    while rest:
        new = rest.split(None, SLICE)
        rest = new.pop() if len(new) > SLICE else b""
        words = words[max(0, len(words) - shingle + 1) :] + new
        line = b" ".join(words)
        if not total and len(words) <= shingle and not rest:
            return xxh64_intdigest(line, SEED) if words else 0
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[: max(0, len(words) - shingle)]))
        spans = zip(starts.tolist(), (ends[shingle - 1 :] - 1).tolist())
        hashes = np.array([xxh64_intdigest(line[s:e], SEED) for s, e in spans], "<u8")
        counts += _set_bits(hashes)
        total += len(hashes)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """For each of 64 bits, in how many hashes it is set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) - len(bits) % 255  # sums of 255 bits still fit in a byte, which adds up fastest
    counts = np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(0, dtype=np.int64)
    return counts + bits[whole:].sum(0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint): the fingerprint as a long, text_key a hash of the text."""
    out = T.StructType([docs.schema["doc_id"], T.StructField("text_key", T.LongType()),
                        T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle) for t in b.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_key", "fingerprint"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(hashed, out)


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The groups' roots after linking members i and j pairwise."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root = up
    return root


def near_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of its group's root, by exact comparison of all tiles in reach.

    ``prints`` must be sorted by population count.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    root = np.arange(len(prints))
    for s in range(0, len(prints), TILE):
        reach = np.searchsorted(ones, ones[min(s + TILE, len(prints)) - 1] + radius, "right")
        for t in range(s, reach, TILE):
            near = np.bitwise_count(prints[s : s + TILE, None] ^ prints[None, t : t + TILE]) <= radius
            i, j = np.nonzero(near)
            root = _joined(root, i + s, j + t)
    return root


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``radius`` bits of each other.

    Per band value only links to a group's root are given, never all pairs. A band value with very many
    fingerprints is dealt into tiles that meet pairwise in different tasks.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = [F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - hi), 64 - hi + lo) for lo, hi in zip(cuts, cuts[1:])]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*bands)).alias("band", "value"))
    most = max(20_000, prints.count() * len(bands) // 50_000)  # so at most 50,000 values are hot
    hot = keyed.groupBy("band", "value").count().where(F.col("count") > most)
    hot = materialize(hot.select("band", "value", F.ceil(F.col("count") / most).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda t: F.struct(F.least(t, own).alias("s"), F.greatest(t, own).alias("t")))
    dealt = keyed.join(F.broadcast(hot), ["band", "value"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    groups = (dealt.select("band", "value", "fingerprint", F.explode(pairs).alias("pair"))
              .groupBy("band", "value", "pair").agg(F.collect_list("fingerprint").alias("prints"))
              .where(F.size("prints") > 1).select("prints"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            links = [np.empty((2, 0), np.uint64)]
            for s, e in zip(ends, ends[1:]):
                own = values[s:e]
                own = own[np.argsort(np.bitwise_count(own), kind="stable")]
                root = near_groups(own, radius)
                linked = root != np.arange(len(own))
                links.append(np.stack([own[linked], own[root[linked]]]))
            a, b = np.concatenate(links, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return groups.mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, text_key, fingerprint, component, component_id) of every document.

    component is the smallest fingerprint, component_id the smallest doc_id that the document is linked to.

    Fingerprints link at ``radius`` or fewer differing bits, and links chain. A null text counts as empty;
    texts without words link with each other. Rows without an id take part, and a component of such rows
    alone has a null id. Repeated rows come out repeated.
    """
    rows = materialize(fingerprints(docs, shingle))
    firsts = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("_n")))
    found = materialize(connected_components(near_links(firsts.select("fingerprint"), radius)))
    known = firsts.join(found, firsts["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first", "_n", F.coalesce("component", "fingerprint").alias("component"))
    known = materialize(known)
    smallest = materialize(known.groupBy("component").agg(F.min("first").alias("component_id")))
    named = materialize(known.join(smallest, "component").select("fingerprint", "component", "component_id", "_n"))
    found = join_counted(rows, named, "fingerprint", rows.count())  # copies share a fingerprint
    return found.select("doc_id", "text_key", "fingerprint", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, whole and unchanged.

    Rows without an id stay only if nothing in their group has one, and then one of them does.
    """
    found = materialize(near_duplicates(docs, shingle, radius))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("kept")
    kept = materialize(found.groupBy("component").agg(first).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id",
                       F.xxhash64("text").alias("text_key"))
    same = (F.col("text_key") == F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("kept_id"))
    left = rows.join(kept, same, "left_semi")
    if not found.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        left = left.dropDuplicates(["doc_id", "text_key"])
    return left.select("doc.*")
