"""Document fingerprints by consistent weighted sampling.

Every word of a document, weighted by how often it occurs, draws one number per sample from distributions that
only the word fixes; the smallest wins. Two documents choose the same winner with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLES = 64
#: The draws of so many words are kept. When there are more, they are made anew, always the same for a word.
KEPT_WORDS = 1 << 17
DRAW_WORDS = 1 << 10


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on every bit of the given ones, which are overwritten."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


class Sampler:
    """Signatures of word counts: one 16-bit code per sample.

    A word's random parameters follow from its 64-bit hash and the sample's number, so that no two words share them.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 7, kept_words: int = KEPT_WORDS):
        self.kept_words, self.rows = kept_words, {}
        self.hash = np.empty(kept_words, np.uint64)
        self.r, self.beta, self.log_c, self.once = (np.empty((kept_words, samples), np.float32) for _ in range(4))
        self.salts = mixed(np.arange((5 * samples + 1) // 2, dtype=np.uint64) + np.uint64((seed << 32) + 1))
        self.empty = np.full(samples, 0xFFFF, np.uint16)

    def _draw(self, words: list[bytes], first: int) -> None:
        """Fill the rows from ``first`` on with the words' parameters."""
        hashes = np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in words), "<u8")
        at, samples = slice(first, first + len(words)), self.r.shape[1]
        bits = mixed(hashes[:, None] ^ self.salts).view(np.uint32)[:, : 5 * samples] >> np.uint32(8)
        a, b, c, d, e = np.split((bits + np.uint32(1)).astype(np.float32) * np.float32(2**-24), 5, axis=1)  # above 0, up to 1
        # r and c have a gamma distribution of shape 2 and scale 1: the sum of two exponentials
        self.hash[at], self.r[at], self.beta[at] = hashes, np.float32(1e-9) - np.log(a * b), 1 - e
        self.log_c[at] = np.log(np.float32(1e-9) - np.log(c * d))
        self.once[at] = self.log_c[at] + self.r[at] * (self.beta[at] - 1)  # what a word that occurs once draws

    def _rows_of(self, words: list[bytes]) -> np.ndarray:
        """The rows that hold the parameters of at most ``kept_words`` words."""
        new = [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) > self.kept_words:
            self.rows.clear()
            new = words
        for i in range(0, len(new), DRAW_WORDS):
            some, first = new[i : i + DRAW_WORDS], len(self.rows)
            self._draw(some, first)
            self.rows.update(zip(some, range(first, first + len(some))))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def _least(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """The smallest draw of each sample, and the code of the word and step that drew it."""
        word = self._rows_of(list(counts))
        weight = np.fromiter(counts.values(), np.float32, len(counts))
        order = np.argsort(weight == 1, kind="stable")
        word, weight = word[order], weight[order]
        many = int(np.count_nonzero(weight != 1))
        drawn = self.once[word]
        step = np.zeros((many + 1, drawn.shape[1]), np.int64)
        if many:
            r, beta = self.r[word[:many]], self.beta[word[:many]]
            steps = np.floor(np.log(weight[:many, None]) / r + beta)
            drawn[:many] = self.log_c[word[:many]] - r * (steps - beta) - r
            step[:many] = steps
        best, samples = drawn.argmin(0), np.arange(drawn.shape[1])
        won = step[np.minimum(best, many), samples].astype(np.uint64)
        return drawn[best, samples], (self.hash[word[best]] + won * np.uint64(9973) & np.uint64(0xFFFF)).astype(np.uint16)

    def __call__(self, text: str) -> np.ndarray:
        counts = Counter(text.encode(errors="replace").lower().split())
        if not counts:
            return self.empty
        if len(counts) <= self.kept_words:
            return self._least(counts)[1]
        items, least, code = iter(counts.items()), np.float32(np.inf), self.empty
        while some := dict(islice(items, self.kept_words)):
            drawn, own = self._least(some)
            code, least = np.where(drawn < least, own, code), np.minimum(drawn, least)
        return code


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal samples, which estimates the generalised Jaccard similarity."""
    return float(np.mean(a == b))


def in_id_order(docs: DataFrame, part_rows: int = 4096) -> DataFrame:
    """(part, doc_id, text), sorted by id within each part, with the neighbour below each part as its first row.

    Ids are cut into ranges of about ``part_rows`` documents. The largest document of a range also goes to the
    next range above, and the largest of all to the lowest range, so that a task sees every document after the
    one below it. Rows without an id come lowest; rows with one id are in order of a hash of their texts.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    n = docs.select(F.count(F.lit(1))).first()[0]
    parts = min(n // part_rows + 1, 50_000)
    cuts = docs.select(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    cuts = np.array(sorted(set(cuts or [])), np.int64)

    @F.pandas_udf(T.IntegerType())
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids, "left"))

    placed = docs.select(key.alias("key"), "doc_id", "text")
    tops = placed.select("key", part_of("key").alias("part")).groupBy("part").agg(F.max("key")).orderBy("part").collect()
    above = {top: tops[(i + 1) % len(tops)]["part"] for i, (_, top) in enumerate(tops)}
    guests = docs.sparkSession.createDataFrame(list(above.items()), "key long, above int")
    return (
        placed.withColumn("part", part_of("key")).join(F.broadcast(guests), "key", "left")
        .select(F.inline(F.filter(F.array(
            F.struct("part", F.lit(1).alias("own"), "key"),
            F.struct(F.col("above").alias("part"), F.lit(0).alias("own"), "key")), lambda s: s["part"].isNotNull())),
            "doc_id", "text")
        .repartition("part").sortWithinPartitions("part", "own", "key", F.xxhash64("text"))
    )


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each whole text and of its edited text, and how alike they are.

    One row per document: doc_id, n_chars, edited (the text), fingerprint and edited_fingerprint (hexadecimal),
    near_edited and near_next. The next document has the next smaller id; after the smallest comes the largest.
    A null text counts as empty; two empty texts are alike, an empty and another one are not. A single document
    is followed by itself. An empty table gives no rows.
    """
    out = T.StructType([docs.schema["doc_id"]]).add("n_chars", "long").add("edited", "string").add(
        "fingerprint", "string").add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sign, below = Sampler(), ("", None)
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            rows = []
            for own, doc_id, text in zip(*(batch.column(n).to_pylist() for n in ("own", "doc_id", "text"))):
                text = text or ""
                code = sign(text)
                if own:
                    changed = edited(text, below[0])
                    other = sign(changed)
                    rows.append((doc_id, len(text), changed, code.tobytes().hex(), other.tobytes().hex(),
                                 likeness(code, other), likeness(code, below[1])))
                below = (text, code)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(out)
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], out)
    return in_id_order(docs).mapInArrow(signed, out)
