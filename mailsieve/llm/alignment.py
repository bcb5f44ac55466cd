"""Alignment of two tokenizers' ids on the same texts, with counts of how often each pair of ids ends together.

A first pass finds the pairs. A minimal perfect hash gives each distinct pair a place in one dense vector of counts,
which is summed over the corpus as a tree. A second pass aligns the documents again and looks their pairs up.

Where two tokens end together, one's bytes end the other's. So a token has few partners per byte, and the table of
pairs is bounded by the two vocabularies, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.tokens import Encoder
from mailsieve.llm.totals import summed
from mailsieve.session import fresh_dir

#: Characters that are aligned at once, and ids that are written out at once.
CHUNK = 1_000_000

#: Characters of words whose pieces an executor keeps, so that a frequent word is cut up once.
KEPT = 20_000_000

Encode = Callable[[list[str]], list[np.ndarray | None]]


class Side:
    """One tokenizer: the ids of texts, and the number of bytes of each id.

    ``encode`` takes texts that start with a space, and gives None for a text that its ids don't give back.
    """

    def __init__(self, encode: Encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)


def byte_level(tokenizer: str) -> Side:
    """A byte-level BPE tokenizer, from the text of its file. Special tokens inside texts are plain text."""
    encoder = Encoder(tokenizer, special=False)
    tokens = [b""] * (max(encoder.vocabulary.values(), default=-1) + 1)
    for token, i in encoder.vocabulary.items():
        tokens[i] = token

    def encode(texts: list[str]) -> list[np.ndarray | None]:
        ids = [np.frombuffer(encoder(t), np.uint32) for t in texts]
        # the ids are pieces of the text's own bytes, so they give it back unless some are left out
        return [i if side.lengths[i].sum() == len(t.encode()) else None for i, t in zip(ids, texts)]

    side = Side(encode, tokens)
    return side


def sentence_pieces(model: bytes) -> Side:
    """A sentencepiece model with byte fallback, from the bytes of its file. It adds the first space itself.

    Unless a piece goes on after a space, words are cut up independently of each other, each with the spaces before it.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    tokens = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]
    apart = "▁" in names and not any(re.search("[^▁]▁", n) for n in names)
    words_of = re.compile(" +[^ ]*").findall if apart else lambda text: [text]
    known, changed = {}, set()

    def encode(texts: list[str]) -> list[np.ndarray | None]:
        if sum(map(len, known)) > KEPT:
            known.clear(), changed.clear()
        words = [words_of(t) for t in texts]
        new = list(set().union(*words).difference(known))
        for word, ids in zip(new, pieces.encode([w[1:] for w in new], num_threads=1)):
            ids = ids or [pieces.piece_to_id("▁")]  # of a space alone, which the model doesn't add to an empty text
            known[word] = array("I", ids).tobytes()
            if b"".join([tokens[i] for i in ids]) != word.encode():
                changed.add(word)
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), np.uint32) if not changed or changed.isdisjoint(own) else None
                for own in words]

    return Side(encode, tokens)


@dataclass
class Aligned:
    """The ids of several texts on both sides, and the places where tokens end together."""

    n_a: np.ndarray  # ids per text
    n_b: np.ndarray
    a: np.ndarray  # all ids
    b: np.ndarray
    at_a: np.ndarray  # places in ``a`` and ``b`` of the tokens that end together
    at_b: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """One number per pair of ids that end together."""
        return self.a[self.at_a].astype(np.uint64) << np.uint64(32) | self.b[self.at_b]


def align(texts: list[str | None], left: Side, right: Side) -> Aligned:
    """Align both sides' ids of each text with a space before it.

    A text that is null or empty, or that one side doesn't give back byte for byte, has no ids.
    """
    none = np.empty(0, np.uint32)
    pairs = [(none, none)] * len(texts)
    rows = [i for i, t in enumerate(texts) if t]
    if rows:
        spaced = [" " + texts[i] for i in rows]
        for i, a, b in zip(rows, left.encode(spaced), right.encode(spaced)):
            if a is not None and b is not None:
                pairs[i] = a, b
    a, b = (np.concatenate([none, *(p[side] for p in pairs)]) for side in (0, 1))
    ends_a, ends_b = left.lengths[a].cumsum(), right.lengths[b].cumsum()
    ending_a, ending_b = (np.zeros(ends_a[-1] + 1 if len(a) else 1, bool) for _ in "ab")
    ending_a[ends_a], ending_b[ends_b] = True, True
    return Aligned(*(np.array([len(p[side]) for p in pairs], np.int64) for side in (0, 1)), a, b,
                   np.flatnonzero(ending_b[ends_a]), np.flatnonzero(ending_a[ends_b]))


class PairHash:
    """A minimal perfect hash of distinct 64-bit keys: each gets its own place from 0 up to their number.

    Keys that are alone on their bit of a level are placed there, the others go on to the next level. A key's place is
    the number of set bits before its own. The keys are kept by place, so that unknown ones are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.starts, left, first = [], [], np.unique(keys), 0
        self.keys = np.empty(len(left), np.uint64)
        while len(left):
            size = 2 * len(left) + 1
            bit = self._bit(left, len(self.levels), size)
            alone = np.bincount(bit, minlength=size) == 1
            place = first + np.cumsum(alone) - 1
            placed = alone[bit]
            self.keys[place[bit[placed]]] = left[placed]
            self.levels.append(np.where(alone, place, -1).astype(np.int32))
            left, first = left[~placed], first + int(placed.sum())

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place. An unknown key is an error."""
        found = np.full(len(keys), -1, np.int64)
        for level, places in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            if not len(open_):
                break
            found[open_] = places[self._bit(keys[open_], level, len(places))]
        if (found < 0).any() or (self.keys[found] != keys).any():
            raise KeyError("a pair of ids was not seen in the first pass")
        return found


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Rows as lists of keys and texts, about CHUNK characters at a time."""
    keys, texts, size = [], [], 0
    for b in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
        for key, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            keys.append(key), texts.append(text)
            size += len(text or "")
            if size > CHUNK:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


class Digests:
    """The SHA-256 of texts' groups, written as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, n_ids: int):
        self.written = [f"{i}{mark}".encode() for i in range(n_ids) for mark in ",|;"]

    def __call__(self, found: Aligned) -> list[str]:
        """A digest per text, empty for one without ids."""
        sides = []
        for ids, last, mark in ((found.a, found.at_a, 1), (found.b, found.at_b, 2)):
            marks = np.zeros(len(ids), np.int64)
            marks[last] = mark
            sides.append((ids * np.int64(3) + marks, np.cumsum(marks > 0) - (marks > 0)))
        (ids_a, group_a), (ids_b, group_b) = sides
        # an id's place: those of its own side before it, and the other side's in earlier groups (for b, its own too)
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.append(0, found.at_b + 1)[group_a]] = ids_a
        order[np.arange(len(ids_b)) + (found.at_a + 1)[group_b]] = ids_b
        ends, out = np.append(0, np.cumsum(found.n_a + found.n_b)), []
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            digest = hashlib.sha256()
            for s in range(start, end, CHUNK):
                text = b"".join(map(self.written.__getitem__, order[s : min(s + CHUNK, end)].tolist()))
                digest.update(text[:-1] if s + CHUNK >= end else text)
            out.append(digest.hexdigest() if end > start else "")
        return out


def pair_counts(docs: DataFrame, sides: Callable[[], tuple[Side, Side]]) -> tuple[PairHash, np.ndarray]:
    """The hash of all pairs of ids that end together somewhere, and how often each does, by its place."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = sides()
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for _, texts in _chunks(batches):
            own, times = np.unique(align(texts, left, right).keys, return_counts=True)
            keys, place = np.unique(np.concatenate((keys, own)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, times)), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["pair", "times"])

    path = fresh_dir(docs.sparkSession, "pairs")
    docs.select(F.lit(0).alias("key"), "text").mapInArrow(counted, "pair long, times long").write.parquet(path)
    pairs = docs.sparkSession.read.parquet(path)
    known = pairs.select("pair").distinct().toArrow().column(0).to_numpy()
    places = PairHash(known.view(np.uint64))

    def dense(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(places.keys), np.int64)
        for b in batches:
            np.add.at(total, places(b.column(0).to_numpy().view(np.uint64)), b.column(1).to_numpy())
        return total

    return places, summed(pairs, dense, "int64")


def align_documents(docs: DataFrame, sides: Callable[[], tuple[Side, Side]]) -> DataFrame:
    """Align both tokenizers on every document, a space before its text.

    ``sides`` makes the two tokenizers on an executor. Returns per row doc_id; n_a and n_b, its ids on either side;
    n_groups, the smallest runs of bytes that both sides cut out; n_links, the pairs of tokens that end together;
    n_best, the links whose pair is the most frequent one of its second id in the corpus, ties included; count_sum,
    the corpus-wide counts of its links added up; and groups_sha256, a digest of its groups.

    A text that is null or empty, or that one side doesn't give back byte for byte, has zeros and an empty digest.
    Repeated rows count repeatedly. Memory grows with the longest text. An empty table gives no rows.
    """
    places, counts = pair_counts(docs, sides)
    second = (places.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(int(second.max(initial=-1)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    best = counts == highest[second]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = sides()
        digests = Digests(max(len(left.lengths), len(right.lengths)))
        for ids, texts in _chunks(batches):
            found = align(texts, left, right)
            ends = np.searchsorted(found.at_a, found.n_a.cumsum())
            starts = np.append(0, ends)[:-1]
            pair = places(found.keys)
            sums, tops = (np.append(0, values[pair].cumsum()) for values in (counts, best))
            columns = [found.n_a, found.n_b, ends - starts, ends - starts, tops[ends] - tops[starts], sums[ends] - sums[starts]]
            yield pa.RecordBatch.from_arrays([pa.array(ids, schema.field(0).type), *map(pa.array, columns), pa.array(digests(found))], names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType([docs.schema["doc_id"]]))
    return docs.select("doc_id", "text").mapInArrow(
        looked_up, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", groups_sha256 string")
