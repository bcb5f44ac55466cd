"""Packing documents into windows of fixed length by minimum bin slack.

A document's ids fill whole windows first; what remains joins a stock, counted by length. Each further
window takes the longest remaining length and the multiset of others that brings it closest to capacity,
found by subset sums on the bits of one integer. The work needs no shuffle: each partition packs its own
documents, which leaves at most one window per partition that is not full.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mailsieve.llm.tokens import Encoder

STOCK_TOKENS = 4_000_000


def closest_fill(counts: list[tuple[int, int]], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``room`` from below.

    ``counts`` holds (length, pieces). Bit s of ``sums`` says that s can be reached; a length with many
    pieces enters in doubling lots. The search ends early only when ``room`` itself is reached.
    """
    sums, lots = 1, []
    full = (1 << (room + 1)) - 1
    for length, pieces in counts:
        pieces, lot = min(pieces, room // length), 1
        while pieces > 0:
            lot = min(lot, pieces)
            lots.append((length, lot, sums))
            sums |= (sums << (length * lot)) & full
            pieces, lot = pieces - lot, lot * 2
        if sums >> room:
            break
    left, taken = sums.bit_length() - 1, {}
    for length, lot, before in reversed(lots):
        if not before >> left & 1:
            taken[length] = taken.get(length, 0) + lot
            left -= length * lot
    return taken


class Stock:
    """Pieces (doc_id, start, ids, doc_tokens) shorter than a window, by length."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens = capacity, 0
        self.lengths: list[int] = []
        self.pieces: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> None:
        n = len(piece[2])
        if n not in self.pieces:
            self.pieces[n] = []
            insort(self.lengths, n)
        self.pieces[n].append(piece)
        self.tokens += n

    def take(self, n: int) -> tuple:
        piece = self.pieces[n].pop()
        if not self.pieces[n]:
            del self.pieces[n]
            self.lengths.remove(n)
        self.tokens -= n
        return piece

    def window(self) -> list[tuple]:
        """The next window's pieces. Where no multiset fills it, the head of one more piece does."""
        out = [self.take(self.lengths[-1])]
        room = self.capacity - len(out[0][2])
        fitting = self.lengths[: bisect_right(self.lengths, room)]
        for n, times in closest_fill([(n, len(self.pieces[n])) for n in reversed(fitting)], room).items():
            out += [self.take(n) for _ in range(times)]
            room -= n * times
        if room and self.lengths:
            doc_id, start, ids, total = self.take(self.lengths[-1])
            out.append((doc_id, start, ids[:room], total))
            self.add((doc_id, start + room, ids[room:], total))
        return out


def powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Cut the last, unfilled window into sequences whose lengths are powers of two, which need no padding."""
    rest = sum(len(p[2]) for p in pieces)
    while rest:
        room = 1 << (rest.bit_length() - 1)
        rest, out = rest - room, []
        while room:
            doc_id, start, ids, total = pieces.pop(0)
            out.append((doc_id, start, ids[:room], total))
            if len(ids) > room:
                pieces.insert(0, (doc_id, start + room, ids[room:], total))
            room -= len(out[-1][2])
        yield out


def windows(rows: Iterator[tuple], encode, capacity: int, end_id: int) -> Iterator[list[tuple]]:
    """The windows of a stream of (doc_id, text), each a list of pieces."""
    stock = Stock(capacity)
    for doc_id, text in rows:
        ids = encode(text or "")
        ids.append(end_id)
        whole = len(ids) - len(ids) % capacity
        for start in range(0, whole, capacity):
            yield [(doc_id, start, ids[start : start + capacity], len(ids))]
        if whole < len(ids):
            stock.add((doc_id, whole, ids[whole:], len(ids)))
        while stock.tokens > STOCK_TOKENS:
            yield stock.window()
    while stock.tokens >= capacity:
        yield stock.window()
    if stock.tokens:
        yield from powers_of_two([stock.take(n) for n in list(stock.lengths) for _ in range(len(stock.pieces[n]))])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document's ids, followed by ``end_id``, into sequences of at most ``capacity`` ids.

    ``tokenizer`` is a tokenizer file's text. One row per piece: doc_id, start (the document's ids before
    it), length, ids (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (the
    piece's place in its sequence). Each id lies in one piece. Sequences are full, but for at most a dozen
    per partition whose lengths are powers of two. A null or empty text is the end id alone. Repeated rows
    are packed once each. An empty table gives no rows.
    """
    out = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = Encoder(tokenizer), TaskContext.get().partitionId() << 32
        rows = (row for b in batches for part in (b.slice(i, 256) for i in range(0, b.num_rows, 256))
                for row in zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
        kept, n_ids = [], 0

        def flush():
            doc_id, start, length, ids, total, seq, offset = zip(*kept)
            arrays = [pa.array(doc_id, schema.field(0).type), *(pa.array(c, pa.int64()) for c in (start, length)),
                      pa.array(ids, pa.binary()), *(pa.array(c, pa.int64()) for c in (total, seq, offset))]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for nth, window in enumerate(windows(rows, encode, capacity, end_id)):
            offset = 0
            for doc_id, start, ids, total in window:
                kept.append((doc_id, start, len(ids), ids.tobytes(), total, first + nth, offset))
                offset += len(ids)
            n_ids += offset
            if n_ids > 2_000_000:
                yield flush()
                kept, n_ids = [], 0
        if kept:
            yield flush()

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(out)
    return docs.select("doc_id", "text").mapInArrow(pack, out)
