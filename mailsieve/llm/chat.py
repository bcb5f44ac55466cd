"""Chat formatting with loss masks that are aligned by offsets.

A whole conversation is rendered by a template and encoded once, with the place of every token in the text. The
spans of the assistant's texts are then matched with the token spans by binary search.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A turn is TURN role TEXT text END. Each mark is a token of its own, so no token reaches across a mark.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The beginnings and rests of strings that steer this or other common templates. Inside texts a backslash is put
#: between the two parts.
CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escaped(text: str) -> str:
    return re.sub(CONTROL, r"\1\\\2", text)


def unescaped(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escaped(role) + TEXT, escaped(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span; both are sorted."""
    starts, ends = offsets.T
    span_starts, span_ends = np.array(spans, np.int64).reshape(-1, 2).T
    first, last = np.searchsorted(ends, span_starts, "right"), np.searchsorted(starts, span_ends, "left")
    change = np.zeros(len(offsets) + 1, np.int64)
    filled = last > first
    np.add.at(change, first[filled], 1)
    np.add.at(change, last[filled], -1)
    return np.cumsum(change)[:-1] > 0


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = (t.removesuffix(END).partition(TEXT) for t in formatted.split(TURN)[1:])
    return [(unescaped(role), unescaped(text)) for role, _, text in turns]


def read_loss(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """The text under the loss mask, without escapes. Tokens that share a character count it once."""
    starts, ends = starts[loss], ends[loss]
    if not len(starts):
        return ""
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    lasts = np.concatenate((np.flatnonzero(new)[1:] - 1, [len(ends) - 1]))
    return "".join(unescaped(formatted[s:e]) for s, e in zip(starts[new], ends[lasts]))


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values), kind))


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format conversations, given one row per turn with conv_id, turn, role and text.

    One row per conversation: conv_id, formatted (the text), ids, starts and ends (each token's id and place) and
    loss (whether it belongs to an assistant's text). Turns go by turn number, null first; equal numbers go by role
    and text. Null roles and texts are empty, and rows without a conv_id form one conversation. ``tokenizer`` is a
    tokenizer file's text; the marks become new ids after its own. A conversation is one row of the result, so it
    has to fit into a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    out = T.StructType([turns.schema["conv_id"], T.StructField("formatted", T.StringType())])
    for name, kind in (("ids", "integer"), ("starts", "integer"), ("ends", "integer"), ("loss", "boolean")):
        out = out.add(name, T.ArrayType(T.IntegerType() if kind == "integer" else T.BooleanType()))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(tokenizer)
        encoder.add_special_tokens([TURN, TEXT, END])
        for batch in (b.slice(i, 128) for b in batches for i in range(0, b.num_rows, 128)):
            texts, spans = zip(*[render([(t["role"], t["text"]) for t in c]) for c in batch.column(1).to_pylist()])
            encoded = encoder.encode_batch(texts, add_special_tokens=False)
            offsets = [np.array(e.offsets, np.int64).reshape(-1, 2) for e in encoded]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(texts), _lists([np.array(e.ids, np.int32) for e in encoded], pa.int32()),
                _lists([o[:, 0].astype(np.int32) for o in offsets], pa.int32()),
                _lists([o[:, 1].astype(np.int32) for o in offsets], pa.int32()),
                _lists([loss_mask(o, s) for o, s in zip(offsets, spans)], pa.bool_())],
                ["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    return whole.mapInArrow(formatted, out)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: checksums of their turns and of the text under the loss mask."""
    out = T.StructType([formatted.schema["conv_id"]]).add("n_turns", "long").add("turns_sha256", "string").add(
        "loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py()
                starts, ends, loss = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns[2:])
                turns, under = read_turns(text), read_loss(text, starts, ends, loss)
                joined = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), sha256(joined.encode()).hexdigest(), len(under),
                             sha256(under.encode()).hexdigest(), len(text)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (
                pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], out.names)

    return formatted.select("conv_id", "formatted", "starts", "ends", "loss").mapInArrow(digested, out)
