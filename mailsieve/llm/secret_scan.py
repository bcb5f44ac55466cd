"""Secret scan: patterns find candidates, and a look at their structure confirms encoded keys and tokens.

Base findings are assignments to password-like names, access key ids and long hexadecimal runs. Beyond them,
runs of base64 or hexadecimal text are decoded. They are reported only if the bytes parse as a key (nested
lengths that add up, or a key header) or if they form a token whose header names its signature algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in report order.
KINDS = ("assign", "access", "hex", "key", "token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = re.compile(r"pass(?:word|wd)|secret|token|api_?key", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Base64 with either alphabet, in one run or in lines. Their breaks may be written as in JSON strings, and around them
#: may stand blanks, quote marks, and what joins strings or marks comments and quoted mail. A line that begins with a
#: hyphen is a key's footer. LINE finds the lines of such a run in its group. Below, three such parts with dots.
ENCODED = re.compile(
    r"""(?<!\\)[A-Za-z0-9+/_-]{32,}+(?:(?:[ \t"'`,;.+)]|\\+["'t]|\\(?=\r?\n))*+(?:\r?\n|(?:\\+r)?\\+n)"""
    r"""(?:[\s"'`,;.>|#*(]|\\+["'nrt]|[+/]+(?=[\s"'`\\]))*+(?!-)[A-Za-z0-9+/_-]++)*+={0,2}""")
LINE = re.compile(r"""\\+["'nrt]|[+/]+(?=[\s"'`\\])|([A-Za-z0-9+/_-]+)""")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
SSH_KINDS = (b"ssh-", b"ecds", b"sk-s")
SEQUENCE, DER_KINDS = 0x30, {0x02, 0x03, 0x04, 0x05, 0x06, 0x0C, 0x13, 0x30, 0x31, 0xA0, 0xA1}


def decoded(run: str) -> bytes | None:
    """The bytes of a base64 run, or None."""
    run = run.rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (ValueError, binascii.Error):
        return None


def _der(data: bytes, start: int, end: int) -> bool:
    """Whether the bytes are type-length-value items that fill start to end, down to every nested sequence."""
    ends = [end]  # of the items that are open
    while ends:
        if start == ends[-1]:
            ends.pop()
            continue
        if data[start] not in DER_KINDS or start + 2 > ends[-1]:
            return False
        nested, size, start = data[start] in (0x30, 0x31, 0xA0, 0xA1), data[start + 1], start + 2
        if size > 0x80:
            more = size - 0x80
            size, start = int.from_bytes(data[start : start + more], "big"), start + more
        if start + size > ends[-1]:
            return False
        if nested:
            ends.append(start + size)
        else:
            start += size
    return True


class _Code:
    """What the lines of a run encode from one of them on. Only the bytes asked for are decoded."""

    def __init__(self, code: str, start: int, line_ends: list[int]):
        self.code, self.start, self.line_ends = code, start, line_ends
        first_line = code[start : line_ends[bisect_right(line_ends, start)]]
        self.is_hex = re.fullmatch(r"[0-9a-fA-F]+", first_line) is not None
        self.size = (len(code) - start) // 2 if self.is_hex else (len(code) - start) * 3 // 4

    def end(self, size: int) -> int:
        """Where in the code the first ``size`` bytes end."""
        return self.start + (2 * size if self.is_hex else (4 * size + 2) // 3)

    def bytes(self, start: int, end: int) -> bytes:
        end = min(end, self.size)
        if self.is_hex:
            part = self.code[self.end(start) : self.end(end)]
            return bytes.fromhex(part) if re.fullmatch(r"[0-9a-fA-F]*", part) else b""
        return (decoded(self.code[self.start + start // 3 * 4 : self.end(end)]) or b"")[start % 3 :]

    def after_string(self, at: int) -> int:
        """Where the length-prefixed string at a place ends; beyond the code if it is cut off."""
        size = self.bytes(at, at + 4)
        return at + 4 + int.from_bytes(size, "big") if len(size) == 4 else self.size + 1

    def ends_line(self, size: int) -> bool:
        at = bisect_left(self.line_ends, self.end(size))
        return at < len(self.line_ends) and self.line_ends[at] == self.end(size)


def key_size(code: _Code) -> int:
    """The size of the key that the code begins with, or 0: a DER sequence with an integer or sequence first, or an SSH key.

    Its nested lengths must add up and end with a line. A private SSH key is known by its header, even if it is cut off.
    """
    head = code.bytes(0, 16)
    if head.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):
            at = code.after_string(at)
        keys, at = int.from_bytes(code.bytes(at, at + 4), "big"), at + 4
        while keys >= 0 and at < code.size:  # the public keys, and one string with all private ones
            keys, at = keys - 1, code.after_string(at)
        return min(at, code.size)
    if len(head) == 16 and head[0] == SEQUENCE and head[1] >= 0x10:
        more = max(head[1] - 0x80, 0)
        size = 2 + more + (int.from_bytes(head[2 : 2 + more], "big") if more else head[1])
        fits = 16 < size <= code.size and code.ends_line(size)
        return size if fits and _der(code.bytes(0, size), 0, size) else 0
    found = at = n = 0
    if head[4:8] in SSH_KINDS:
        while at < code.size and (not n or code.bytes(at + 4, at + 8) not in SSH_KINDS):
            at, n = code.after_string(at), n + 1
            if n > 1 and at <= code.size and code.ends_line(at):
                found = at
    return found


def find_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every encoded key. It may begin and end with any line of a run."""
    for run in ENCODED.finditer(text):
        lines = [m.span(1) for m in LINE.finditer(text, run.start(), run.end()) if m[1]]
        code = "".join(text[start:end] for start, end in lines)
        line_ends = list(accumulate(end - start for start, end in lines))
        at = 0
        while at < len(lines):
            start, end = lines[at]
            found = _Code(code, line_ends[at] - (end - start), line_ends) if end - start >= 32 else None
            size = key_size(found) if found else 0
            if size:
                at = bisect_left(line_ends, found.end(size))
                yield start, run.end() if at == len(lines) - 1 else lines[at][1]
            at += 1


def is_signed_token(run: str) -> bool:
    """Whether a run with dots is a signed token: its header is a JSON object that names an algorithm.

    A header nested too deeply to be read is none.
    """
    header = decoded(run.partition(".")[0])
    try:
        found = json.loads(header or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every finding, by start and then kind; ends are exclusive.

    Findings of one kind don't overlap. A key or token inside a base finding is reported as well.
    """
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if NAMES.search(text):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(start, end, "key") for start, end in find_keys(text)]
    found += [(m.start(), m.end(), "token") for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def redacted(text: str, found: list[tuple[int, int, str]]) -> str:
    """The text with each finding, or run of overlapping ones, replaced by its first kind in brackets."""
    out, at = [], 0
    for start, end, kind in found:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


SPANS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer").add("kind", "string"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, findings, redacted): what was found in each whole text, in code points, and the text without it.

    A null text has no findings and stays null; rows without an id and repeated rows are scanned like others.
    """
    out = T.StructType([docs.schema["doc_id"], T.StructField("findings", SPANS), T.StructField("redacted", T.StringType())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).to_pylist()
            found = [find_secrets(t) if t else [] for t in texts]
            clean = [redacted(t, f) if f else t for t, f in zip(texts, found)]
            named = [[{"start": s, "end": e, "kind": k} for s, e, k in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(named, schema.field(1).type), pa.array(clean, pa.string())], schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(out)
    return docs.select("doc_id", "text").mapInArrow(scanned, out)


@F.pandas_udf(T.StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    """The texts with their secrets replaced by the kind in brackets; null stays null."""
    return texts.map(lambda t: redacted(t, find_secrets(t)) if t else t)
