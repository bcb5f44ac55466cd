"""Token ids of texts, by a tokenizer file in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from array import array

#: The split rule of byte-level BPE vocabularies, and the same for texts without neighbouring spaces, where
#: no look-ahead is needed and splitting is twice as fast.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT_SINGLE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be shipped to executors that don't see the driver's folders."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with its tokens as bytes. The file writes printable Latin-1 bytes as themselves and
    the others as the characters from 256 on, in order."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


class Encoder:
    """Encodes texts to the ids that ``tokenizers`` gives, as an array of unsigned integers.

    A special token's string inside a text becomes that token, as it does there. With ``special`` off it is
    ordinary text, so that no text can pose as a document's end.
    """

    def __init__(self, tokenizer: str, special: bool = True):
        import tiktoken

        spec = json.loads(tokenizer)
        kind, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
        if spec["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        if any(t[rule] for t in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that depend on their surroundings are not supported")
        ids = {t["content"]: t["id"] for t in added}
        ranks = self.vocabulary = _byte_ranks({k: v for k, v in spec["model"]["vocab"].items() if k not in ids})
        self._full, self._single = (tiktoken.Encoding("file", pat_str=p, mergeable_ranks=ranks, special_tokens=ids)
                                    for p in (SPLIT, SPLIT_SINGLE))
        self._neighbours = re.compile(r"\s\s").search
        self._special = list(ids) if special else []

    def __call__(self, text: str, kind: str = "I") -> array:
        encoding = self._full if self._neighbours(text) else self._single
        if any(s in text for s in self._special):
            return array(kind, encoding.encode(text, allowed_special="all"))
        return array(kind, encoding.encode_ordinary(text))
