"""Names from JSON texts that are too long for the JVM's parser, read element by element."""

from __future__ import annotations

import re
from json import JSONDecoder

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructType

from mailsieve.functions.shipping import ship_by_value

ship_by_value(__name__)

BLANKS = re.compile(r"[ \t\n\r]*")


def _distinct(members):
    if len({key for key, _ in members}) < len(members):
        raise ValueError("a key is repeated")


def _invalid(constant):
    raise ValueError(f"{constant} is no JSON")


class NameReader:
    """Reads one text. Of the values, only names, keys and the address are kept, so memory grows with the names alone."""

    def __init__(self, text: str):
        self.text, self.at = text, 0
        self.decode = JSONDecoder(object_pairs_hook=_distinct, parse_constant=_invalid, parse_int=bool, parse_float=bool).raw_decode

    def sign(self) -> str:
        """The next character that is not blank; the text's end is an error."""
        self.at = BLANKS.match(self.text, self.at).end()
        return self.text[self.at]

    def value(self):
        self.sign()
        found, self.at = self.decode(self.text, self.at)
        return found

    def items(self, end: str):
        """Stop at each item of the array or object that begins here, and after its end."""
        self.at += 1
        if self.sign() != end:
            yield
            while self.sign() == ",":
                self.at += 1
                yield
        if self.sign() != end:
            raise ValueError("an item is followed by something else")
        self.at += 1

    def names(self) -> list[str] | None:
        """The strings of the array that begins here, null if it is empty."""
        found, empty = [], True
        for _ in self.items("]"):
            item, empty = self.value(), False
            if isinstance(item, str) and item:
                found.append(item.encode(errors="replace").decode())
        return None if empty else found

    def read(self) -> tuple[list[str] | None, str | None]:
        """The names of an array, bare or under ``domains``, or else the text under ``email``."""
        names = email = None
        if self.sign() == "[":
            names = self.names()
        elif self.text[self.at] == "{":
            keys = set()
            for _ in self.items("}"):
                key = self.value()
                if not isinstance(key, str) or key in keys or self.sign() != ":":
                    raise ValueError("no key, or a repeated one")
                keys.add(key)
                self.at += 1
                if key == "domains" and self.sign() == "[":
                    names = self.names()
                elif isinstance(item := self.value(), str) and key == "email":
                    email = item.encode(errors="replace").decode()
            email = None if "domains" in keys else email
        else:
            self.value()
        if BLANKS.match(self.text, self.at).end() < len(self.text):
            raise ValueError("something follows the value")
        return names, email


def _read(text):
    try:
        return (None, None) if text is None else NameReader(text).read()
    except (ValueError, IndexError, RecursionError):
        return None, None


@pandas_udf(StructType().add("names", ArrayType(StringType())).add("email", StringType()))
def long_json_names(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_read(t) for t in texts], columns=["names", "email"], dtype=object)
