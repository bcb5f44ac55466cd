"""Column expressions for text handling: line splitting, white-space trimming, decoding, literals."""

from __future__ import annotations

import html
import json

import pandas as pd
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType
from mailsieve.functions.shipping import ship_by_value

ship_by_value(__name__)

#: White space at the ends of a line, Unicode's own included.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
JSON_END = "-- end of the text --"
LINE_BREAK = r"\r\n|\r|\n"


def strip_ws(col: Column) -> Column:
    """Trim white space (tabs, carriage returns and Unicode spaces included) from both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def whole_json(text: Column) -> Column:
    """A JSON text as a variant, null unless all of it is one value.

    The parser stops at the end of the first value. So the text is read as the first item of an array, and has to lead
    to that array's second item.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{JSON_END}"]')))
    reached = F.try_variant_get(items, "$[1]", "string") == JSON_END
    return F.when(reached, F.try_variant_get(items, "$[0]", "variant"))


def split_lines(text: Column) -> Column:
    """Split a text at CRLF, CR or LF; a final line break leaves one empty last line."""
    return F.split(text, LINE_BREAK, -1)


def java_charset(encodings: DataFrame, column: str) -> Column:
    """The Java charset for the encoding name in ``column``; UTF-8 when null, null when the JVM knows no such name.

    Every charset of the running JVM counts, by its name or an alias of it, in any case. The distinct names of
    ``encodings``, a small table, are looked up one by one.
    """
    known = encodings.sparkSession.sparkContext._jvm.java.nio.charset.Charset
    found = {}
    for (name,) in encodings.select(strip_ws(F.col(column))).where(F.col(column).isNotNull()).distinct().collect():
        try:
            charset = known.forName(name)
        except IllegalArgumentException:  # unknown, or no charset name at all
            continue
        if charset.canEncode():
            found[name] = charset.name()
    names = F.from_json(F.lit(json.dumps(found)), "map<string,string>")
    return F.when(F.col(column).isNull(), F.lit("UTF-8")).otherwise(F.try_element_at(names, strip_ws(F.col(column))))


def decodable(body: Column, charset: Column) -> Column:
    """True when the bytes are valid in the charset.

    Decoding puts a replacement character in place of invalid bytes. Text that holds one of its own is
    valid if encoding it gives the same bytes.
    """
    text = F.call_function("decode", body, charset)
    return F.when(charset == "UTF-8", F.call_function("is_valid_utf8", body.cast("string"))).otherwise(
        (F.instr(text, "\ufffd") == 0) | (F.call_function("encode", text, charset) == body)
    )


def decode_text(body: Column, charset: Column) -> Column:
    """Decode bytes in a per-row charset."""
    return F.call_function("decode", body, charset)


def unescape_array(arr: Column) -> Column:
    """Decode HTML character references (named, decimal, hex) in every string of an array, as browsers do.

    Spark has no built-in for the HTML5 entity table, so this takes an Arrow-batched Python function.
    """
    return _unescape_html_array(arr)


@pandas_udf(ArrayType(StringType()))
def _unescape_html_array(values: pd.Series) -> pd.Series:
    return values.map(
        lambda arr: arr if arr is None else [None if v is None else html.unescape(v) for v in arr]
    )


def escaped_bytes(body: Column, in_double: Column) -> Column:
    """Bytes as they are written inside a quoted byte literal, as far as token matching can tell.

    Printable ASCII stays; every other byte becomes an escape starting with a backslash. A single quote is escaped
    unless the literal is in double quotes. Escapes are reduced to their backslash: neither the backslash nor the
    escape's letters can border a match, so the matches are the same.
    """
    doubled = F.regexp_replace(F.decode(body, "ISO-8859-1"), r"\\", r"\\\\")
    printable = F.regexp_replace(doubled, r"[^\x{20}-\x{7E}]", r"\\")
    return F.when(in_double, printable).otherwise(F.regexp_replace(printable, "'", r"\\'"))


def byte_literal_text(body: Column) -> Column:
    """The body written as a quoted byte literal: in double quotes when it holds a single quote and no double quote,
    else in single quotes."""
    raw = F.decode(body, "ISO-8859-1")
    in_double = (F.instr(raw, "'") > 0) & (F.instr(raw, '"') == 0)
    quote = F.when(in_double, F.lit('"')).otherwise(F.lit("'"))
    return F.concat(quote, escaped_bytes(body, in_double), quote)
