"""Extractors: turn usable fetch bodies into candidate names, one extractor per feed format.

Each returns one row per usable fetch of its format:
``run_id, source_id, fetch_seq, parsed, candidates`` (plus catalog facts in ``extract_all``).
Everything runs as JVM expressions over the body, but for two Arrow UDFs: one decodes HTML entities for
the html feeds that ask for it, one reads JSON bodies that are too long for the JVM's parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.long_json import long_json_names
from mailsieve.functions.text import (
    byte_literal_text,
    split_lines,
    strip_ws,
    unescape_array,
    whole_json,
)
from mailsieve.sources.fetches import FETCH_KEY

OUT_COLUMNS = [*FETCH_KEY, "parsed", "candidates"]
CARRIED = ["format", "role", "priority", "polled"]

# Option items of a generic drop-down: '<option', attributes, '>', an optional '@', a run of letters,
# digits and - . & # ; +, optional white space, an optional '(PW)' and '</option>' directly.
OPTION_ITEM = r"(?i)<option[^>]*>@?([a-z0-9.&#;+-]+)\s*(?:\(PW\))?</option>"
HASH_LINE = r"^[0-9a-fA-F]{40}"
# Domain-like tokens between quotes, white space or tag brackets, searched in a byte literal.
FALLBACK_TOKEN = r"""(?i)["'\s>]([a-z0-9.-]{1,63}\.[a-z-]{2,63})["'\s<]"""
EMAIL_TAIL = r"(?s)^.+?([a-z0-9.-]{1,128})\z"


#: A variant holds at most 128 MB and can take several times the bytes of its JSON text. Shorter bodies fit for sure.
MAX_JSON_BYTES = 16 * 1024 * 1024


def _text(fetches: DataFrame) -> Column:
    return F.call_function("decode", F.col("body"), F.col("charset"))


def _usable(fetches: DataFrame, fmt: str) -> DataFrame:
    return fetches.where(F.col("usable") & (F.col("format") == fmt))


def _lines() -> Column:
    return split_lines(F.call_function("decode", F.col("body"), F.col("charset")))


def _out(df: DataFrame, parsed: Column, candidates: Column, carry: bool) -> DataFrame:
    cols = [*FETCH_KEY, parsed.alias("parsed"), candidates.alias("candidates")]
    if carry:
        cols += CARRIED
    return df.select(*cols)


def line_candidates(text: Column) -> Column:
    """The trimmed lines of a list, without blank ones and '#' comments; text after a name stays."""
    return F.filter(F.transform(split_lines(text), strip_ws), lambda x: (F.length(x) > 0) & ~x.startswith("#"))


def extract_lists(fetches: DataFrame, carry: bool = False) -> DataFrame:
    """The names of list bodies, in body order."""
    return _out(_usable(fetches, "list"), F.lit(True), line_candidates(_text(fetches)), carry)


def extract_hashes(fetches: DataFrame, carry: bool = False) -> DataFrame:
    """Lines whose first 40 characters are hex digits, kept whole and lower-cased."""
    cands = F.transform(F.filter(_lines(), lambda x: x.rlike(HASH_LINE)), F.lower)
    return _out(_usable(fetches, "sha1"), F.lit(True), cands, carry)


def extract_frames(fetches: DataFrame, carry: bool = False) -> DataFrame:
    """The first line starting with 'D', without the 'D', split at every comma."""
    lines = split_lines(F.decode(F.col("body"), "UTF-8"))
    first = F.get(F.filter(lines, lambda x: x.startswith("D")), 0)
    cands = F.when(first.isNull(), F.array().cast("array<string>")).otherwise(
        F.split(F.substring(first, 2, 2147483647), ",", -1)
    )
    return _out(_usable(fetches, "frames"), F.lit(True), cands, carry)


def extract_address_domains(fetches: DataFrame, carry: bool = False) -> DataFrame:
    """For each line holding '@', everything after its first '@', untrimmed."""
    with_at = F.filter(_lines(), lambda x: F.instr(x, "@") > 0)
    cands = F.transform(with_at, lambda x: x.substr(F.instr(x, "@") + 1, F.lit(2147483647)))
    return _out(_usable(fetches, "addresses"), F.lit(True), cands, carry)


def extract_json(fetches: DataFrame, carry: bool = False) -> DataFrame:
    """Bare arrays, arrays under 'domains', and the single-address form under 'email'.

    A leading byte-order mark is dropped; invalid JSON (a repeated key included), a non-array or an
    empty array is unparsed. String elements that are not empty are the candidates. A body beyond the
    limit of a variant value is read element by element in Python.
    """
    rows = _usable(fetches, "json").withColumn("_text", F.regexp_replace(_text(fetches), "^\\x{FEFF}", ""))
    is_long = F.length("body") > MAX_JSON_BYTES
    rows = rows.withColumn("_long", long_json_names(F.when(is_long, F.col("_text"))))
    v = whole_json(F.when(~is_long, F.col("_text")))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    domains = F.try_variant_get(v, "$.domains", "variant")
    email = F.try_variant_get(v, "$.email", "variant")
    email_is_string = F.coalesce(F.schema_of_variant(email) == "STRING", F.lit(False))
    use_domains = is_object & domains.isNotNull()
    address = F.when(is_object & ~use_domains & email_is_string, F.try_variant_get(v, "$.email", "string"))
    tail = F.regexp_extract(F.coalesce(address, "_long.email"), EMAIL_TAIL, 1)
    use_email = F.coalesce(F.length(tail) > 0, F.lit(False))
    value = F.when(use_domains, domains).otherwise(v)
    arr = F.try_variant_get(value, "$", "array<variant>")
    strings = F.transform(
        F.filter(arr, lambda x: F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False))),
        lambda x: F.variant_get(x, "$", "string"),
    )
    from_array = F.filter(strings, lambda x: F.length(x) > 0)
    parsed = use_email | (arr.isNotNull() & (F.size(arr) > 0)) | F.col("_long.names").isNotNull()
    cands = (
        F.when(use_email, F.array(tail))
        .when(parsed, F.coalesce("_long.names", from_array))
        .otherwise(F.array().cast("array<string>"))
    )
    return _out(rows, parsed, cands, carry)


def _html(rows: DataFrame, carry: bool) -> DataFrame:
    """Candidates of html fetches, by option items or by the feed's own regex chain, in one pass.

    Only arrays that hold an '&' and are to be decoded are handed to the Python decoder.
    """
    chained = F.aggregate(
        F.col("patterns"),
        F.array(_text(rows)),
        lambda acc, p: F.regexp_extract_all(F.array_join(acc, "\n"), p, F.lit(1)),
    )
    raw = (
        F.when(F.col("patterns").isNull(), F.regexp_extract_all(_text(rows), F.lit(OPTION_ITEM), 1))
        .when(F.size("patterns") == 0, F.array().cast("array<string>"))
        .otherwise(chained)
    )
    found = rows.withColumn("_raw", raw)
    encoded = (F.col("patterns").isNull() | F.col("unescape")) & F.exists("_raw", lambda c: F.instr(c, "&") > 0)
    decoded = F.coalesce(unescape_array(F.when(encoded, F.col("_raw"))), F.col("_raw"))
    return _out(found, F.lit(True), decoded, carry)


def extract_html_options(fetches: DataFrame, carry: bool = False) -> DataFrame:
    """Option item texts of html feeds without a custom rule, entities decoded."""
    return _html(_usable(fetches, "html").where(F.col("patterns").isNull()), carry)


def extract_html_rules(fetches: DataFrame, carry: bool = False) -> DataFrame:
    """Each html feed's own regex chain: every stage runs on the previous results joined by newline.

    A stage yields the first capturing group of every non-overlapping match. With unescape set,
    entities of the last stage's results are decoded.
    """
    return _html(_usable(fetches, "html").where(F.col("patterns").isNotNull()), carry)


def extract_all(fetches: DataFrame) -> DataFrame:
    """Every usable fetch of a name-bearing format with its candidates and catalog facts."""
    parts = [
        extract_lists(fetches, True),
        extract_json(fetches, True),
        _html(_usable(fetches, "html"), True),
        extract_frames(fetches, True),
        extract_address_domains(fetches, True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fallback_candidates(bodies: DataFrame) -> DataFrame:
    """Domain-like tokens of the raw body written as a byte literal (delimiters are consumed)."""
    return bodies.select(
        *FETCH_KEY,
        *[c for c in CARRIED if c in bodies.columns],
        F.regexp_extract_all(byte_literal_text(F.col("body")), F.lit(FALLBACK_TOKEN), 1).alias(
            "candidates"
        ),
    )
