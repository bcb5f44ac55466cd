"""Column rules for domain names, hashes, e-mail addresses and IPv4 addresses."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from mailsieve.functions.text import strip_ws
from mailsieve.functions.shipping import ship_by_value

ship_by_value(__name__)

# Characters stripped from both ends of a raw candidate after lower-casing.
DOMAIN_EDGE_CHARS = " .,;@"

# A listable name: a first label of 1-63 letters, digits or hyphens, then one or more groups of a
# dot followed by 2-63 letters, dots or hyphens. Digits are allowed in the first label only.
DOMAIN_SYNTAX = r"^[a-zA-Z0-9-]{1,63}(?:\.[a-zA-Z.-]{2,63})+\z"
# Cheap necessary conditions tested first, so the backtracking rule above only runs on strings made
# of its own alphabet with no over-long dot-free run.
_DOMAIN_ALPHABET = r"^[a-zA-Z0-9-]{1,63}\.[a-zA-Z.-]+\z"
_LONG_RUN = r"[^.]{64}"
#: Up to this length the rule runs as a regular expression, which takes a stack frame per group.
_SHORT = 1000

# The curated hostname rule of the policy files and the mail-service catalog: a first label of
# 1-255 letters, digits or hyphens not starting or ending with a hyphen, then groups of a dot and
# 2-64 letters, digits or hyphens.
FIRST_LABEL = r"^[A-Za-z0-9](?:[A-Za-z0-9-]{0,253}[A-Za-z0-9])?\z"
LATER_LABEL = r"^[A-Za-z0-9-]{2,64}\z"


def normalize_domain(raw: Column) -> Column:
    """Lower-case, then strip spaces, dots, commas, semicolons and '@' from both ends."""
    return F.btrim(F.lower(raw), F.lit(DOMAIN_EDGE_CHARS))


def _groups_fit(domain: Column) -> Column:
    """Whether what follows the first label can be cut at dots into groups of 2 to 63 characters.

    One pass over the labels: bit n tells that the group still open may have n characters. A label opens a group, if
    the one before has at least 2, or prolongs it by itself and its dot.
    """
    def after(lengths: Column, label: Column) -> Column:
        n = F.length(label)
        longer = F.when(n < 63, F.call_function("shiftleft", lengths, n + 1)).otherwise(0)
        opened = F.when(lengths.bitwiseAND(~3) != 0, F.call_function("shiftleft", F.lit(1).cast("long"), n)).otherwise(0)
        return longer.bitwiseOR(opened)

    labels = F.split(domain, r"\.", -1)
    # before the first group, as if one of 63 characters had just ended
    return F.aggregate(F.slice(labels, F.lit(2), F.size(labels)), F.lit(-(1 << 63)).cast("long"), after).bitwiseAND(~3) != 0


def domain_syntax_ok(domain: Column) -> Column:
    return (
        F.when(domain.isNull(), F.lit(False))
        .when(~domain.rlike(_DOMAIN_ALPHABET) | domain.rlike(_LONG_RUN), F.lit(False))
        .when(F.length(domain) > _SHORT, _groups_fit(domain))
        .otherwise(domain.rlike(DOMAIN_SYNTAX))
    )


def hostname_ok(host: Column) -> Column:
    """Whether a name meets the curated hostname rule; its labels are tested one by one."""
    labels = F.split(host, r"\.", -1)
    later = F.slice(labels, F.lit(2), F.size(labels))
    return F.coalesce(
        (F.size(labels) > 1) & F.get(labels, F.lit(0)).rlike(FIRST_LABEL) & F.forall(later, lambda x: x.rlike(LATER_LABEL)), F.lit(False))


def idna_encodable_ascii(domain: Column) -> Column:
    """An ASCII name encodes to itself under IDNA unless a label is empty or longer than 63."""
    return ~domain.rlike(r"^\.|\.\.|\.\z|^\z|[^.]{64}")


def domain_sha1(domain: Column) -> Column:
    """Hex SHA-1 of an ASCII name's IDNA form; null when the name cannot be encoded."""
    return F.when(idna_encodable_ascii(domain), F.sha1(domain.cast("binary")))


def _idna_one(name):
    if name is None:
        return None
    try:
        return name.encode("idna").decode("ascii")
    except (UnicodeError, ValueError):
        return None


@pandas_udf(StringType())
def _idna_ascii(names: pd.Series) -> pd.Series:
    return names.map(_idna_one)


def idna_ascii(domain: Column) -> Column:
    """A name's IDNA ASCII form, null if it has none. Only non-ASCII names are handed to the Python codec."""
    is_ascii = ~domain.rlike(r"[^\x{00}-\x{7F}]")
    return F.when(is_ascii, F.when(idna_encodable_ascii(domain), domain)).otherwise(
        _idna_ascii(F.when(~is_ascii, domain)))


def any_domain_sha1(domain: Column) -> Column:
    """Hex SHA-1 of any name's IDNA ASCII form."""
    encoded = idna_ascii(domain)
    return F.when(encoded.isNotNull(), F.sha1(encoded.cast("binary")))


def address_parts(email: Column) -> tuple[Column, Column]:
    """(malformed, domain) of an address as typed.

    The address is trimmed of white space; it is malformed when null, empty, without exactly one
    '@', or with nothing before or after it. The domain is the part after '@', lower-cased, with one
    final dot removed.
    """
    e = strip_ws(email)
    parts = F.split(e, "@", -1)
    malformed = (
        e.isNull()
        | (F.length(e) == 0)
        | (F.size(parts) != 2)
        | (F.length(F.get(parts, 0)) == 0)
        | (F.length(F.get(parts, 1)) == 0)
    )
    domain = F.when(~malformed, F.regexp_replace(F.lower(F.get(parts, 1)), r"\.\z", ""))
    return F.coalesce(malformed, F.lit(True)), domain


# IPv4 ranges that are not public: private, loopback, link-local, reserved, documentation,
# benchmarking and multicast space. 192.0.0.9 and 192.0.0.10 are public exceptions; 100.64/10 passes.
NON_PUBLIC_V4 = (
    ("0.0.0.0", 8),
    ("10.0.0.0", 8),
    ("127.0.0.0", 8),
    ("169.254.0.0", 16),
    ("172.16.0.0", 12),
    ("192.0.0.0", 24),
    ("192.0.2.0", 24),
    ("192.168.0.0", 16),
    ("198.18.0.0", 15),
    ("198.51.100.0", 24),
    ("203.0.113.0", 24),
    ("224.0.0.0", 4),
    ("240.0.0.0", 4),
)
PUBLIC_V4_EXCEPTIONS = ("192.0.0.9", "192.0.0.10")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_RULE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def _v4_to_long(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def ipv4_public(value: Column) -> Column:
    """True for a trimmed dotted-quad IPv4 address outside the non-public ranges; false otherwise."""
    v = strip_ws(value)
    well_formed = F.coalesce(v.rlike(IPV4_RULE), F.lit(False))
    octets = F.split(v, r"\.")
    as_long = (
        F.get(octets, 0).cast("long") * 16777216
        + F.get(octets, 1).cast("long") * 65536
        + F.get(octets, 2).cast("long") * 256
        + F.get(octets, 3).cast("long")
    )
    bad = F.lit(False)
    for net, prefix in NON_PUBLIC_V4:
        shift = 32 - prefix
        bad = bad | (F.shiftright(as_long, shift) == (_v4_to_long(net) >> shift))
    excepted = as_long.isin([_v4_to_long(x) for x in PUBLIC_V4_EXCEPTIONS])
    return F.when(well_formed, ~bad | excepted).otherwise(F.lit(False))


def dns_name(name: Column) -> Column:
    """A looked-up name lower-cased, with one final dot removed."""
    return F.regexp_replace(F.lower(name), r"\.\z", "")


def mx_target(value: Column) -> Column:
    """An MX exchange trimmed, lower-cased, with one final dot removed ('.' becomes empty)."""
    return F.regexp_replace(F.lower(strip_ws(value)), r"\.\z", "")
