"""Public-suffix rules from a pinned rule file, and the lookup of a name's suffix."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from mailsieve.functions.text import strip_ws
from mailsieve.functions.shipping import ship_by_value

ship_by_value(__name__)

ICANN_BEGIN = "// ===BEGIN ICANN DOMAINS==="
ICANN_END = "// ===END ICANN DOMAINS==="


def _to_ascii(rule):
    if rule is None:
        return None
    try:
        return ".".join(
            label.encode("idna").decode("ascii") if label and not label.isascii() else label
            for label in rule.split(".")
        ).lower()
    except (UnicodeError, ValueError):
        return None


@pandas_udf(StringType())
def _idna_rule(rules: pd.Series) -> pd.Series:
    return rules.map(_to_ascii)


def suffix_rules(suffix_list: DataFrame) -> DataFrame:
    """(suffix, kind, depth) for the ICANN section of a suffix rule file.

    kind is exact, wildcard ('*.x', stored as x) or exception ('!x', stored as x); Unicode rules are
    stored in their IDNA ASCII form. The rule file has a fixed size, so the Python IDNA step and
    the window over line numbers stay small whatever the data volume.
    """
    lines = suffix_list.select("line_no", strip_ws(F.col("line")).alias("line"))
    # Running count of section markers in line order; the file has a fixed size, so one ordered
    # window over it is cheap.
    in_order = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    body = (
        lines.withColumn("_begun", F.sum((F.col("line") == ICANN_BEGIN).cast("int")).over(in_order))
        .withColumn("_ended", F.sum((F.col("line") == ICANN_END).cast("int")).over(in_order))
        .where((F.col("_begun") > 0) & (F.col("_ended") == 0))
        .where((F.length("line") > 0) & ~F.col("line").startswith("//"))
    )
    # Rules are a single token; anything after white space is a comment.
    token = F.split(F.col("line"), r"\s")[0]
    kind = (
        F.when(token.startswith("*."), F.lit("wildcard"))
        .when(token.startswith("!"), F.lit("exception"))
        .otherwise(F.lit("exact"))
    )
    bare = F.when(kind == "wildcard", F.substring(token, 3, 1 << 20)).when(
        kind == "exception", F.substring(token, 2, 1 << 20)
    ).otherwise(token)
    rules = body.select(kind.alias("kind"), _idna_rule(bare).alias("suffix"))
    return (
        rules.where(F.col("suffix").isNotNull() & (F.length("suffix") > 0))
        .withColumn("depth", F.size(F.split("suffix", r"\.")))
        .dropDuplicates(["suffix", "kind"])
    )


def with_public_suffix(names: DataFrame, rules: DataFrame, col: str = "domain") -> DataFrame:
    """Add the ``suffix`` and the ``registrable`` part of the name in ``col`` to every row.

    An exact rule matches a label-aligned tail of the name, a wildcard a tail with any one label before its own, an
    exception its own tail. The longest matching exception wins and gives its rule without the first label; else the
    longest match wins; no match gives a null suffix. registrable is the suffix with the one label before it, null
    when that label is missing or empty.

    Tails are looked up from the right and only as deep as the deepest rule, so a name's length doesn't matter. The rule
    file has a fixed size: each depth is a map-side join with its broadcast rules, and no row is shuffled.
    """
    by_kind = [F.bool_or(F.col("kind") == k).alias(f"_{k}") for k in ("exact", "wildcard", "exception")]
    flags = rules.groupBy(F.col("suffix").alias("_tail")).agg(F.struct(*by_kind).alias("_rule"))
    deepest = rules.agg(F.max("depth")).first()[0] or 0
    name, out = F.col(col), names.withColumn("_t0", F.lit(""))
    for i in range(1, deepest + 3):
        more = F.col("_t1") != name if i == 2 else F.coalesce(F.col(f"_t{i - 1}") != name, F.lit(False))
        tail = F.substring_index(name, ".", -i)
        out = out.withColumn(f"_t{i}", tail if i == 1 else F.when(more, tail))
        if i <= deepest:
            own = flags.withColumnsRenamed({"_tail": f"_t{i}", "_rule": f"_r{i}"})
            out = out.join(F.broadcast(own), f"_t{i}", "left")

    def found(i: int, kind: str) -> Column:
        return F.col(f"_r{i}._{kind}") if 0 < i <= deepest else F.lit(False)

    def result(i: int) -> Column:
        """The suffix of i labels with its registrable part."""
        before = F.col(f"_t{i + 1}")
        return F.struct(F.col(f"_t{i}").alias("suffix"), F.when(~before.startswith("."), before).alias("registrable"))

    depths = range(deepest + 1, 0, -1)
    best = F.coalesce(
        *[F.when(found(i, "exception"), result(i - 1)) for i in depths if i > 1],
        *[F.when(F.col(f"_t{i}").isNotNull() & (found(i, "exact") | F.coalesce(found(i - 1, "wildcard"), F.lit(False))), result(i))
          for i in depths], F.lit(None).cast("struct<suffix:string,registrable:string>"))
    return out.withColumn("_best", best).select(*[F.col(f"`{c}`") for c in names.columns], "_best.suffix", "_best.registrable")
