"""Mail-routing checks against a DNS snapshot table, and the mail-exchanger graph reports.

Every check is a join or an aggregation over the snapshot; nothing resolves names. Mail exchangers
are skewed (a few hosts serve a large share of domains), so per-host facts are aggregated once and
joined to the (domain, target) pairs, and per-target counts use partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.graph import connected_components
from mailsieve.functions.domains import dns_name, ipv4_public, mx_target
from mailsieve.operators.screen import hot_keys, skew_split_left_join
from mailsieve.session import materialize

FAILED_STATUSES = ("nxdomain", "refused", "timeout", "no_answer")


def classify_addresses(dns: DataFrame) -> DataFrame:
    """(name, n_addresses, all_public) for names with an A row of status ok and a value."""
    a = dns.where(
        (F.col("rtype") == "A") & (F.col("status") == "ok") & F.col("value").isNotNull()
    ).select(dns_name(F.col("name")).alias("name"), "value")
    return (
        a.distinct()
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_addresses"),
            F.bool_and(ipv4_public(F.col("value"))).alias("all_public"),
        )
    )


def mx_lookups(dns: DataFrame) -> DataFrame:
    """(name, status, targets) for every name with MX rows: status ok when any row is ok, else the
    smallest status; targets the distinct non-null exchanges, normalized."""
    mx = dns.where(F.col("rtype") == "MX").select(
        dns_name(F.col("name")).alias("name"), "status", mx_target(F.col("value")).alias("target")
    )
    return mx.groupBy("name").agg(
        F.when(F.bool_or(F.col("status") == "ok"), F.lit("ok"))
        .otherwise(F.min("status"))
        .alias("status"),
        F.array_sort(F.collect_set("target")).alias("targets"),
    )


def _is_null_target(t):
    return (t == "") | (t == "localhost")


def mx_targets(names: DataFrame, dns: DataFrame) -> DataFrame:
    """(domain, status, target, null_mx): one row per target of each name, or one null target.

    null_mx flags the name when any of its targets is empty ('.') or localhost.
    """
    lk = mx_lookups(dns)
    joined = names.select("domain").distinct().join(
        lk.withColumnRenamed("name", "domain"), "domain", "left"
    )
    with_flags = joined.select(
        "domain",
        F.coalesce("status", F.lit("not_resolved")).alias("status"),
        F.coalesce("targets", F.array().cast("array<string>")).alias("targets"),
    ).withColumn("null_mx", F.exists("targets", _is_null_target))
    return with_flags.select(
        "domain", "status", F.explode_outer("targets").alias("target"), "null_mx"
    )


def mx_verdicts(names: DataFrame, dns: DataFrame) -> DataFrame:
    """(domain, valid, reason) for every name, judged by the mail-routing rules.

    Failed lookups and unresolved names are invalid; a null or local exchanger is invalid; with
    targets the name is valid when some target's addresses are all public; after an 'error' status
    or an empty answer the name's own addresses decide. Otherwise the reason is bad_address when some
    checked name has addresses, else no_address.
    """
    addr = classify_addresses(dns)
    pairs = mx_targets(names, dns)
    per_domain = pairs.groupBy("domain").agg(
        F.first("status").alias("status"),
        F.first("null_mx").alias("null_mx"),
        F.count("target").alias("n_targets"),
    )
    usable_targets = pairs.where(F.col("target").isNotNull() & ~_is_null_target(F.col("target")))
    via_targets = (
        skew_split_left_join(usable_targets, addr.withColumnRenamed("name", "target"), "target",
                             hot_keys(usable_targets.groupBy("target").agg(F.count(F.lit(1)).alias("n")), "target"))
        .groupBy("domain")
        .agg(
            F.bool_or(F.coalesce("all_public", F.lit(False))).alias("t_ok"),
            F.bool_or(F.col("n_addresses").isNotNull()).alias("t_seen"),
        )
    )
    own = addr.select(
        F.col("name").alias("domain"),
        F.col("all_public").alias("own_ok"),
        F.lit(True).alias("own_seen"),
    )
    d = per_domain.join(via_targets, "domain", "left").join(own, "domain", "left")
    has_targets = F.col("n_targets") > 0
    own_path = (F.col("status") == "error") | ((F.col("status") == "ok") & ~has_targets)
    t_ok = F.coalesce("t_ok", F.lit(False))
    own_ok = F.coalesce("own_ok", F.lit(False))
    valid = (
        F.when(F.col("status").isin(*FAILED_STATUSES) | (F.col("status") == "not_resolved"), F.lit(False))
        .when(F.col("null_mx"), F.lit(False))
        .when(has_targets, t_ok)
        .when(own_path, own_ok)
        .otherwise(F.lit(False))
    )
    seen = F.when(has_targets, F.coalesce("t_seen", F.lit(False))).otherwise(
        F.coalesce("own_seen", F.lit(False))
    )
    reason = (
        F.when(F.col("status").isin(*FAILED_STATUSES), F.col("status"))
        .when(F.col("status") == "not_resolved", F.lit("not_resolved"))
        .when(F.col("null_mx"), F.lit("null_mx"))
        .when(valid, F.lit("ok"))
        .when(seen, F.lit("bad_address"))
        .otherwise(F.lit("no_address"))
    )
    return d.select("domain", valid.alias("valid"), reason.alias("reason"))


def mx_verified(normal: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(run_id, domain, has_mx) for every normal domain of every run."""
    doms = normal.where(F.col("kind") == "domain").select("run_id", F.col("value").alias("domain"))
    return doms.join(verdicts.select("domain", F.col("valid").alias("has_mx")), "domain", "left").select(
        "run_id", "domain", F.coalesce("has_mx", F.lit(False)).alias("has_mx")
    )


EXEMPT_POLICY_NAMES = ("example.com", "example.org", "example.net")


def audit_allowlist_dns(merged: DataFrame, dns: DataFrame, strict: bool = False) -> DataFrame:
    """(run_id, domain, reason) for policy-excluded names whose mail routing fails; report only."""
    roles = ["allow"] if strict else ["allow", "grey"]
    names = (
        merged.where(F.col("role").isin(*roles))
        .where(~F.col("domain").isin(*EXEMPT_POLICY_NAMES))
        .select("run_id", "domain")
        .distinct()
    )
    verdicts = mx_verdicts(names.select("domain"), dns)
    return (
        names.join(verdicts, "domain")
        .where(~F.col("valid"))
        .select("run_id", "domain", "reason")
    )


def dns_lookup_worklist(names: DataFrame, dns: DataFrame) -> DataFrame:
    """(name, rtype) lookups still missing from the snapshot for judging the given names."""
    have = dns.select(dns_name(F.col("name")).alias("name"), "rtype").distinct()
    judged = names.select(F.col("domain").alias("name")).distinct()
    lk = mx_lookups(dns)
    with_lk = judged.join(lk, "name", "left")
    mx_needed = judged.select("name", F.lit("MX").alias("rtype"))
    targets = with_lk.select(F.explode("targets").alias("name")).where(~_is_null_target(F.col("name")))
    own = with_lk.where(
        (F.col("status") == "error") | ((F.col("status") == "ok") & (F.size("targets") == 0))
    ).select("name")
    a_needed = targets.unionByName(own).select("name", F.lit("A").alias("rtype"))
    return mx_needed.unionByName(a_needed).distinct().join(have, ["name", "rtype"], "left_anti")


def mx_edges(dns: DataFrame) -> DataFrame:
    """(name, target) for every name with MX rows and each of its real exchangers."""
    return (
        dns.where((F.col("rtype") == "MX") & F.col("value").isNotNull())
        .select(dns_name(F.col("name")).alias("name"), mx_target(F.col("value")).alias("target"))
        .where(~_is_null_target(F.col("target")))
        .distinct()
    )


def mx_host_concentration(dns: DataFrame, listed: DataFrame) -> DataFrame:
    """(target, domains, listed, share): names per exchanger and how many of them are listed."""
    l = listed.select(F.col("domain").alias("name"), F.lit(True).alias("is_listed"))
    return (
        mx_edges(dns)
        .join(l, "name", "left")
        .groupBy("target")
        .agg(
            F.count(F.lit(1)).alias("domains"),
            F.count_if(F.coalesce("is_listed", F.lit(False))).alias("listed"),
        )
        .withColumn("share", F.col("listed") / F.col("domains"))
    )


#: Exchangers of a name up to which its neighbours are counted by subsets of them. Hardly any name has more.
NARROW = 8


def _subsets(targets: Column) -> Column:
    """Every non-empty subset of a short array without repeats, in the array's order, with ``sign`` 1 if its size is odd, else -1."""
    empty = F.array(F.array()).cast("array<array<string>>")
    found = F.aggregate(targets, empty, lambda sets, t: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, t))))
    return F.transform(F.filter(found, lambda s: F.size(s) > 0), lambda s: F.struct(s.alias("subset"), (F.size(s) % 2 * 2 - 1).alias("sign")))


def _neighbours(asked: DataFrame, behind: DataFrame) -> DataFrame:
    """(targets, n) parts of the number of names in ``behind`` that share a target with each set of ``asked``.

    Sets of up to ``NARROW`` targets never meet: a name is counted for every subset of its targets, and the sizes of unions
    follow from those of intersections. So the work grows with the number of sets, however many share a target. Only sets
    with more targets meet others one by one.
    """
    is_narrow = F.size("targets") <= NARROW
    held = behind.where(is_narrow).select("n", F.explode(_subsets(F.col("targets"))["subset"]).alias("subset"))
    wanted = asked.where(is_narrow).select("targets", F.inline(_subsets(F.col("targets"))))
    counted = wanted.join(held.groupBy("subset").agg(F.sum("n").alias("n")), "subset").select("targets", (F.col("sign") * F.col("n")).alias("n"))

    def met(own: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select(F.col("targets").alias("other"), "n", F.explode("targets").alias("target"))
        return own.select("targets", F.explode("targets").alias("target")).join(others, "target").select("targets", "other", "n").distinct()

    wide = met(asked.where(~is_narrow), behind).unionByName(met(asked.where(is_narrow), behind.where(~is_narrow)))
    return counted.unionByName(wide.select("targets", "n"))


def mx_sibling_candidates(dns: DataFrame, listed: DataFrame, policy_names: DataFrame) -> DataFrame:
    """Unlisted, non-policy names sharing exchangers with three or more listed names.

    listed_neighbors counts the listed names that use any of the name's exchangers. Exchangers that only
    listed or only unlisted names use link nothing and are left out. Names with the same remaining
    exchangers are then counted as one set, and neighbours are counted without pairing names or sets.
    """
    l = listed.select(F.col("domain").alias("name")).distinct().withColumn("is_listed", F.lit(True))
    policy = policy_names.select(F.col("domain").alias("name")).distinct().withColumn("is_policy", F.lit(True))
    edges = mx_edges(dns).join(l, "name", "left").join(policy, "name", "left").where(
        F.col("is_listed").isNotNull() | F.col("is_policy").isNull())
    edges = materialize(edges.select("name", "target", F.coalesce("is_listed", F.lit(False)).alias("is_listed")))
    linking = edges.groupBy("target").agg(F.count_if("is_listed").alias("l"), F.count_if(~F.col("is_listed")).alias("u"))
    sets = materialize(
        edges.join(linking.where("l > 0 and u > 0").select("target"), "target", "left_semi")
        .groupBy("name", "is_listed").agg(F.array_sort(F.collect_set("target")).alias("targets")))
    behind = sets.where("is_listed").groupBy("targets").agg(F.count(F.lit(1)).alias("n"))
    asked = sets.where(~F.col("is_listed"))
    near = _neighbours(asked.select("targets").distinct(), behind).groupBy("targets").agg(
        F.sum("n").alias("listed_neighbors")).where("listed_neighbors >= 3")
    return asked.join(near, "targets").select(
        "name", F.size("targets").cast("long").alias("shared_targets"), "listed_neighbors")


def mx_operator_clusters(dns: DataFrame, listed: DataFrame) -> DataFrame:
    """(domain, cluster, size): connected components of listed names linked by shared exchangers.

    cluster is the smallest name of the component; size counts its listed names. Names are marked so that
    they sort before exchangers, which makes the smallest node of a component a name.
    """
    l = listed.select(F.col("domain").alias("name")).distinct()
    edges = mx_edges(dns).join(l, "name", "left_semi")
    found = connected_components(
        edges.select(F.concat(F.lit("0"), "name").alias("a"), F.concat(F.lit("1"), "target").alias("b"))
    )
    labels = found.where(F.col("node").startswith("0")).select(
        F.substring("node", 2, 2147483647).alias("domain"), F.substring("component", 2, 2147483647).alias("cluster")
    )
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("domain", "cluster", F.col("size").cast("long"))


# Reference SQL (DuckDB) for classify_addresses, over a view named dns_records.
HOST_ADDRESS_CLASSES_SQL = r"""
WITH a AS (
  SELECT DISTINCT regexp_replace(lower(name), '\.$', '') AS name, value,
         trim(value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS v
  FROM dns_records
  WHERE rtype = 'A' AND status = 'ok' AND value IS NOT NULL
), parsed AS (
  SELECT name, value,
         regexp_full_match(v, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])') AS ok4,
         v
  FROM a
), num AS (
  SELECT name, value, ok4,
         CASE WHEN ok4 THEN CAST(split_part(v, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(v, '.', 2) AS BIGINT) * 65536
                          + CAST(split_part(v, '.', 3) AS BIGINT) * 256 + CAST(split_part(v, '.', 4) AS BIGINT) END AS ip
  FROM parsed
)
SELECT name, CAST(count(*) AS BIGINT) AS n_addresses,
       bool_and(ok4 AND (ip IN (3221225481, 3221225482) OR NOT (
            ip // 16777216 IN (0, 10, 127) OR ip // 65536 IN (43518, 49320) OR ip // 1048576 = 2753
         OR ip // 256 IN (12582912, 12582914, 12989284, 13303921) OR ip // 131072 = 25353
         OR ip // 268435456 IN (14, 15)))) AS all_public
FROM num GROUP BY name
"""
