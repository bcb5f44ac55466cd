"""Curated data: policy-file hostname audit, mail-service catalog audit and edits, report triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.functions.domains import hostname_ok
from mailsieve.functions.text import decode_text, split_lines, strip_ws, whole_json
from mailsieve.operators.publish import ranked
from mailsieve.sources.fetches import FETCH_KEY

SERVICE_TYPES = ("free", "paid", "forwarding")
VERIFICATIONS = ("none", "email", "mobile", "payment", "other")
AUDIT_COLUMNS = ["service", "field", "pos", "value", "error"]


def audit_hostnames(fetches: DataFrame) -> DataFrame:
    """(run_id, source_id, fetch_seq, line_no, line) of policy-file lines failing the hostname rule.

    Lines are numbered from 1 counting blanks and comments; trimmed blank and '#' lines are skipped.
    """
    policy = fetches.where(F.col("usable") & F.col("role").isin("allow", "grey"))
    lines = policy.select(
        *FETCH_KEY, F.posexplode(split_lines(decode_text(F.col("body"), F.col("charset")))).alias("pos", "raw")
    ).select(*FETCH_KEY, (F.col("pos") + 1).cast("long").alias("line_no"), strip_ws(F.col("raw")).alias("line"))
    return lines.where((F.length("line") > 0) & ~F.col("line").startswith("#") & ~hostname_ok(F.col("line")))


def _json_text(v):
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def _element_errors(specs: DataFrame, field: str, arr_col: str) -> DataFrame:
    """Per element of an array field: its first error of not_string, invalid, duplicate.

    A host counts as seen once a valid string occurrence of it has passed; the first such
    occurrence in (service_pos, index) order wins, catalog-wide.
    """
    el = specs.select(
        "service_pos", "service", F.posexplode(F.col(arr_col)).alias("pos", "v")
    ).withColumn("is_string", F.coalesce(F.schema_of_variant("v") == "STRING", F.lit(False)))
    el = el.withColumn("text", _json_text(F.col("v")))
    el = el.withColumn("valid", F.col("is_string") & hostname_ok(F.col("text")))
    first = Window.partitionBy("text").orderBy("service_pos", "pos")
    # Ranking only among valid string occurrences; other elements are not part of the window.
    firsts = el.where("valid").withColumn("_rank", F.row_number().over(first)).select(
        "service_pos", "pos", "_rank"
    )
    el = el.join(firsts, ["service_pos", "pos"], "left")
    error = (
        F.when(~F.col("is_string"), F.lit("not_string"))
        .when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("_rank") > 1, F.lit("duplicate"))
    )
    return el.select(
        "service", F.lit(field).alias("field"), F.col("pos").cast("int").alias("pos"), F.col("text").alias("value"),
        error.alias("error"),
    ).where(F.col("error").isNotNull())


def audit_services(services_raw: DataFrame) -> DataFrame:
    """(service, field, pos, value, error) for shape, hostname, duplicate and enum violations."""
    v = whole_json(F.col("spec"))
    s = services_raw.select("service_pos", "service", "spec", v.alias("v"))
    s = s.withColumn("kind", F.schema_of_variant("v"))
    hosts = F.try_variant_get(F.col("v"), "$.hosts", "variant")
    mx = F.try_variant_get(F.col("v"), "$.mx_hosts", "variant")
    s = (
        s.withColumn("hosts_v", hosts)
        .withColumn("mx_v", mx)
        .withColumn("hosts_arr", F.try_variant_get(F.col("v"), "$.hosts", "array<variant>"))
        .withColumn("mx_arr", F.try_variant_get(F.col("v"), "$.mx_hosts", "array<variant>"))
    )
    is_object = F.coalesce(F.col("kind").startswith("OBJECT"), F.lit(False))
    shape = (
        F.when(F.col("v").isNull(), F.lit("unparsed"))
        .when(~is_object, F.lit("not_object"))
        .when(F.col("hosts_arr").isNull(), F.lit("hosts_not_list"))
    )
    s = s.withColumn("shape", shape)
    shape_rows = s.where(F.col("shape").isNotNull()).select(
        "service",
        F.lit("service").alias("field"),
        F.lit(None).cast("int").alias("pos"),
        F.when(F.col("shape") == "hosts_not_list", _json_text(F.col("hosts_v")))
        .otherwise(F.col("spec"))
        .alias("value"),
        F.col("shape").alias("error"),
    )
    ok_shape = s.where(F.col("shape").isNull())
    host_rows = _element_errors(ok_shape, "hosts", "hosts_arr")
    mx_present = F.col("mx_v").isNotNull()
    mx_bad = ok_shape.where(mx_present & F.col("mx_arr").isNull())
    mx_rows = mx_bad.select(
        "service", F.lit("mx_hosts").alias("field"), F.lit(None).cast("int").alias("pos"),
        _json_text(F.col("mx_v")).alias("value"), F.lit("mx_not_list").alias("error"),
    )
    mx_ok = ok_shape.where(~mx_present | F.col("mx_arr").isNotNull())
    mx_el_rows = _element_errors(mx_ok.where(mx_present), "mx_hosts", "mx_arr")

    def enum_rows(field: str, allowed: tuple, error: str) -> DataFrame:
        fv = F.try_variant_get(F.col("v"), f"$.{field}", "variant")
        text = _json_text(fv)
        is_string = F.coalesce(F.schema_of_variant(fv) == "STRING", F.lit(False))
        falsy = F.when(is_string, text == "").otherwise(
            F.coalesce(text.isin("0", "0.0", "false", "null", "[]", "{}"), F.lit(False))
        )
        truthy = fv.isNotNull() & ~falsy
        return mx_ok.where(truthy & ~F.coalesce(text.isin(*allowed) & (F.schema_of_variant(fv) == "STRING"), F.lit(False))).select(
            "service", F.lit(field).alias("field"), F.lit(None).cast("int").alias("pos"),
            text.alias("value"), F.lit(error).alias("error"),
        )

    return (
        shape_rows.unionByName(host_rows)
        .unionByName(mx_rows)
        .unionByName(mx_el_rows)
        .unionByName(enum_rows("type", SERVICE_TYPES, "bad_type"))
        .unionByName(enum_rows("signup_verification", VERIFICATIONS, "bad_verification"))
    )


def _string_elements(v, path):
    arr = F.try_variant_get(v, path, "array<variant>")
    strings = F.filter(arr, lambda x: F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False)))
    return F.coalesce(F.transform(strings, lambda x: F.variant_get(x, "$", "string")), F.array().cast("array<string>"))


def _string_value(v, path):
    """The value at path when it is a JSON string, else null."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))


def _allowed_or_empty(col, allowed):
    return col.isNull() | (col == "") | col.isin(*allowed)


def rejected_edits(edits: DataFrame) -> DataFrame:
    """(edit_seq, service, reason) for edits naming an unknown type or verification."""
    bad_type = ~_allowed_or_empty(F.col("type"), SERVICE_TYPES)
    bad_ver = ~_allowed_or_empty(F.col("signup_verification"), VERIFICATIONS)
    return edits.where(bad_type | bad_ver).select(
        "edit_seq",
        "service",
        F.when(bad_type, F.lit("bad_type")).otherwise(F.lit("bad_verification")).alias("reason"),
    )


def upsert_services(services_raw: DataFrame, edits: DataFrame) -> DataFrame:
    """The catalog after applying accepted edits in edit_seq order.

    Host sets are unions, so their order does not matter; type and verification take the value of
    the last accepted edit that sets them. Hosts are pre-aggregated per (service, host) before the
    per-service sets are formed, so a service edited many times costs one row per distinct host.
    """
    v = whole_json(F.col("spec"))
    base = services_raw.select("service", v.alias("v")).where(
        F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    )
    base = base.select(
        "service",
        _string_elements(F.col("v"), "$.hosts").alias("hosts"),
        _string_elements(F.col("v"), "$.mx_hosts").alias("mx_hosts"),
        _string_value(F.col("v"), "$.type").alias("type"),
        _string_value(F.col("v"), "$.signup_verification").alias("signup_verification"),
    )
    ok = edits.join(rejected_edits(edits).select("edit_seq"), "edit_seq", "left_anti")
    host_rows = (
        base.select("service", F.explode("hosts").alias("host"), F.lit("h").alias("k"))
        .unionByName(base.select("service", F.explode("mx_hosts").alias("host"), F.lit("m").alias("k")))
        .unionByName(ok.select("service", F.explode("hosts").alias("host"), F.lit("h").alias("k")))
        .unionByName(ok.select("service", F.explode("mx_hosts").alias("host"), F.lit("m").alias("k")))
        .where(F.col("host").isNotNull())
        .distinct()
    )
    sets = host_rows.groupBy("service").agg(
        F.array_sort(F.collect_list(F.when(F.col("k") == "h", F.col("host")))).alias("hosts"),
        F.array_sort(F.collect_list(F.when(F.col("k") == "m", F.col("host")))).alias("mx_hosts"),
    )
    nonempty = lambda c: F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))
    latest = ok.groupBy("service").agg(
        F.max_by(nonempty("type"), F.when(nonempty("type").isNotNull(), F.col("edit_seq"))).alias("e_type"),
        F.max_by(
            nonempty("signup_verification"),
            F.when(nonempty("signup_verification").isNotNull(), F.col("edit_seq")),
        ).alias("e_ver"),
    )
    names = base.select("service").unionByName(ok.select("service")).distinct()
    out = (
        names.join(base.select("service", "type", "signup_verification"), "service", "left")
        .join(sets, "service", "left")
        .join(latest, "service", "left")
    )
    return out.select(
        "service",
        F.coalesce("hosts", F.array().cast("array<string>")).alias("hosts"),
        F.when(F.size("mx_hosts") > 0, F.col("mx_hosts")).alias("mx_hosts"),
        F.coalesce("e_type", "type").alias("type"),
        F.coalesce("e_ver", "signup_verification").alias("signup_verification"),
    )


def catalog_specs(services: DataFrame) -> DataFrame:
    """(service_pos, service, spec): the catalog as stored, one JSON object per service in
    code-point order of name; null mx_hosts and verification are left out."""
    spec = F.to_json(F.struct("hosts", "mx_hosts", "type", "signup_verification"))
    return ranked(services.select("service", spec.alias("spec")), [], "service").select(
        F.col("line_no").alias("service_pos"), "service", "spec")


# A heading at the start of a line, exact case, optional white space, then a line break; the
# section runs to the next line starting with '### ' or to the end.
def _section(title: str) -> str:
    return rf"(?ms)^### {title}[ \t\x{{0B}}\x{{0C}}\r]*\n(.*?)(?=^### |\z)"


def parse_reports(reports: DataFrame) -> DataFrame:
    """(report_id, domain, claimed_source): trimmed first sections, '' when absent or empty."""

    def section(title):
        return strip_ws(F.regexp_extract(F.col("body"), _section(title), 1))

    return reports.select(
        "report_id", section("Domain name").alias("domain"), section("Source list").alias("claimed_source")
    )


def triage_reports(parsed: DataFrame, latest_normal: DataFrame, latest_smap: DataFrame, catalog: DataFrame) -> DataFrame:
    """(report_id, domain, verdict, actual_sources) against the latest run's list and provenance."""
    listed = latest_normal.where(F.col("kind") == "domain").select(
        F.col("value").alias("domain"), F.lit(True).alias("listed")
    )
    sources = (
        latest_smap.join(catalog.select("source_id", "managed"), "source_id")
        .groupBy("domain")
        .agg(
            F.sort_array(F.collect_set("location")).alias("locs"),
            F.bool_or("managed").alias("any_managed"),
        )
    )
    j = parsed.join(listed, "domain", "left").join(sources, "domain", "left")
    is_listed = F.coalesce("listed", F.lit(False))
    verdict = (
        F.when(F.col("domain") == "", F.lit("no_domain"))
        .when(~is_listed, F.lit("not_listed"))
        .when(F.coalesce("any_managed", F.lit(False)), F.lit("managed"))
        .otherwise(F.lit("external_only"))
    )
    return j.select(
        "report_id",
        "domain",
        verdict.alias("verdict"),
        F.when(is_listed & (F.col("domain") != ""), F.coalesce("locs", F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>"))
        .alias("actual_sources"),
    )
