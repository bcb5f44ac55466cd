import math
from collections import Counter, defaultdict

from mailsieve.llm import url_filter

RULES = (("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/"))


def table(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")


def test_the_longest_fitting_rule_decides(spark):
    cases = {  # made-up addresses
        "http://A.Shop.COM/en/x?q#f": ("a.shop.com", "/en/x", "shop.com/en/", "block"),
        "http://www.shop.com/en/": ("www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        "https://shop.com/de#/en/": ("shop.com", "/de", "com/", "allow"),
        "x://a.net/es/http://b.com/": ("a.net", "/es/http://b.com/", "net/es/", "block"),
        "http://telecom/a": ("telecom", "/a", None, None),
        "http://a.com": ("a.com", "", None, None),
        "http://a.com?b/": ("a.com", "", None, None),
        "a.com/x": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    found = url_filter.judge_urls(table(spark, [*cases, None]), RULES).collect()
    assert len(found) == len(cases) + 1
    for r in found:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judge_urls(table(spark, []), RULES).count() == 0


def chance(counts, gram):
    """The smoothed chance of a gram's last character, by the definition."""
    p = 1 / url_filter.ALPHABET
    for k in range(len(gram)):
        after = Counter()
        for g, n in counts.items():
            if g[len(g) - 1 - k : -1] == gram[len(gram) - 1 - k : -1]:
                after[g[-1]] += n
        seen, kinds = after.total(), len(after)
        p = (after[gram[-1]] + kinds * p) / (seen + kinds) if kinds else p
    return p


def test_scores_are_those_of_the_two_models(spark):
    urls = [f"http://s{i % 7}.{'com' if i % 2 else 'net'}/{'es' if i % 3 else 'de'}/{i}" for i in range(60)] + ["http://é.org/" * 3] * 2
    found = url_filter.judge_urls(table(spark, urls).repartition(4), RULES).collect()
    trained = url_filter.gram_counts(spark.createDataFrame([("ab", "allow"), ("ab", "allow"), ("b", "block")], "url string, side string"))
    assert {r.gram: (r.allow, r.block) for r in trained.collect()} == {"\2\2\2\2a": (2, 0), "\2\2\2ab": (2, 0), "\2\2\2\2b": (0, 1)}
    from pyspark.sql import functions as F
    held = {r.url for r in table(spark, urls).where(F.pmod(F.xxhash64("url"), F.lit(url_filter.HELD_OUT)) == 0).collect()}
    counts = defaultdict(Counter)
    for r in {(r.url, r.rule) for r in found if r.rule and r.url not in held}:
        counts[dict((rule, v) for v, rule in RULES)[r[1]]].update(url_filter.grams(r[0]))
    for r in [*found[:5], *(r for r in found if "é" in r.url)]:
        wanted = sum(math.log2(chance(counts["allow"], g) / chance(counts["block"], g)) for g in url_filter.grams(r.url)) / len(r.url)
        assert math.isclose(r.score, wanted, rel_tol=1e-9, abs_tol=1e-9)


def test_urls_without_a_rule_follow_those_that_look_alike(spark):
    # made-up sites: gardens are allowed in com, casinos blocked in net, and org has both without a rule
    good, bad = ([f"http://{w}{i % 9}.{end}/{w}s/{i}" for i in range(150)] for w, end in (("garden", "com"), ("casino", "net/es")))
    asked = [f"http://{w}{i}.org/{w}s/{i}" for w in ("garden", "casino") for i in range(40)]
    found = url_filter.judge_urls(table(spark, good + bad + asked), RULES).where("host LIKE '%org'").collect()
    assert sum((r.verdict == "allow") == ("garden" in r.url) for r in found) >= 78
