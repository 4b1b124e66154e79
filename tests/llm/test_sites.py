"""Page verdicts: rules, links between hosts and the scores that flow along them. All addresses are made up."""

import re

import pytest
from pyspark.sql import functions as F

from bankmart.llm.sites import host_links, judge_pages, spread_scores

RULES = [("org/", "allow"), ("bad.org/", "block"), ("bad.org/good/", "allow"), ("net/a", "block")]


def rules(spark, rows=RULES):
    return spark.createDataFrame(rows, "rule string, verdict string")


def no_links(spark):
    return spark.createDataFrame([], "source string, target string, weight double")


def split(url):
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    return host.translate(str.maketrans("BO", "bo")), re.split("[?#]", rest[len(host):])[0]


def test_the_longest_rule_that_fits_decides(spark):
    urls = ["http://x.org/a?b", "https://Bad.Org/a", "http://w.bad.org/good/1", "http://notbad.org/", "http://org", "ftp://org/x#y",
            "http://a.net/ab", "http://a.net/b", "x.org/a", None, "", "http://x.org?u=http://bad.org/", "://bad.org/", "x" * 100_000]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_pages(df, no_links(spark), rules(spark)).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = split(url)
        fits = [(len(rule), rule, verdict) for rule, verdict in RULES
                if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        want = max(fits)[1:] if fits else (None, found[i].verdict)
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *want), url


def test_links_between_hosts(spark):
    pages = [("http://A.com/x", """<a href='http://B.com/q'><a class=x href=//c.com/1> <a href="/local"> <a data-href="//d.com">
              <A HREF = "https://b.com"> <link href="//e.com">"""), ("http://w.a.com/", None), (None, "<a href=//c.com>"), ("x", "<a " * 50_000)]
    found = host_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {(r.source, r.target): r.weight for r in found} == {
        ("a.com", "b.com"): 2, ("a.com", "c.com"): 1, ("w.a.com", "a.com"): 1, ("a.com", "w.a.com"): 1}


def test_scores_equal_a_plain_iteration(spark):
    links = [("a", "b", 3.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "c", 1.0)]
    seeds = {("allow", "a"): 1.0, ("block", "c"): 0.5}
    want = dict(seeds)
    for _ in range(200):
        new = dict(seeds)
        for source, target, weight in links:
            for kind, giver, taker in (("allow", source, target), ("block", target, source)):
                total = sum(w for s, t, w in links if (s if kind == "allow" else t) == giver)
                new[kind, taker] = new.get((kind, taker), 0) + 0.85 * weight / total * want.get((kind, giver), 0)
        want = new
    found = spread_scores(spark.createDataFrame(links, "source string, target string, weight double"), spark.createDataFrame(
        [((kind, host), score) for (kind, host), score in seeds.items()], "node struct<kind: string, host: string>, score double"),
        precision=1e-4)
    assert {(r.node.kind, r.node.host): r.score for r in found.collect()} == pytest.approx(want, rel=1e-3)


def test_hosts_without_a_rule_follow_their_links(spark):
    """What links to blocked hosts is blocked; what trusted hosts link to is not."""
    pages = [(1, "http://good.org/"), (2, "http://bad.org/x"), (3, "http://farm.com/"), (4, "http://blog.com/"), (5, "http://lone.com/")]
    links = [("farm.com", "bad.org", 5.0), ("good.org", "blog.com", 1.0)]
    df = spark.createDataFrame(pages, "page_id long, url string")
    found = judge_pages(df, spark.createDataFrame(links, "source string, target string, weight double"), rules(spark))
    assert {r.page_id: (r.verdict, r.distrust) for r in found.where("rule IS NULL").collect()} == {
        3: ("block", 1.0), 4: ("allow", 0.0), 5: ("allow", 0.0)}


def test_odd_tables_of_pages(spark):
    df = spark.createDataFrame([(1, "http://a.org/", 7), (1, "http://a.org/", 7)], "page_id long, url string, host int")
    df = df.withColumn("score", F.lit(1)).withColumn("node", F.lit("x")).withColumn("rules", F.lit(2))
    found = judge_pages(df, no_links(spark), rules(spark))
    assert found.columns == ["page_id", "url", "score", "node", "rules", "host", "path", "rule", "verdict", "distrust"]
    assert [r.host for r in found.collect()] == ["a.org"] * 2
    assert judge_pages(df.limit(0), no_links(spark), rules(spark)).count() == 0
    assert judge_pages(df, no_links(spark), rules(spark, [])).where("verdict = 'allow'").count() == 2
