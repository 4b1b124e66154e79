"""Decide which pages of a crawl to keep, by rules and by what their hosts link to.

Rules name a host and the start of a path, and decide the pages they fit. The
pages of other hosts are judged by the link graph: trust flows from hosts with
allowed pages along their links, distrust flows from hosts with blocked pages
against them, both by personalised PageRank over host edges. A host with more
distrust than trust is blocked.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.operators.spread import spread_join
from bankmart.session import checkpoint_root

ALLOW, BLOCK = "allow", "block"

# Addresses in links that name a host: ``//host/path`` or ``scheme://host/path``. Others stay on their host.
_LINK = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^\s"'<>]*)"""

_FOLD = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Links between hosts that one task passes scores along.
LINKS_PER_TASK = 1_000_000


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), *_FOLD), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column, least: int) -> Column:
    """The host and the domains above it, down to ``least`` names: a.b.c, b.c."""
    names = F.split(host, r"\.")
    return F.transform(F.filter(F.sequence(F.lit(1), F.size(names)), lambda i: F.size(names) - i + 1 >= least),
                       lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each ``host`` of the input the ``rules`` that may fit its pages, the longest first.

    ``rules`` holds ``rule`` (host and start of the path, such as ``example.org/en/``) and ``verdict``.
    """
    parts = rules.select("rule", "verdict", F.translate(F.substring_index("rule", "/", 1), *_FOLD).alias("domain"),
                         F.regexp_extract("rule", "(?s)^[^/]*(.*)", 1).alias("start")).distinct()
    above = hosts.select("host", F.explode(_domains(F.col("host"), 1)).alias("domain"))
    return (spread_join(above, parts.withColumnRenamed("domain", "ruled"), "domain", "ruled", "inner")
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
                F.length("rule").alias("size"), F.length("domain").alias("domain"), "start", "rule", "verdict")), asc=False)
                .alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """How often the pages of one host link to another host: ``source, target, weight``.

    ``pages`` holds ``url`` and ``html``; NULL has no links. A host and the domain directly above it, if that
    has two names at least, are linked once in either direction, since one owner runs both. Links
    within a host say nothing about others.
    """
    pages = pages.select(host_of(F.col("url")).alias("source"), "html").where("source != ''")
    address = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    found = (pages.select("source", address.alias("link"))
             .select("source", host_of(F.regexp_replace("link", "^[^/]*", "x:")).alias("target"))
             .where((F.col("target") != "") & (F.col("target") != F.col("source")))
             .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))
    names = pages.select("source").union(found.select("target")).distinct().select(_domains(F.col("source"), 2).alias("names"))
    steps = F.transform(F.slice("names", F.lit(2), F.greatest(F.size("names"), F.lit(1))),
                        lambda upper, i: F.struct(F.get("names", i).alias("lower"), upper.alias("upper")))
    steps = names.select(F.explode(steps).alias("step")).distinct()
    owned = [steps.select(f"step.{one}", f"step.{other}", F.lit(1.0)) for one, other in (("lower", "upper"), ("upper", "lower"))]
    return found.union(owned[0]).union(owned[1]).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread_scores(links: DataFrame, seeds: DataFrame, damping: float = 0.85, precision: float = 0.01) -> DataFrame:
    """Personalised PageRank of trust and, against the links, of distrust: ``node, score``.

    A ``node`` is a struct of ``kind`` (allow or block) and ``host``, and ``seeds`` holds the scores that
    start at some of them. A round passes ``damping`` of each score on, in proportion to the weights of the
    links. Rounds end when less than ``precision`` of everything is still on its way.
    """
    checkpoint_root(links.sparkSession)

    def node(kind: str, host: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(host).alias("host"))

    ways = F.array(F.struct(node(ALLOW, "source").alias("giver"), node(ALLOW, "target").alias("taker")),
                   F.struct(node(BLOCK, "target").alias("giver"), node(BLOCK, "source").alias("taker")))
    ways = links.select("weight", F.explode(ways).alias("way")).select("way.*", "weight")
    total = ways.groupBy(F.col("giver").alias("node")).agg(F.sum("weight").alias("total"))
    shares = spread_join(ways, total, "giver", "node", "inner").select(
        "giver", "taker", (damping * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    # Hosts are far fewer than pages, so rounds take fewer tasks than shuffles of the crawl.
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, shares.count() // LINKS_PER_TASK)
    shares = shares.coalesce(tasks)
    scores = seeds = seeds.select("node", "score").coalesce(tasks).checkpoint()
    for number in range(1, math.ceil(math.log(precision, damping))):
        passed = spread_join(shares, scores, "giver", "node", "inner")
        passed = passed.select(F.col("taker").alias("node"), F.col("score") * F.col("share")).coalesce(tasks)
        scores = passed.union(seeds).toDF("node", "score").groupBy("node").agg(F.sum("score").alias("score")).coalesce(tasks)
        if number % 4 == 0:
            scores = scores.checkpoint()
    return scores


def judge_pages(pages: DataFrame, links: DataFrame, rules: DataFrame, threshold: float = 2 / 3) -> DataFrame:
    """Each page with its ``host``, ``path``, ``rule`` and ``verdict``, and the ``distrust`` of its host from 0 to 1.

    ``pages`` holds ``url`` and any other columns, ``links`` those between hosts (see ``host_links``), and
    ``rules`` the columns ``rule`` and ``verdict`` (allow or block). A rule fits its host and all hosts below it
    if the path of the page starts with the rule's; the longest rule that fits decides, of equally long
    ones that of the longer host. ``rule`` is NULL where none fits. Those pages are blocked if distrust
    makes up more than ``threshold`` of all that reached their host; a host that nothing reached is allowed.
    NULL addresses and those without ``://`` have empty host and path. Repeated pages count as often as they occur.

    What starts at a host is the share of its pages that rules allow and block, so a large host weighs no more
    than a small one. Pages are summed per host before they are shuffled, and verdicts come back to them by
    joins that Spark can split when one host holds very many pages.
    """
    own = [name for name in pages.columns if name.lower() not in ("host", "path", "rule", "verdict", "distrust")]
    rows = pages.select(F.struct(*own).alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    checkpoint_root(pages.sparkSession)
    known = rules_by_host(rows.select("host").distinct(), rules).withColumnRenamed("host", "ruled").checkpoint()
    rule = F.get(F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["start"])), F.lit(0))
    ruled = (spread_join(rows, known, "host", "ruled", "left")
             .select("row", "host", "path", rule.alias("rule")).select("row", "host", "path", "rule.rule", "rule.verdict"))

    counts = ruled.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), *[F.count_if(F.col("verdict") == kind).alias(kind) for kind in (ALLOW, BLOCK)])
    seeds = counts.select(F.explode(F.array(*[F.struct(
        F.struct(F.lit(kind).alias("kind"), "host").alias("node"), (F.col(kind) / F.col("pages")).alias("score"))
        for kind in (ALLOW, BLOCK)])).alias("seed")).select("seed.*").where("score > 0")
    bad = F.sum(F.when(F.col("node.kind") == BLOCK, F.col("score")).otherwise(0.0))
    # Rounded, so that the order in which Spark adds up scores never decides a tie.
    hosts = spread_scores(links, seeds).groupBy(F.col("node.host").alias("scored")).agg(
        F.round(bad / F.sum("score"), 9).alias("distrust"))
    judged = spread_join(ruled, hosts, "host", "scored", "left").withColumn("distrust", F.coalesce("distrust", F.lit(0.0)))
    verdict = F.coalesce("verdict", F.when(F.col("distrust") > threshold, BLOCK).otherwise(ALLOW))
    return judged.select("row.*", "host", "path", "rule", verdict.alias("verdict"), "distrust")
