"""Allow and block pages by URL rules, and carry decisions over to the pages' aliases.

URLs that redirect to each other, or name each other as canonical, form a group.  A page that no
rule fits gets the decision of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands after the first ``://`` up to the path, in small letters; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """The URL without scheme and fragment: these never tell pages apart; NULL if it has no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), path(url), query))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host is this one or a parent domain, and its path a beginning of this one."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        here = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fits = F.when(here, F.lit(rule)).otherwise(fits)
    return fits


def declared_aliases(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` for pages whose HTML names a canonical address or refreshes to another one."""
    tag = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>", 0)
    targets = F.array(F.regexp_extract(tag, r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1),
                      F.regexp_extract(refresh, r"(?i)\burl=[\"']?([^\"'\s>]+)", 1))
    links = pages.select("url", F.explode(targets).alias("target")).where("target != ''")
    inside = F.concat(F.regexp_extract("url", r"^[^/?#]*://[^/?#]*", 0), "target")
    return links.select("url", F.when(F.col("target").startswith("/"), inside).otherwise(F.col("target")).alias("target"))


def url_verdicts(pages: DataFrame, aliases: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``rules`` maps a host and path beginning, such as ``example.com/en/``, to its verdict; ``aliases``
    has pairs ``url`` and ``target``.  A page that a rule fits gets that verdict.  Another one is
    allowed if a rule allows any of its aliases, else blocked if a rule blocks one, else allowed.
    Pages whose URL is NULL or has no host have no aliases.
    """
    def ruled(rows: DataFrame) -> DataFrame:
        decision = F.create_map(*(F.lit(x) for item in rules.items() for x in item))[F.col("rule")]
        return rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("ruled", decision)

    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                          address(F.col("url")).alias("address"))
    groups = components(aliases.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")))
    judged = ruled(judged).join(groups.select(F.col("node").alias("address"), "component"), "address", "left")
    # All addresses of a group count, also those that no page has.
    url = F.concat(F.lit("://"), "node")
    decided = ruled(groups.select("component", host(url).alias("host"), path(url).alias("path"))).where("ruled IS NOT NULL")
    # "allow" comes before "block", so the least decision is the one that counts.
    shared = decided.groupBy("component").agg(F.min("ruled").alias("carried"))
    return judged.join(shared, "component", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "carried", F.lit("allow")).alias("verdict"))
