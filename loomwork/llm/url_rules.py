"""Judge URLs by policy rules, and the rest by associations mined from the judged ones.

A URL becomes a set of tokens: its host and parent domains, its path's
parts, its file ending and its query keys. Token combinations that go with one
verdict are searched among the URLs that the policy decides, level by level:
sets of one token, then of two, and so on. All tokens of a URL take part. A
set is not enlarged when all its URLs have one verdict, or when a part of it
stands for the same URLs, since no larger set can then be a surer rule. The
mined rules are indexed by one of their tokens, so a URL meets only rules it
can fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.storage import saved

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://`` with A-Z lower-cased, and the path up to ``?`` or ``#``; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def policy_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits.

    A rule is (verdict, host, path). It fits its host and all subdomains when the path starts with its own.
    """
    name = verdict = F.lit(None).cast("string")
    for judged, own_host, own_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        name = F.when(fits, F.lit(own_host + own_path)).otherwise(name)
        verdict = F.when(fits, F.lit(judged)).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL, each marked with the part it comes from."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.concat(F.lit("host:"), F.array_join(F.slice(labels, -k, k), ".")),
    )
    folders = F.filter(F.split(path, "/"), lambda p: p != "")
    parts = F.transform(folders, lambda p, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), p))
    ending = F.filter(F.array(F.regexp_extract(path, r"\.(\w{1,5})$", 1)), lambda e: e != "")
    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    tokens = F.concat(
        F.when(host != "", domains).otherwise(F.array().cast("array<string>")),
        parts,
        F.transform(ending, lambda e: F.concat(F.lit("ending:"), e)),
        F.transform(query, lambda k: F.concat(F.lit("key:"), k)),
    )
    return F.array_distinct(tokens)


def _supported(held: DataFrame, least: int) -> DataFrame:
    """Token sets that at least ``least`` URLs of one verdict have: ``items``, their ``total`` of URLs, and ``votes`` by verdict."""
    votes = held.groupBy("items", "verdict").agg(F.sum("n").alias("hits"))
    votes = votes.groupBy("items").agg(F.sum("hits").alias("total"), F.collect_list(F.struct("verdict", "hits")).alias("votes"))
    return votes.where(F.exists("votes", lambda v: v["hits"] >= least))


def _each_token(sets: DataFrame) -> DataFrame:
    each = sets.withColumn("basket", F.monotonically_increasing_id()).select("basket", "verdict", "n", F.explode("tokens").alias("token"))
    return each.select("basket", "verdict", "n", F.array("token").alias("items"))


def _larger_sets(held: DataFrame) -> DataFrame:
    """Token sets with one more token, from two sets of the same URLs that differ in their last token."""
    sets = held.select(
        "basket", "verdict", "n", F.slice("items", F.lit(1), F.size("items") - 1).alias("start"), F.element_at("items", -1).alias("last")
    )
    more = sets.select("basket", "start", F.col("last").alias("next"))
    both = sets.join(more, ["basket", "start"]).where(F.col("last") < F.col("next"))
    return both.select("basket", "verdict", "n", F.concat("start", F.array("last", "next")).alias("items"))


def _telling(found: DataFrame, parts: DataFrame) -> DataFrame:
    """The sets of ``found`` that fewer URLs have than each of their ``parts``, the sets with one token less."""
    without = F.transform("items", lambda t: F.filter("items", lambda other: other != t))
    known = parts.select(F.col("items").alias("part"), F.col("total").alias("holders"))
    fewer = found.select("items", "total", F.explode(without).alias("part")).join(known, "part").where("holders > total")
    fewer = fewer.groupBy("items").agg(F.count("*").alias("parts")).where(F.col("parts") == F.size("items"))
    return found.join(fewer, "items", "left_semi")


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from ``tokens`` to ``verdict``: ``tokens``, ``verdict``, ``confidence``, ``support``.

    A rule is left out when a rule with fewer tokens and the same verdict is at least as confident.
    """
    urls = judged.count()
    least = max(1, math.ceil(min_support * urls))
    # Equal token sets are looked up once and count as often as they occur.
    sets = saved(judged.groupBy("tokens", "verdict").agg(F.count("*").alias("n")), "url_sets")
    held = saved(_each_token(sets), "url_sets")
    levels = [saved(_supported(held, least), "url_rules")]
    while not (mixed := levels[-1].where(F.size("votes") > 1)).isEmpty():
        held = held.join(mixed.select("items"), "items", "left_semi")
        if len(levels) == 1:
            # Most tokens are gone, so many URLs have the same ones left.
            left = held.groupBy("basket", "verdict", "n").agg(F.array_sort(F.collect_list(F.col("items")[0])).alias("tokens"))
            held = saved(_each_token(left.groupBy("tokens", "verdict").agg(F.sum("n").alias("n"))), "url_sets")
        held = saved(_larger_sets(held), "url_sets")
        levels.append(saved(_telling(_supported(held, least), mixed), "url_rules"))
    found = reduce(DataFrame.union, levels).select("items", "total", F.inline("votes"))
    rules = found.where((F.col("hits") >= least) & (F.col("hits") / F.col("total") >= min_confidence)).select(
        F.col("items").alias("tokens"),
        "verdict",
        (F.col("hits") / F.col("total")).alias("confidence"),
        (F.col("hits") / F.lit(urls)).alias("support"),
    )
    rules = saved(rules, "url_rules")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("as_sure"))
    # Shorter rules that could stand for a rule share its first or a later token, found through the index.
    indexed = shorter.withColumn("token", F.col("part")[0])
    longer = rules.withColumn("token", F.explode("tokens")).join(indexed, "token").where(
        (F.col("same") == F.col("verdict"))
        & (F.size("part") < F.size("tokens"))
        & (F.size(F.array_except("part", "tokens")) == 0)
        & (F.col("as_sure") >= F.col("confidence"))
    )
    return rules.join(longer.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """A verdict for every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns
    per row ``page_id``, ``host``, ``path``, the fitting policy ``rule`` (or
    null), the ``verdict``, and ``confidence`` of the mined rule that gave it.
    Where neither a policy rule nor a mined one fits, the verdict is
    ``default``; so it is for null and malformed URLs, which have an empty host
    and path.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = policy_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")
    )
    urls = saved(urls, "urls")
    mined = mine_rules(urls.where("verdict IS NOT NULL"))
    index = mined.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("needs"), F.col("verdict").alias("mined"), "confidence", "support")
    # Many URLs have the same tokens; each combination is matched once.
    sets = urls.where("verdict IS NULL").select("tokens").distinct()
    fits = sets.withColumn("token", F.explode("tokens")).join(index, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
    order = F.struct("confidence", F.size("needs"), "support", "mined")
    best = fits.groupBy("tokens").agg(F.max_by(F.struct("mined", "confidence"), order).alias("best"))
    return urls.join(best, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "best.mined", F.lit(default)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("best.confidence")).alias("confidence"),
    )
