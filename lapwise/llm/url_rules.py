"""URL filtering by association rules that FP-growth mines from the URLs with a known verdict.

Written rules (a host and the start of a path) decide the URLs that they fit.  Those verdicts are the labels: each
labelled URL is a basket of tokens, from its host, path and query keys, plus its verdict.  Frequent combinations that
point to a verdict with enough confidence become rules for the rest.  An inverted index matches them: each rule
waits at its rarest token, so a URL meets only the rules that share that token.

Tokens that the labelled URLs always have together count as one item, or else each of their many combinations would be
mined.  One of them stands for all, and a URL with any of them has the item.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.shared import small, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICT = "verdict="


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, in lower case; empty without it."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens() -> Column:
    """Distinct tokens of host, path and query: host labels, path parts (a number only by its first digit; after the third without their place), query keys."""
    parts = F.array_remove(F.split("path", "/"), "")
    keys = F.array_remove(F.split(F.regexp_extract("url", r"\?([^#]*)", 1), "&"), "")
    return F.array_distinct(F.concat(
        F.transform(F.array_remove(F.split("host", r"\."), ""), lambda x: F.concat(F.lit("host="), x)),
        F.transform(parts, lambda x, i: F.concat(F.lit("path"), F.when(i < 3, i.cast("string")).otherwise(""), F.lit("="), F.regexp_replace(x, r"^(\d)\d*", "$1#"))),
        F.transform(keys, lambda x: F.concat(F.lit("key="), F.split(x, "=")[0]))))


def written_rules(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``urls`` (host, path, ...) with the longest rule that fits, as rule and ruled (its verdict), or nulls.

    A rule is a verdict and a text such as ``example.org/es/``: a host, which stands for its subdomains too, and the
    start of the path.
    """
    best = F.lit(None).cast("struct<rule:string,ruled:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # a longer one is asked first
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        best = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("ruled"))).otherwise(best)
    return urls.withColumn("best", best).select("*", "best.rule", "best.ruled").drop("best")


def joint_tokens(labelled: DataFrame) -> DataFrame:
    """(token, item) of the tokens in (tokens, ...) that always occur with others: item is the first token of their group.

    Groups are told apart by the number of rows that a token occurs in and by two sums over random numbers of these rows.
    """
    rows = stored(labelled.select("tokens", *(F.floor(F.rand(seed) * (1 << 40)).alias(f"r{seed}") for seed in (1, 2))), "baskets")
    places = rows.select(F.explode("tokens").alias("token"), "r1", "r2").groupBy("token").agg(
        F.count("*").alias("n"), *(F.sum(F.col(r).cast("decimal(38,0)")).alias(r) for r in ("r1", "r2")))
    # single rows, of which there may be very many, are never mined
    groups = places.where("n > 1").groupBy("n", "r1", "r2").agg(F.min("token").alias("item"), F.collect_list("token").alias("all")).where(F.size("all") > 1)
    return groups.select(F.explode("all").alias("token"), "item").where("token <> item")


def _with_items(urls: DataFrame, joint: DataFrame) -> DataFrame:
    """Distinct ``tokens`` with the items that they stand for, as tokens and items."""
    named = urls.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(joint, "token", "left")
    return named.groupBy("tokens").agg(F.collect_set(F.coalesce("item", "token")).alias("items"))


def mine_rules(labelled: DataFrame, *, support: float = 0.005, least_urls: int = 10, confidence: float = 0.9) -> DataFrame:
    """Token combinations that point to a verdict, from (tokens, ruled): tokens, verdict, confidence, support.

    A combination must hold for a share of ``support`` of the rows and for ``least_urls`` of them, and stays only if no
    part of it reaches its confidence already.
    """
    rows = labelled.count()
    if rows < least_urls:
        return labelled.limit(0).selectExpr("tokens", "ruled verdict", "cast(null as double) confidence", "cast(null as double) support")
    support = max(support, least_urls / rows)
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(VERDICT), "ruled")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = stored(mined.where(F.col("consequent")[0].startswith(VERDICT)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(VERDICT) + 1, 1000).alias("verdict"),
        "confidence", "support"), "rules")
    parts = rules.select("tokens", "verdict", "confidence").withColumn("drop", F.explode("tokens"))
    shorter = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("enough"))
    beaten = parts.withColumn("part", F.array_remove("tokens", F.col("drop"))).join(shorter, ["part", "verdict"]).where("enough >= confidence")
    return rules.join(beaten.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], *, support: float = 0.005, confidence: float = 0.9, otherwise: str = "allow") -> DataFrame:
    """Each row of ``pages`` (page_id, url, ...) with host, path, rule, verdict and the mined tokens that decided.

    The longest written rule that fits decides; else the mined rule with the highest confidence, then support, then
    the most tokens; else ``otherwise``.  ``mined`` names the tokens of that rule.  A null URL or one without ``://`` has an
    empty host and path and gets ``otherwise``.  Repeated rows give equal rows; without labelled URLs nothing is mined.
    """
    url = F.col("url").cast("string")
    urls = pages.select("page_id", url.alias("url")).withColumns({"host": url_host(url), "path": url_path(url)})
    urls = written_rules(urls, rules).withColumn("tokens", F.when(F.col("host") != "", _tokens()))
    labelled = urls.where("rule is not null")
    joint = stored(joint_tokens(labelled), "joint-tokens")
    if not joint.isEmpty():
        items = _with_items(urls.where("tokens is not null"), small(joint))
        urls = stored(urls.join(items, "tokens", "left").withColumn("tokens", F.col("items")).drop("items"), "urls")
        labelled = urls.where("rule is not null")
    found = stored(mine_rules(labelled, support=support, confidence=confidence), "mined")
    rest = urls.where("rule is null and tokens is not null").select("host", "path", "url", "tokens").distinct().withColumn("token", F.explode("tokens"))
    frequency = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    waiting = found.withColumn("token", F.explode("tokens")).join(frequency, "token").groupBy("tokens", "verdict", "confidence", "support").agg(
        F.min_by("token", F.struct("count", "token")).alias("token")).withColumnRenamed("tokens", "needs")
    matched = rest.join(small(stored(waiting, "waiting")), "token").where(F.size(F.array_except("needs", "tokens")) == 0)
    best = matched.groupBy("url").agg(F.max(F.struct("confidence", "support", F.size("needs").alias("n"), "needs", F.col("verdict").alias("by"))).alias("b")).select(
        "url", F.col("b.by").alias("by"), F.array_join("b.needs", " ").alias("mined"))
    return urls.join(best, "url", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", "by", F.lit(otherwise)).alias("verdict"), F.when(F.col("rule").isNull(), F.col("mined")).alias("mined"))
