"""Verdicts on page addresses: stated rules first, then rules mined from labelled pages.

An address is a set of tokens: its host's parts and its path's parts. FP-growth
finds token combinations that are frequent among labelled pages; those that
nearly always go with a bad label become blocking rules, unless a smaller
combination blocks as surely. A rule is indexed by its rarest token, so an
address only meets rules that could apply.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A combination must occur in this share of the labelled pages, and in so many of them.
MIN_SUPPORT, MIN_PAGES = 0.002, 20
MIN_CONFIDENCE = 0.8
#: No address token holds a space.
BAD = "bad label"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path to verdict) that fits columns ``host`` and ``path``; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((F.col("host") == name) | F.endswith(F.col("host"), F.lit(f".{name}"))) & F.startswith(F.col("path"), F.lit(slash + rest))
        out = F.when(fits, rule).otherwise(out)
    return out


def _tokens() -> Column:
    return F.array_distinct(F.filter(F.concat(F.split("host", r"\."), F.split("path", r"[/.\s]")), lambda t: t != ""))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Blocking rules (tokens, anchor, confidence) from ``labelled`` (tokens, bad boolean)."""
    baskets = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items")).where("size(items) > 0")
    support = min(1.0, max(MIN_SUPPORT, MIN_PAGES / max(baskets.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", BAD))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), "confidence")
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    each = rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
    smaller = each.select("token", F.col("tokens").alias("part"), F.col("confidence").alias("sure"))
    covered = (
        each.join(smaller, "token")
        .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("sure") >= F.col("confidence")))
        .select("tokens")
        .distinct()
    )
    anchored = each.join(single, "token").groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor"))
    return anchored.join(covered, "tokens", "left_anti")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The ``verdict`` on every row of ``pages``: a stated rule's, else ``block`` if a mined rule applies, else ``allow``.

    ``labels`` has the pages' ids and a boolean ``bad``. Returns the id,
    ``host``, ``path``, the stated ``rule`` that decided (or null) and the
    ``verdict``. Null addresses and those without ``://`` have neither host nor
    path and are allowed.
    """
    known = pages.select(F.col(id_col).alias("id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    tokens = known.select("id", "host", "path", _tokens().alias("tokens"))
    marks = labels.where(F.col("bad").isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max("bad").alias("bad"))
    mined = mine_rules(tokens.join(marks, "id").select("tokens", "bad"))
    addresses = tokens.where(stated_rule(rules).isNull()).select("host", "path", "tokens").distinct()
    blocked = (
        addresses.select("host", "path", "tokens", F.explode("tokens").alias("anchor"))
        .join(mined.select("anchor", F.col("tokens").alias("all")), "anchor")
        .where(F.size(F.array_except("all", "tokens")) == 0)
        .select("host", "path", F.lit(True).alias("blocked"))
        .distinct()
    )
    verdict = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.when(F.col("blocked"), "block"), F.lit("allow"))
    judged = known.withColumn("rule", stated_rule(rules)).join(blocked, ["host", "path"], "left")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))
