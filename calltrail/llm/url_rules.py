"""Filter urls by listed rules, and by token combinations mined from labelled urls.

Listed rules name a host and the start of a path.  For the other urls,
FP-growth finds the combinations of url tokens that go with blocked pages;
rules with enough blocked pages, and far more than chance would give, are matched through an inverted index
from token to rule.  Everything runs in DataFrame operations and Spark's own FP-growth.
"""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKED = "<blocked>"

#: Standard errors by which a rule must stand above the blocked share of all pages: among
#: millions of combinations, hardly one gets there by chance.
_ERRORS = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the rules (like ``example.com/en/``, with allow or block) that fits, as a struct; else NULL.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: Column) -> Column:
    """Distinct tokens: parts of the host, path segments and query names; numbers count as one token."""
    plain = F.regexp_replace(F.translate(url, _UPPER, _LOWER), "[0-9]+", "0")
    parts = F.array(
        F.transform(F.split(url_host(plain), "[.]"), lambda part: F.concat(F.lit("host:"), part)),
        F.transform(F.split(url_path(plain), "/"), lambda part: F.concat(F.lit("path:"), part)),
        F.transform(F.regexp_extract_all(plain, F.lit("[?&]([^=&#]+)"), F.lit(1)), lambda part: F.concat(F.lit("query:"), part)))
    return F.filter(F.array_distinct(F.flatten(parts)), lambda token: ~token.endswith(":"))


def mine_url_rules(labelled: DataFrame, url: str = "url", blocked: str = "blocked", min_support: float = 0.0,
                   min_confidence: float = 0.8, min_blocked: int = 10) -> DataFrame:
    """Token combinations that go with blocked urls: ``tokens``, ``confidence``, ``support``.

    A rule needs ``min_blocked`` blocked urls, however large the table is, and ``min_support`` as a share of all urls if given.
    It needs the confidence, and the lower bound of the confidence (Wilson's) must exceed the blocked share of all urls.
    A rule whose confidence a rule with fewer of its tokens already reaches is pruned.
    Many urls with the same dozens of tokens have very many combinations; a higher ``min_blocked`` or ``min_support`` then saves time.
    Urls or labels that are NULL are left out; without any there are no rules.
    """
    items = F.when(F.col(blocked), F.array_append(url_tokens(F.col(url)), F.lit(_BLOCKED))).otherwise(url_tokens(F.col(url)))
    baskets = labelled.where(F.col(url).isNotNull() & F.col(blocked).isNotNull()).select(items.alias("items"))
    total, bad = baskets.agg(F.count("*"), F.count_if(F.array_contains("items", _BLOCKED))).first()
    support = min(1.0, max(min_support, (min_blocked - 0.5) / max(1, total)))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(baskets)
    hits = F.round(F.col("support") * total)
    n, z2 = hits / F.col("confidence"), _ERRORS ** 2
    spread = F.sqrt(F.greatest(F.lit(0.0), F.col("confidence") * (1 - F.col("confidence"))) * n + z2 / 4)
    lowest = (hits + z2 / 2 - _ERRORS * spread) / (n + z2)
    rules = (model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED)))
             .where((hits >= min_blocked) & (lowest > bad / max(1, total)))
             .select(F.sort_array("antecedent").alias("tokens"), "confidence", "support"))
    shorter = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("reached"))
    # A shorter rule lies in a longer one only if its first token does.
    parts = rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
    pruned = parts.join(shorter, (F.col("token") == F.col("part")[0]) & (F.size("part") < F.size("tokens"))
                        & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("reached") >= F.col("confidence")))
    return rules.join(pruned.select("tokens").distinct(), "tokens", "left_anti")


def matched_urls(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The distinct urls for which all tokens of a mined rule occur."""
    rules = rules.select(F.xxhash64("tokens").alias("rule_id"), F.size("tokens").alias("needed"), "tokens")
    index = rules.select("rule_id", "needed", F.explode("tokens").alias("token"))
    tokens = urls.select(F.col(url).alias("url")).where("url is not null").distinct().select(
        "url", F.explode(url_tokens(F.col("url"))).alias("token"))
    hits = tokens.join(index, "token").groupBy("url", "rule_id", "needed").count()
    return hits.where("count = needed").select("url").distinct()


def url_verdicts(pages: DataFrame, listed: list[tuple[str, str]], mined: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the listed rule that decided, else NULL) and ``verdict`` to each row.

    Urls without a listed rule are blocked when a mined rule matches, else allowed;
    so are NULL urls and texts without ``://``.  Columns with these names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    step = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    step = step.withColumn("__listed", listed_rule(F.col("host"), F.col("path"), listed))
    unlisted = step.where(F.col("__listed").isNull()).select(F.col(url).alias("__url"))
    matched = matched_urls(unlisted, mined, "__url").select(F.col("url").alias("__url"), F.lit(True).alias("__matched"))
    step = step.join(matched, F.col(url) == F.col("__url"), "left")
    return step.select(*kept, "host", "path", F.col("__listed.rule").alias("rule"), F.coalesce(
        F.col("__listed.verdict"), F.when(F.col("__matched"), "block").otherwise("allow")).alias("verdict"))
