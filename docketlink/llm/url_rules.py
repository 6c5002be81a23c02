"""Allow and block rules for hosts and paths, applied to tables of URLs.

A URL is expanded into the names that a rule for it could have: each suffix of its
host with each leading part of its path. Expansions and rules meet on the first digits
of a digest; the full digest and the path then confirm the match. All of it is
DataFrame functions, and the rules may be as many as the rows of any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hex digits of the digest that rules and URLs are joined on.
SHORT = 8

_REST = "if(contains(url, '://'), substring(url, locate('://', url) + 3), '')"
_HOST = "translate(regexp_extract(rest, '^[^/?#]*', 0), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host"
_PATH = "regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path"
_SLASHES = "length(path) - length(replace(path, '/', ''))"


def url_parts(rows: DataFrame) -> DataFrame:
    """page_id, host (A-Z in lower case) and path of each url; both are empty for null or without ``://``."""
    return rows.selectExpr("page_id", f"{_REST} AS rest").selectExpr("page_id", _HOST, _PATH)


def _hashed(rows: DataFrame, expression: str) -> DataFrame:
    full = rows.withColumn("digest", F.sha2(F.expr(expression), 256))
    return full.withColumn("short", F.left("digest", F.lit(SHORT)))


def _expansions(urls: DataFrame, labels: int, slashes: int) -> DataFrame:
    """Host suffixes of up to ``labels`` labels, each with the path up to each of its first ``slashes`` slashes."""
    suffix = f"transform(sequence(1, least(size(split(host, '[.]')), {labels})), i -> array_join(slice(split(host, '[.]'), -i, i), '.'))"
    folder = f"transform(sequence(0, least({_SLASHES}, {slashes})), i -> if(i = 0, '', concat(substring_index(path, '/', i), '/')))"
    found = urls.selectExpr("host", "path", f"explode({suffix}) AS suffix").selectExpr("*", f"explode({folder}) AS folder")
    return _hashed(found, "suffix || folder").select("host", "path", "digest", "short")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule (such as ``net/``) and verdict of each row of ``pages``.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits its host
    and all subdomains where the URL's path starts with the rule's. The longest rule
    that fits wins; of equally long ones the one with the longer host, then ``block``.
    Where none fits, rule is null and the verdict is ``default``.

    Null, repeated and very long URLs, null ids and repeated rows each keep their own
    row; other columns are ignored, whatever their names; rules with a null are ignored;
    without pages or rules nothing fails. URLs are expanded only as deep as the deepest
    rule, which loses no match. Each distinct URL is judged once, however often it occurs.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"])
    labels, slashes = rules.selectExpr("coalesce(max(size(split(host, '[.]'))), 1)", f"coalesce(max({_SLASHES}), 0)").first()
    named = _hashed(rules, "host || regexp_extract(path, '(?s)^.*/', 0)").selectExpr("host AS rule_host", "path AS rule_path", "verdict", "digest AS rule_digest", "short")

    parts = url_parts(pages)
    urls = parts.where("host != ''").select("host", "path").distinct()
    fits = _expansions(urls, labels, slashes).join(named, "short").where("digest = rule_digest and startswith(path, rule_path)")
    rank = F.expr("struct(length(rule_host || rule_path) AS size, length(rule_host) AS host_size, verdict = 'block' AS blocks, rule_host || rule_path AS rule, verdict)")
    best = fits.groupBy("host", "path").agg(F.max(rank).alias("best")).selectExpr("host AS best_host", "path AS best_path", "best.rule", "best.verdict")

    # Rows without a host match nothing; their place in the join is spread by page.
    spread = F.when(F.col("host") == "", F.xxhash64("page_id")).otherwise(F.xxhash64("host", "path"))
    best = best.withColumn("best_spread", F.xxhash64("best_host", "best_path"))
    judged = parts.withColumn("spread", spread).join(best, F.expr("spread = best_spread and host = best_host and path = best_path"), "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
