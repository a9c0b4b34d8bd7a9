"""Allow and block lists of hosts and paths, looked up by hashed expressions of each URL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = 8  # hex digits of a digest that the join compares; the full digest is confirmed after it

Rule = tuple[str, str, str]  # verdict, host, path


def rule_table(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rules with the hash prefix and full digest of host and path."""
    rows = [F.struct(F.lit(verdict).alias("rule_verdict"), F.lit(host.lower() + path).alias("rule")) for verdict, host, path in rules]
    table = pages.sparkSession.range(1).select(F.inline(F.array(*rows)))
    digest = F.sha2("rule", 256)
    return table.select("rule_verdict", "rule", digest.alias("digest"), F.substring(digest, 1, PREFIX).alias("prefix"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Verdict of the longest rule that fits each URL.

    ``pages`` needs ``page_id`` and ``url``.  ``rules`` are (verdict, host,
    path) with a path that ends in ``/``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's path.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``, one row for each input row.  Null URLs and those without
    ``://`` have an empty host and path and get ``default``.

    Each URL is expanded into the host suffixes and path prefixes that have as
    many parts as some rule has, so even a host of a thousand labels makes few
    expressions.  These meet the rules on a short hash prefix.
    """
    if bad := [r for r in rules if not r[2].endswith("/")]:
        raise ValueError(f"a rule's path must end in a slash: {bad}")
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = (
        pages.groupBy(F.col("page_id"), F.col("url")).agg(F.count("*").alias("copies"))
        .select(
            "page_id", "url", "copies",
            F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower), F.lit("")).alias("host"),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"),
        )
    )
    suffixes = F.array(*[F.substring_index("host", ".", -n) for n in sorted({host.count(".") + 1 for _, host, _ in rules})])
    # With fewer slashes than asked for, substring_index returns the whole path; its last part is then no folder.
    slashes = F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))
    folders = [
        F.when(slashes >= n, F.concat(F.substring_index("path", "/", n), F.lit("/"))) for n in sorted({path.count("/") for _, _, path in rules})
    ]
    prefixes = F.array_compact(F.array(*folders))
    expressions = F.array_distinct(F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p)))))
    expanded = split.withColumn("expression", F.explode_outer(expressions)).withColumn("full", F.sha2("expression", 256))
    rule = rule_table(pages, rules)
    met = expanded.join(rule, F.substring("full", 1, PREFIX) == F.col("prefix"), "left")
    best = F.max(F.when(F.col("full") == F.col("digest"), F.struct(F.length("rule").alias("length"), "rule", "rule_verdict")))
    judged = met.groupBy("page_id", "url", "copies", "host", "path").agg(best.alias("best"))
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )
