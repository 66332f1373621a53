"""Allow and block rules on hosts and paths, matched by hashed expressions.

A URL is expanded into the expressions a rule could match it by: each suffix
of its host joined to each prefix of its path. Expressions meet rules in an
equi-join on the first bytes of their digests; the full digests then confirm,
and the longest confirmed rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add host, path, rule and verdict to ``pages``; columns of these names are replaced.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits
    its host and all its subdomains where the URL's path starts with the
    rule's. The longest rule wins; of two equally long ones that with the
    longer host, and of two verdicts on one rule ``block``. ``rule`` is the host
    and path of the winner, null where none fits; then ``default`` holds. A URL
    that is null or has no ``://`` has an empty host and path.

    Hosts are cut to the numbers of labels, and paths to the lengths, that the
    rules have; their lists are as short as the longest rule, however many
    rules there are. Each different host and path is looked up once.
    """
    rules = rules.select(
        F.translate("host", UPPER, LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    ).where("rule_host is not null and rule_verdict is not null")
    shapes = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.collect_set(F.char_length("rule_path")).alias("lengths"),
    ).first()
    labels = F.array(*map(F.lit, sorted(shapes["labels"]))).cast("array<int>")
    lengths = F.array(*map(F.lit, sorted(shapes["lengths"]))).cast("array<int>")

    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    places = judged.select("host", "path").distinct()
    expressions = (
        places.withColumn(
            "label_count",
            F.explode(F.filter(labels, lambda n: n <= F.size(F.split("host", r"\.")))),
        )
        .withColumn(
            "path_length",
            F.explode(F.filter(lengths, lambda n: n <= F.char_length("path"))),
        )
        .withColumn(
            "digest",
            _digest(
                F.expr("substring_index(host, '.', -label_count)"),
                F.expr("substring(path, 1, path_length)"),
            ),
        )
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    hashed_rules = rules.withColumn(
        "rule_digest", _digest(F.col("rule_host"), F.col("rule_path"))
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    winners = (
        expressions.join(hashed_rules, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(
                    F.expr("char_length(rule_host) + char_length(rule_path)").alias("length"),
                    F.char_length("rule_host").alias("host_length"),
                    F.col("rule_verdict").alias("verdict"),
                    F.concat("rule_host", "rule_path").alias("rule"),
                )
            ).alias("winner")
        )
    )
    # Columns are named by table, as pages may have a column of any name.
    page, best = judged.drop("rule", "verdict").alias("page"), winners.alias("best")
    same_place = [F.col(f"page.{name}") == F.col(f"best.{name}") for name in ("host", "path")]
    return page.join(best, same_place, "left").select(
        "page.*",
        F.col("best.winner.rule").alias("rule"),
        F.coalesce("best.winner.verdict", F.lit(default)).alias("verdict"),
    )
