"""Route hits to resources using the host and path rules in the config."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    lit,
    lower,
    regexp_replace,
    when,
)

from accesslens.operators.hits import FTP, WEB
from accesslens.operators.joins import lookup

# Special-case patterns: the prefix of FTP folders, and the wildcard for every path on a web host.
FTP_ROOT = "/pub/databases/"
WHOLE_HOST = "/*"

RULE_KEY = ["resource_name", "rule_host", "pattern"]


def rules_from_config(config: DataFrame) -> DataFrame:
    """Return one row per distinct rule, with the `log_kind`, `host` and `prefix` a hit must match.

    FTP hits have no host, so the FTP root folder is used instead to keep routing an equi-join.
    """
    pattern = col("pattern")
    is_ftp = pattern.startswith(FTP_ROOT)
    prefix = (
        when(is_ftp, regexp_replace(pattern, r"\*\z", ""))
        .when(pattern == WHOLE_HOST, "")
        .otherwise(pattern)
    )
    return (
        config.selectExpr(
            "resource_name", "dest_host AS rule_host", "explode(patterns) AS pattern"
        )
        .filter(pattern.isNotNull())
        .distinct()
        .select(
            *RULE_KEY,
            when(is_ftp, FTP).otherwise(WEB).alias("log_kind"),
            when(is_ftp, FTP_ROOT).otherwise(lower("rule_host")).alias("host"),
            prefix.alias("prefix"),
        )
    )


def _hit_host() -> Column:
    return expr(
        f"if(log_kind = '{FTP}', left(file_name, {len(FTP_ROOT)}), lower(dest_host))"
    )


def _hit_target() -> Column:
    return expr(f"if(log_kind = '{FTP}', file_name, url_path)")


def _has_prefix() -> Column:
    return coalesce(_hit_target(), lit("")).startswith(col("prefix"))


def matches_rule() -> Column:
    """Return the match predicate for a row holding both a hit and a rule of the same log kind."""
    return (_hit_host() == col("host")) & _has_prefix()


def _join_rules(logs: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    keyed_logs = logs.withColumns({"host": _hit_host(), "target": _hit_target()})
    return lookup(keyed_logs, rules, ["log_kind", "host"], how, _has_prefix()).drop(
        "host", "prefix"
    )


def route_logs(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per hit and matching rule, with the rule's key and the matched `target` path.

    Host matching is case-insensitive and is skipped for FTP. Prefixes are literal and
    case-sensitive.
    """
    return _join_rules(logs, rules, "inner")


def unrouted_logs(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the hits that match no rule."""
    return _join_rules(logs, rules, "left_anti")


def filter_rule(logs: DataFrame, host: str | None, pattern: str) -> DataFrame:
    """Filter hits by a single rule without a join, so the prefix is pushed down to the scan."""
    if pattern.startswith(FTP_ROOT):
        in_folder = col("file_name").startswith(pattern.removesuffix("*"))
        return logs.filter((col("log_kind") == FTP) & in_folder)
    web = logs.filter(
        (col("log_kind") == WEB) & (lower("dest_host") == lower(lit(host)))
    )
    return (
        web
        if pattern == WHOLE_HOST
        else web.filter(col("url_path").startswith(pattern))
    )


def hit_counts(routed: DataFrame) -> DataFrame:
    """Count `hits` per matched resource and pattern. The config bounds the result size."""
    return routed.groupBy("resource_name", "pattern").agg(count("*").alias("hits"))


def fetch_stats(routed: DataFrame, config: DataFrame) -> DataFrame:
    """Count hits per pattern and per resource (null `pattern`). `silent` flags zero counts."""
    return stats_from_counts(hit_counts(routed), config)


def stats_from_counts(counts: DataFrame, config: DataFrame) -> DataFrame:
    """Compute `fetch_stats` from the `hit_counts` of one or more parts of the log."""
    zero_counts = config.selectExpr(
        "resource_name", "explode_outer(patterns) AS pattern", "0L hits"
    )
    return (
        counts.unionByName(zero_counts)
        .groupingSets(
            [["resource_name", "pattern"], ["resource_name"]],
            "resource_name",
            "pattern",
        )
        .agg(F.sum("hits").alias("hits"), grouping("pattern").alias("is_total"))
        .filter("is_total = 1 OR pattern IS NOT NULL")
        .selectExpr("resource_name", "pattern", "hits", "hits = 0 AS silent")
    )
