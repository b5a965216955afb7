"""Reports on each resource's URL hierarchy, computed from counts pre-aggregated by path."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    regexp_extract,
    size,
    sort_array,
    struct,
)

from accesslens.functions.urls import PLAIN_SEPARATOR, join_segments, segments, tokens
from accesslens.operators.joins import lookup
from accesslens.operators.search import ALL
from accesslens.operators.search_batch import answer_searches
from accesslens.operators.star import Star, path_counts
from accesslens.sources.scratch import Scratch, leaves_only_result

_FIRST_PASS_DEPTH = 8


def _segmented_paths(star: Star) -> DataFrame:
    path_segments = segments("endpoint_path").alias("segments")
    return path_counts(star).select("resource_id", "requests", path_segments)


def _explode_prefixes(paths: DataFrame, low: int, high: int) -> DataFrame:
    """Explode each path into one row per `prefix` with a `depth` from `low` to `high` inclusive."""
    return (
        paths.filter(size("segments") >= low)
        .selectExpr(
            "*", f"explode(sequence({low:d}, least({high:d}, size(segments)))) AS depth"
        )
        .withColumn("prefix", join_segments(F.slice("segments", 1, col("depth"))))
    )


def path_depth_rollup(star: Star, max_depth: int = 3) -> DataFrame:
    """Count requests, endpoints and exact-match requests for each prefix up to `max_depth`."""
    return star.with_resource_name(
        _explode_prefixes(_segmented_paths(star), 0, max_depth)
        .groupBy("resource_id", "prefix", "depth")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("endpoints"),
            expr("sum(if(size(segments) = depth, requests, 0)) AS ending_here"),
        )
    )


@leaves_only_result
def endpoint_templates(
    star: Star, max_depth: int = 5, max_variants: int = 20
) -> DataFrame:
    """Collapse paths into route templates, and count paths and requests per template.

    At each level, a parent's child segments are replaced with `*` if they have more than
    `max_variants` distinct values. Segments beyond `max_depth` collapse into a single `**`.
    """
    scratch = Scratch(star.requests.sparkSession)
    levels = [f"segment_{depth}" for depth in range(max_depth)]
    paths = scratch.save(
        _segmented_paths(star).selectExpr(
            "resource_id",
            "requests",
            *(
                f"coalesce(get(segments, {i}), '') AS {name}"
                for i, name in enumerate(levels)
            ),
            f"if(size(segments) > {max_depth:d}, '**', '') AS tail",
        )
    )
    for depth, level in enumerate(levels):
        parent_keys = ["resource_id", *levels[:depth]]
        high_fanout = scratch.save(
            paths.filter(col(level) != "")
            .groupBy(*parent_keys)
            .agg(count_distinct(level).alias("variants"))
            .filter(col("variants") > max_variants)
        )
        wildcarded = expr(f"if(variants IS NULL OR {level} = '', {level}, '*')")
        paths = (
            lookup(paths, high_fanout, parent_keys, "left")
            .withColumn(level, wildcarded)
            .drop("variants")
        )

    template = join_segments(array_remove(array(*levels, "tail"), "")).alias("template")
    return star.with_resource_name(
        paths.groupBy("resource_id", template).agg(
            count("*").alias("endpoints"), F.sum("requests").alias("requests")
        )
    )


@leaves_only_result
def heavy_path_prefixes(star: Star, one_in: int = 50) -> DataFrame:
    """Find hierarchical heavy hitters: prefixes with at least `1 / one_in` of a resource's traffic.

    The threshold applies to `own_requests`, which excludes requests under deeper heavy hitters.
    Only prefixes whose full count meets it can qualify, and there are at most `one_in` per depth,
    so each resource's candidates can be collected into one row and evaluated bottom-up.
    """
    heavy_hitters_sql = f"""
        aggregate(
            candidates,
            cast(array() AS array<struct<
                prefix: string, depth: int, own_requests: bigint, all_requests: bigint>>),
            (heavy, c) -> aggregate(
                filter(heavy, h -> c.depth = 0 OR startswith(h.prefix, concat(c.prefix, '/'))),
                c.requests,
                (own, h) -> own - h.own_requests,
                own -> if(
                    own * {one_in:d} >= total,
                    array_append(heavy, struct(
                        c.prefix AS prefix, c.depth AS depth,
                        own AS own_requests, c.requests AS all_requests)),
                    heavy)))
    """
    candidates = sort_array(
        collect_list(struct("depth", "prefix", "requests")), asc=False
    )
    frequent = _frequent_prefixes(star, one_in)
    # Prune long chains: a prefix whose requests all fall under one child is never a heavy hitter.
    redundant_parents = frequent.filter("depth > 1").selectExpr(
        "resource_id", "requests", "substring_index(prefix, '/', depth) AS prefix"
    )
    return star.with_resource_name(
        frequent.join(redundant_parents, redundant_parents.columns, "left_anti")
        .groupBy("resource_id", "total")
        .agg(candidates.alias("candidates"))
        .selectExpr("resource_id", f"inline({heavy_hitters_sql})")
    )


def _frequent_prefixes(star: Star, one_in: int) -> DataFrame:
    """Find prefixes that cover at least `1 / one_in` of a resource's requests.

    Each pass doubles the depth and keeps only paths under a prefix that is still frequent.
    """
    scratch = Scratch(star.requests.sparkSession)
    totals = scratch.save(
        star.requests.groupBy("resource_id").agg(count("*").alias("total"))
    )
    paths = scratch.save(_segmented_paths(star))
    results, low, high = [], 0, _FIRST_PASS_DEPTH
    while True:
        prefix_counts = (
            _explode_prefixes(paths, low, high)
            .groupBy("resource_id", "depth", "prefix")
            .agg(F.sum("requests").alias("requests"))
            .join(totals, "resource_id")
        )
        results.append(
            scratch.save(prefix_counts.filter(f"requests * {one_in:d} >= total"))
        )
        deepest = (
            results[-1].filter(col("depth") == high).select("resource_id", "prefix")
        )
        if deepest.isEmpty():
            return reduce(DataFrame.unionByName, results)
        pruned = lookup(
            _explode_prefixes(paths, high, high), deepest, deepest.columns, "left_semi"
        )
        paths = pruned.select(*paths.columns)
        low = high + 1
        high = 2 * high


def endpoint_tokens(star: Star, separator: str = PLAIN_SEPARATOR) -> DataFrame:
    """Split each endpoint path on `separator` into the `tokens` used by ontology search."""
    path_tokens = tokens("endpoint_path", separator).alias("tokens")
    return star.endpoints.select("endpoint_id", "resource_id", path_tokens)


def token_traffic(star: Star, tokenized: DataFrame, *group_keys: str) -> DataFrame:
    """Count the `endpoints` with each token and their `requests`, by `group_keys` and resource."""
    return star.with_resource_name(
        tokenized.join(
            star.requests.groupBy("endpoint_id").count(), "endpoint_id", "left"
        )
        .withColumn("token", explode("tokens"))
        .groupBy(*group_keys, "resource_id", "token")
        .agg(count("*").alias("endpoints"), expr("coalesce(sum(count), 0) AS requests"))
    )


@leaves_only_result
def page_name_usage(star: Star, k: int = 1000) -> DataFrame:
    """Find the `k` most requested final path segments (`page_name`) and search all paths for each.

    `requests` counts requests whose path ends in that segment; `matching_requests` counts those
    with any segment that starts with it.
    """
    page_name = regexp_extract("endpoint_path", r"/([^/]+)\z", 1).alias("page_name")
    totals = (
        path_counts(star).groupBy(page_name).agg(F.sum("requests").alias("requests"))
    )
    top_pages = (
        totals.filter("page_name != ''").orderBy(desc("requests"), "page_name").limit(k)
    )
    searches = top_pages.selectExpr(
        "*",
        "page_name AS search_id",
        f"'{ALL}' AS resource_name",
        r"'%/' || regexp_replace(page_name, r'[%_\\]', r'\\$0') AS endpoint",
        *(f"date(NULL) AS {column}" for column in ("start_date", "end_date")),
        *(f"'' AS {column}" for column in ("ontology_id", "country", "parameters")),
    )
    return answer_searches(star, searches).select(
        *top_pages.columns, "matching_requests"
    )
