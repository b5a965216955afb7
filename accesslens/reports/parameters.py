"""Query parameter reports: frequencies, top values and frequent itemsets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    sort_array,
    struct,
)

from accesslens.operators.joins import lookup
from accesslens.operators.ordering import top_per_group
from accesslens.operators.star import Star
from accesslens.schemas import PARENT_KEY
from accesslens.sources.scratch import Scratch, leaves_only_result


def parameter_top_values(star: Star, k: int = 10) -> DataFrame:
    """Return each parameter's `k` most common values, including null, and its total `frequency`."""
    counts = star.request_params.groupBy("param_name", "param_value").agg(
        count("*").alias("value_count")
    )
    totals = counts.groupBy("param_name").agg(F.sum("value_count").alias("frequency"))
    order = [desc("value_count"), asc_nulls_last("param_value")]
    top_values = top_per_group(counts, ["param_name"], order, k).join(
        totals, "param_name"
    )
    return top_values.select(
        "param_name", "place", "param_value", "value_count", "frequency"
    )


def parameter_stats(star: Star, k: int = 10) -> DataFrame:
    """Return one row per parameter name with its `frequency` and a `top_values` array."""
    top_values = sort_array(collect_list(struct("place", "param_value", "value_count")))
    by_name = parameter_top_values(star, k).groupBy("param_name", "frequency")
    return by_name.agg(top_values.alias("top_values"))


@leaves_only_result
def frequent_parameter_sets(
    star: Star, min_requests: int = 5, one_in: int = 100
) -> DataFrame:
    """Mine frequent itemsets of parameter names, of any size, for each resource.

    An itemset is frequent if it occurs in at least `min_requests` requests and at least
    `1 / one_in` of the resource's requests with parameters. Requests with the same names form one
    weighted basket. Only frequent itemsets are extended, one name at a time.
    """
    scratch = Scratch(star.requests.sparkSession)
    baskets = scratch.save(
        star.request_params.groupBy(*PARENT_KEY)
        .agg(sort_array(collect_set("param_name")).alias("rest"))
        .join(star.requests, PARENT_KEY)
        .groupBy("resource_id", "rest")
        .agg(count("*").alias("weight"))
    )
    totals = baskets.groupBy("resource_id").agg(F.sum("weight").alias("total"))
    is_frequent = (col("requests") >= min_requests) & (
        col("requests") * one_in >= col("total")
    )
    itemsets = [
        scratch.save(
            baskets.selectExpr("*", "explode(rest) AS name")
            .groupBy("resource_id", array("name").alias("names"))
            .agg(F.sum("weight").alias("requests"))
            .join(totals, "resource_id")
            .filter(is_frequent)
        )
    ]

    # Prune infrequent names, such as cache busters, to leave far fewer distinct baskets.
    items = (
        itemsets[0]
        .groupBy("resource_id", "total")
        .agg(expr("collect_list(names[0]) common"))
    )
    pruned = scratch.save(
        lookup(baskets, items, "resource_id")
        .groupBy(
            "resource_id", "total", array_intersect("rest", "common").alias("rest")
        )
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = _extend_itemsets(
        pruned.selectExpr("*", "cast(array() AS array<string>) AS names")
    )
    while not itemsets[-1].isEmpty():
        candidates = _extend_itemsets(candidates)
        grouped = candidates.groupBy("resource_id", "total", "names")
        itemsets.append(
            scratch.save(
                grouped.agg(F.sum("weight").alias("requests")).filter(is_frequent)
            )
        )
        candidates = scratch.save(
            lookup(candidates, itemsets[-1], ["resource_id", "names"], "left_semi")
        )

    return star.with_resource_name(reduce(DataFrame.unionByName, itemsets)).selectExpr(
        "resource_name",
        "to_json(names) AS param_names",
        "size(names) AS set_size",
        "requests",
        "requests / total AS support",
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset (`names`) with each subsequent name in its basket (`rest`)."""
    return itemsets.selectExpr("*", "posexplode(rest) AS (i, name)").selectExpr(
        "resource_id",
        "total",
        "weight",
        "array_append(names, name) AS names",
        "slice(rest, i + 2, size(rest)) AS rest",
    )
