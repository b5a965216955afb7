"""Predict which resource an unrouted web path belongs to, using stored paths as training data.

A path's features are its tokens and segment prefixes, with case and numbers normalized. Each
feature votes for the resources whose paths share it. Deeper prefixes have higher weights, so the
longest known prefix dominates unless it has little support.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_replace,
    try_divide,
)

from accesslens.functions import urls
from accesslens.operators.hits import with_url_parts
from accesslens.operators.joins import lookup
from accesslens.operators.routing import unrouted_logs
from accesslens.operators.star import Star
from accesslens.sources.scratch import Scratch, leaves_only_result

_DEPTH_WEIGHT = 4.0
# Votes are fixed-point integers, so their sums do not depend on row order.
_VOTE_SCALE = 10**12


@leaves_only_result
def suggest_resources(web_logs: DataFrame, rules: DataFrame, star: Star) -> DataFrame:
    """Suggest a resource, with a `confidence` from 0 to 1, for each path that matches no rule.

    Stored rows for these paths are excluded from training. If a path is stored under exactly one
    resource, that is returned as `stored_resource` and serves as a held-out label for evaluation.
    """
    scratch = Scratch(web_logs.sparkSession)
    unrouted = with_url_parts(unrouted_logs(web_logs, rules))
    paths = scratch.save(
        unrouted.groupBy("endpoint_path").agg(count("*").alias("hits"))
    )
    endpoints = lookup(star.endpoints, star.resources, "resource_id")
    feature_weights = scratch.save(
        _fit_feature_weights(endpoints.join(paths, "endpoint_path", "left_anti"))
    )

    templated_paths = paths.withColumn("shape", _path_template())
    # Weights are relative to a template's deepest known prefix to avoid overflow on deep paths.
    depth_weight = F.pow(
        _DEPTH_WEIGHT, col("depth") - F.max("depth").over(Window.partitionBy("shape"))
    )
    suggestions = scratch.save(
        lookup(
            _with_path_features(templated_paths.select("shape").distinct()),
            feature_weights,
            "clue",
        )
        .withColumn("votes", ceil(_VOTE_SCALE * depth_weight * col("share")))
        .groupBy("shape", "resource_name")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("shape")
        .agg(
            expr("min(struct(-votes, resource_name)).resource_name AS winner"),
            try_divide(F.max("votes"), F.sum("votes")).alias("confidence"),
        )
    )
    stored_resources = (
        endpoints.join(paths, "endpoint_path", "left_semi")
        .groupBy("endpoint_path")
        .agg(expr("if(count(*) = 1, min(resource_name), NULL) AS stored_resource"))
    )
    fallback_resource = star.resources.agg(F.min("resource_name")).scalar()
    return (
        lookup(templated_paths, suggestions, "shape", "left")
        .join(stored_resources, "endpoint_path", "left")
        .select(
            "endpoint_path",
            "hits",
            "stored_resource",
            coalesce("winner", fallback_resource).alias("suggested_resource"),
            coalesce("confidence", lit(0.0)).alias("confidence"),
        )
    )


def _path_template() -> Column:
    """Lowercase the path and replace each number with 0, so that many paths share one template."""
    return regexp_replace(lower("endpoint_path"), "[0-9]+", "0").alias("shape")


def _with_path_features(templates: DataFrame) -> DataFrame:
    """Explode templates into hashed features (`clue`): a prefix per `depth`, and tokens at depth 0.

    All templates also share a bias feature at depth -1, which favours resources with many paths.
    """
    features_sql = """
        concat(
            array(struct(0L AS clue, -1 AS depth)),
            transform(words, word -> struct(xxhash64(word) AS clue, 0 AS depth)),
            transform(pieces, (piece, i) -> struct(
                xxhash64(i, slice(pieces, 1, i + 1)) AS clue, i + 1 AS depth)))
    """
    tokenized = templates.withColumns(
        {"words": urls.tokens("shape"), "pieces": urls.segments("shape")}
    )
    return tokenized.selectExpr(*templates.columns, f"inline({features_sql})")


def _fit_feature_weights(endpoints: DataFrame) -> DataFrame:
    """Compute each resource's `share` of a feature. The +1 smoothing downweights rare features."""
    paths_with_feature = F.sum("count").over(Window.partitionBy("clue"))
    return (
        _with_path_features(
            endpoints.groupBy(_path_template(), "resource_name").count()
        )
        .groupBy("clue", "resource_name")
        .agg(F.sum("count").alias("count"))
        .select(
            "clue",
            "resource_name",
            (col("count") / (paths_with_feature + 1)).alias("share"),
        )
    )
