"""Ontology and term usage reports. Ontology counts use the same matching rules as search."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from accesslens.functions import urls
from accesslens.functions.arrays import contains_all
from accesslens.functions.urls import NAMING, OntologyNaming
from accesslens.operators.joins import lookup
from accesslens.operators.search import filter_resource
from accesslens.operators.star import Star
from accesslens.schemas import PARENT_KEY
from accesslens.sources.scratch import Scratch, leaves_only_result

_METRIC_COLUMNS = ["path_requests", "parameter_requests", "matching_requests"]
# Matches a complete term ID, such as EFO_0000123 or efo:0000123.
_TERM_PATTERN = r"(?<![\w:])[A-Za-z]\w*[_:]\d{7,}+(?![\w:])"


@leaves_only_result
def ontology_usage_ranking(star: Star, naming: OntologyNaming = NAMING) -> DataFrame:
    """Return request counts and rank (`place`) for each ontology found in a path or parameter."""
    scratch = Scratch(star.requests.sparkSession)
    usage = scratch.save(_usage_by_path(star, naming))
    tokenize = partial(urls.tokens, separator=naming.separator)
    usage = usage.withColumn("tokens", tokenize("endpoint_path"))
    path_usage = usage.filter("value IS NULL")
    param_usage = usage.filter("value IS NOT NULL")
    id_col = lower(coalesce("value", naming.in_path("endpoint_path")))
    ontologies = (
        usage.select(id_col.alias("ontology_id")).filter("ontology_id != ''").distinct()
    )

    path_tokens = path_usage.selectExpr(
        "tokens", "requests", "explode_outer(tokens) AS token"
    )
    ontology_tokens = ontologies.withColumn("wanted", tokenize("ontology_id"))
    rarest = scratch.save(_rarest_tokens(ontology_tokens, path_tokens))
    path_matches = lookup(
        path_tokens, rarest, "token", condition=contains_all("tokens", "wanted")
    )
    also_in_path = contains_all("tokens", tokenize("value"))
    param_matches = param_usage.filter("value = lower(value)").select(
        "value", lit(0), "requests", when(also_in_path, 0).otherwise(col("requests"))
    )
    totals = (
        path_matches.selectExpr("ontology_id", "requests", "0", "requests")
        .union(param_matches)
        .union(rarest.selectExpr("ontology_id", "0", "0", "0"))
        .toDF("ontology_id", *_METRIC_COLUMNS)
        .groupBy("ontology_id")
        .agg(*(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS))
    )
    # Rank distinct totals to keep the window small: they are few, while ontologies are unbounded.
    ranks = totals.groupBy("matching_requests").count()
    ranks = ranks.selectExpr(
        "matching_requests",
        "int(sum(count) OVER (ORDER BY matching_requests DESC) - count + 1) AS place",
    )
    return totals.join(ranks, "matching_requests").select(
        "ontology_id", *_METRIC_COLUMNS, "place"
    )


def _usage_by_path(star: Star, naming: OntologyNaming) -> DataFrame:
    """Count requests per endpoint, both in total (null `value`) and by ontology parameter value."""
    requests = filter_resource(star, naming.resource).requests
    ontology_params = (
        star.request_params.filter(col("param_name") == naming.parameter)
        .filter("param_value != ''")
        .selectExpr(*PARENT_KEY, "param_value AS value")
        .distinct()
    )
    return (
        requests.join(ontology_params, PARENT_KEY)
        .unionByName(requests, allowMissingColumns=True)
        .groupBy("endpoint_id", "value")
        .agg(count("*").alias("requests"))
        .join(star.paths, "endpoint_id")
    )


def _rarest_tokens(ontology_tokens: DataFrame, path_tokens: DataFrame) -> DataFrame:
    """Select each ontology's rarest `wanted` token as a join key to limit the candidate paths."""
    return (
        ontology_tokens.withColumn("token", explode_outer("wanted"))
        .join(path_tokens.groupBy("token").count(), "token", "left")
        .groupBy("ontology_id", "wanted")
        .agg(F.min(struct("count", "token")).token.alias("token"))
    )


@leaves_only_result
def ontology_term_usage(star: Star) -> DataFrame:
    """Count requests, resources and countries per term, and rank terms within each ontology.

    A request counts once per term, however often the term appears in its path or parameter values.
    """
    scratch = Scratch(star.requests.sparkSession)
    path_terms = scratch.save(
        star.paths.select("endpoint_id", _extract_terms("endpoint_path"))
    )
    param_terms = star.request_params.select(*PARENT_KEY, _extract_terms("param_value"))
    term_usage = scratch.save(
        lookup(star.requests, path_terms, "endpoint_id")
        .unionByName(star.requests.join(param_terms, PARENT_KEY))
        .select("term", "request_id", "resource_id", "country_id")
        .distinct()
        .groupBy("term")
        .agg(
            count("*").alias("requests"),
            size(collect_set("resource_id")).cast("bigint").alias("resources"),
            size(collect_set("country_id")).cast("bigint").alias("countries"),
        )
        .selectExpr(
            "split_part(term, ':', 1) ontology_id",
            "split_part(term, ':', 2) term_no",
            "*",
        )
        .drop("term")
    )
    # Rank distinct totals: an ontology can have millions of terms but few distinct totals.
    cum_count = F.sum("count").over(
        Window.partitionBy("ontology_id").orderBy(desc("requests"))
    )
    totals = term_usage.groupBy("ontology_id", "requests").count()
    ranks = totals.withColumn("place", (cum_count - col("count") + 1).cast("int")).drop(
        "count"
    )
    return lookup(term_usage, scratch.save(ranks), ["ontology_id", "requests"])


def _extract_terms(column: str) -> Column:
    """Extract one row per `term`, as `ontology:number`. Only `/` and `:` are URL-decoded."""
    decoded = regexp_replace(
        regexp_replace(column, "%(?:25)?2[Ff]", "/"), "%(?:25)?3[Aa]", ":"
    )
    matches = regexp_extract_all(decoded, lit(_TERM_PATTERN), 0)
    normalized = transform(
        matches, lambda x: regexp_replace(lower(x), r"_(?=\d+\z)", ":")
    )
    return explode(normalized).alias("term")
