"""Single usage searches. Each filter returns a `Star` restricted to the matching requests.

A table is joined only if a criterion needs it. See `search_batch` to run many searches at once.
"""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, like, lit, row_number

from accesslens.functions import urls
from accesslens.functions.arrays import contains_all
from accesslens.functions.urls import NAMING, PLAIN_SEPARATOR, OntologyNaming
from accesslens.operators.joins import lookup
from accesslens.operators.star import Star, join_on_request_key
from accesslens.schemas import PARENT_KEY
from accesslens.sources.scratch import leaves_only_result

ALL = "ALL"


def matches_resource(star: Star, name: str) -> Column:
    """Return a predicate on the exact resource name that can be pushed down to the scan."""
    resource = star.resources.filter(col("resource_name") == name)
    return col("resource_id") == resource.select("resource_id").scalar()


def _filter_requests(star: Star, condition: Column) -> Star:
    return star.replace(requests=star.requests.filter(condition))


def filter_dates(
    star: Star, start: date | None = None, end: date | None = None
) -> Star:
    """Filter to an inclusive `request_date` range, pruning partitions of both fact tables."""
    if start:
        star = star.where_dated(col("request_date") >= start)
    if end:
        star = star.where_dated(col("request_date") <= end)
    return star


def filter_resource(star: Star, name: str) -> Star:
    """Filter requests by resource name. `ALL` (case-insensitive) disables the filter."""
    return (
        star
        if name.upper() == ALL
        else _filter_requests(star, matches_resource(star, name))
    )


def filter_country(star: Star, name: str | None) -> Star:
    """Filter requests by country unless `name` is empty or `ALL`. Unknown names match nothing."""
    if not name or name.upper() == ALL:
        return star
    country = star.countries.filter(col("country_name") == name)
    return _filter_requests(
        star, col("country_id") == country.select("country_id").scalar()
    )


def _filter_paths(star: Star, endpoints: DataFrame) -> Star:
    endpoint_ids = endpoints.select("endpoint_id")
    return star.replace(
        requests=lookup(star.requests, endpoint_ids, "endpoint_id", "left_semi")
    )


def _path_starts_with(prefix: str) -> Column:
    pattern = urls.prefix_pattern(lit(prefix))
    # Only the `startswith` predicate can be pushed down to the scan.
    path = col("endpoint_path")
    return path.startswith(urls.extract_literal_prefix(pattern)) & like(path, pattern)


def filter_endpoint(star: Star, prefix: str | None) -> Star:
    """Filter requests by path prefix, in LIKE syntax: `%` and `_` are wildcards, `\\` escapes."""
    return (
        _filter_paths(star, star.endpoints.filter(_path_starts_with(prefix)))
        if prefix
        else star
    )


def path_contains_tokens(term: str, separator: str = PLAIN_SEPARATOR) -> Column:
    """Check that `endpoint_path` contains all tokens of `term`, which must have at least one."""
    return contains_all(
        *(urls.tokens(text, separator) for text in ("endpoint_path", lit(term)))
    )


def find_endpoints_by_term(
    star: Star, term: str, separator: str = PLAIN_SEPARATOR
) -> DataFrame:
    """Return the endpoint ids matching `path_contains_tokens`, using the token index if present."""
    if (token_index := star.written_tokens(separator)) is None:
        return star.endpoints.filter(path_contains_tokens(term, separator)).select(
            "endpoint_id"
        )
    # Collect the tokens as literals so the filter is pushed down and skips other row groups.
    one_row = token_index.sparkSession.sql("VALUES 0")
    term_tokens = one_row.select(urls.tokens(lit(term), separator)).first()[0]
    match_counts = (
        token_index.filter(col("token").isin(term_tokens))
        .groupBy("endpoint_id")
        .count()
    )
    return match_counts.filter(col("count") == len(term_tokens)).select("endpoint_id")


def filter_path_token(star: Star, term: str, separator: str = PLAIN_SEPARATOR) -> Star:
    """Keep paths with all tokens of `term`: `efo` matches `/efo/` and `EFO_1`, not `efo2`."""
    return _filter_paths(star, find_endpoints_by_term(star, term, separator))


def _find_request_keys_by_params(star: Star, pairs: Mapping[str, str]) -> DataFrame:
    """Return the keys of requests that have all of `pairs`, scanning the parameters once."""
    matches_any = lit(False)
    for name, value in pairs.items():
        matches_any |= (col("param_name") == name) & (col("param_value") == value)
    has_all = lit(True)
    for name in pairs:
        has_all &= bool_or(col("param_name") == name)
    candidates = (
        star.request_params.filter(matches_any)
        .groupBy(*PARENT_KEY)
        .agg(has_all.alias("has_all"))
    )
    return candidates.filter("has_all").select(*PARENT_KEY)


def filter_parameters(star: Star, pairs: Mapping[str, str] | None) -> Star:
    """Keep requests whose parameters include all the name-value `pairs`."""
    if not pairs:
        return star
    matching = join_on_request_key(
        star.requests, _find_request_keys_by_params(star, pairs), "left_semi"
    )
    return star.replace(requests=matching)


def _with_parameter_flag(
    star: Star, ontology_id: str, naming: OntologyNaming
) -> DataFrame:
    """Return the ontology resource's requests, flagging those with the ontology as a parameter."""
    flagged_keys = _find_request_keys_by_params(
        star, {naming.parameter: ontology_id}
    ).withColumn("in_parameter", lit(True))
    requests = filter_resource(star, naming.resource).requests
    return join_on_request_key(requests, flagged_keys, "left").fillna(
        {"in_parameter": False}
    )


def ontology_requests(
    star: Star, ontology_id: str, naming: OntologyNaming = NAMING
) -> DataFrame:
    """Return one row per request referencing an ontology, flagged `in_path` and `in_parameter`."""
    if star.written_tokens(naming.separator) is None:
        paths = star.paths.withColumn(
            "in_path", path_contains_tokens(ontology_id, naming.separator)
        )
    else:
        endpoint_ids = find_endpoints_by_term(star, ontology_id, naming.separator)
        paths = star.paths.join(
            endpoint_ids.selectExpr("*", "true AS in_path"), "endpoint_id", "left"
        )
        paths = paths.fillna({"in_path": False})
    return (
        lookup(_with_parameter_flag(star, ontology_id, naming), paths, "endpoint_id")
        .filter("in_path OR in_parameter")
        .select(*PARENT_KEY, "endpoint_path", "in_path", "in_parameter")
    )


def _format_search_result(df: DataFrame, resource: str, total: Column) -> DataFrame:
    result = df.agg(lit(resource).alias("resource"), total.alias("matching_requests"))
    return result.filter("matching_requests > 0")


def count_ontology_usage(
    star: Star, ontology_id: str, naming: OntologyNaming = NAMING
) -> DataFrame:
    """Count the requests that reference an ontology in their path or as a parameter."""
    flagged = _with_parameter_flag(star, ontology_id, naming)
    endpoint_ids = find_endpoints_by_term(star, ontology_id, naming.separator)
    paths = endpoint_ids.selectExpr("endpoint_id", "true AS in_path")
    matching = (
        flagged.groupBy("endpoint_id", "in_parameter")
        .count()
        .join(paths, "endpoint_id", "left")
        .filter("in_path OR in_parameter")
    )
    return _format_search_result(matching, naming.resource, F.sum("count"))


def count_requests(
    star: Star,
    resource: str = ALL,
    endpoint: str | None = None,
    parameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count requests for one or all resources, filtered by path prefix and parameters."""
    requests = filter_parameters(filter_resource(star, resource), parameters).requests
    label = ALL if resource.upper() == ALL else resource
    if not endpoint:
        return _format_search_result(requests, label, count("*"))
    paths = star.endpoints.filter(_path_starts_with(endpoint))
    counts = (
        requests.groupBy("endpoint_id").count().join(paths, "endpoint_id", "left_semi")
    )
    return _format_search_result(counts, label, F.sum("count"))


def search(
    star: Star,
    resource: str,
    start: date | None = None,
    end: date | None = None,
    ontology_id: str | None = None,
    country: str | None = None,
    endpoint: str | None = None,
    parameters: Mapping[str, str] | str | None = None,
    naming: OntologyNaming = NAMING,
) -> DataFrame:
    """Run a search, returning one row of `resource` and `matching_requests`, or none if no match.

    Passing the ontology resource with an `ontology_id` counts that ontology's usage and
    ignores `endpoint` and `parameters`. Any other search ignores `ontology_id`.
    `parameters` is a mapping or a JSON object of strings. Invalid criteria raise `ValueError`.
    """
    if not resource:
        raise ValueError("a search needs a resource name, or ALL")
    star = filter_country(filter_dates(star, start, end), country)
    if ontology_id and resource.upper() == naming.resource.upper():
        return count_ontology_usage(star, ontology_id, naming)
    return count_requests(star, resource, endpoint, _parse_parameters(parameters))


def _parse_parameters(parameters: Mapping[str, str] | str | None) -> Mapping[str, str]:
    if not parameters:
        return {}
    pairs = json.loads(parameters) if isinstance(parameters, str) else parameters
    if not isinstance(pairs, Mapping) or not all(
        isinstance(v, str) for v in pairs.values()
    ):
        raise ValueError(
            f"parameters must be a JSON object of strings, got {parameters!r}"
        )
    return pairs


@leaves_only_result
def list_requests(star: Star) -> DataFrame:
    """Return the requests in `star` with their timestamp, resource name and path."""
    requests = star.requests.select(
        "request_id", "request_timestamp", "resource_id", "endpoint_id"
    )
    with_path = lookup(requests, star.paths, "endpoint_id", costly=True)
    enriched = lookup(with_path, star.resources, "resource_id")
    return enriched.select(
        "request_id", "request_timestamp", "resource_name", "endpoint_path"
    )


def _rank_names(dimension: DataFrame, name_col: str) -> DataFrame:
    names = dimension.select(name_col).dropna().distinct()
    return names.withColumn("place", row_number().over(Window.orderBy(name_col)))


def list_resources(star: Star) -> DataFrame:
    """Return resource names for a dropdown, with their rank (`place`) in code point order."""
    return _rank_names(star.resources, "resource_name")


def list_countries(star: Star) -> DataFrame:
    """Return country names for a dropdown, with their rank (`place`) in code point order."""
    return _rank_names(star.countries, "country_name")
