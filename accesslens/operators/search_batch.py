"""Batch searches, evaluated with one scan of the requests and one of the parameters.

Each endpoint is tagged with the search patterns and tokens it matches, and each request with the
searched parameter pairs it contains. Requests are then counted by tags, resource, date and country.
Searches that differ only in their date range form a *series*. The counts are equi-joined to the
series and summed cumulatively by date, so each search result is the difference of two running
totals.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    lower,
    reverse,
    size,
    to_json,
    upper,
    when,
)

from accesslens.functions import urls
from accesslens.functions.arrays import first_value_map
from accesslens.functions.json_text import json_string_pairs
from accesslens.functions.times import in_date_ranges
from accesslens.functions.urls import NAMING, OntologyNaming
from accesslens.operators.joins import lookup
from accesslens.operators.like_join import like_join, pattern_keys
from accesslens.operators.ordering import top_per_group
from accesslens.operators.range_sums import running_totals, sum_between
from accesslens.operators.search import ALL
from accesslens.operators.star import Star, join_on_request_key
from accesslens.operators.tuning import fits_broadcast, coalesce_if_small
from accesslens.schemas import PARENT_KEY
from accesslens.sources.scratch import Scratch, leaves_only_result

_JOIN_KEY = ["scope", "place", "hook"]
_MAX_FILTER_VALUES = 500
_SMALL_PATTERN_COUNT = 64
_PAIR_TAG = "concat(length(param_name), ':', param_name, param_value)"


@leaves_only_result
def answer_searches(
    star: Star, searches: DataFrame, naming: OntologyNaming = NAMING
) -> DataFrame:
    """Add `resource`, `status` and `matching_requests` to searches with a unique `search_id`.

    The criteria have the same semantics as in `search`. The status is `ok`, `no_match` or
    `invalid`. An invalid search has a null count and does not affect the others.
    """
    criteria = Scratch(searches.sparkSession).save(_with_criteria(searches, naming))
    valid_df = coalesce_if_small(criteria).filter("series IS NOT NULL")
    valid_df = valid_df.select("series", "resource", "start_date", "end_date", "asks.*")
    counts = _tagged_counts(
        star, valid_df, _collect_filter_values(star, valid_df), naming.separator
    )
    totals = running_totals(
        _join_counts_to_series(counts, valid_df), "series", "request_date", "requests"
    )
    if fits_broadcast(criteria):
        results = criteria.join(totals, "series", "left")
    else:
        results = lookup(criteria, totals, "series", "left")
    return results.withColumn(
        "total", sum_between("start_date", "end_date")
    ).selectExpr(
        *searches.columns,
        "resource",
        "if(series IS NULL, 'invalid', if(total > 0, 'ok', 'no_match')) AS status",
        "if(series IS NULL, NULL, total) AS matching_requests",
    )


def _with_criteria(searches: DataFrame, naming: OntologyNaming) -> DataFrame:
    """Add the `resource` label, the non-date criteria (`asks`) and the `series` key.

    `series` is a hash of the non-date criteria, or null if the search is invalid.
    """
    upper_name = upper("resource_name")
    ontology = when(
        upper_name == naming.resource.upper(), expr("nullif(ontology_id, '')")
    )
    is_ontology_search = col("ontology").isNotNull()
    resource = when(is_ontology_search, naming.resource).when(upper_name == ALL, ALL)
    pairs = when(is_ontology_search, create_map(lit(naming.parameter), "ontology"))
    pattern = urls.prefix_pattern(
        expr("if(ontology IS NULL, nullif(endpoint, ''), NULL)")
    )
    criteria_sql = f"""
        if(resource = '{ALL}', 'all', 'only ' || resource) AS scope,
        if(upper(country) NOT IN ('', '{ALL}'), 'only ' || country, 'all') AS place,
        words,
        pattern,
        map_values(transform_values(pairs, (param_name, param_value) -> {_PAIR_TAG})) AS pairs
    """
    return (
        searches.withColumn("ontology", ontology)
        .withColumns(
            {
                "resource": coalesce(resource, "resource_name"),
                "words": urls.tokens("ontology", naming.separator),
                "pattern": pattern,
                "pairs": pairs.otherwise(
                    json_string_pairs(expr("coalesce(nullif(parameters, ''), '{}')"))
                ),
            }
        )
        .selectExpr(
            *searches.columns,
            "resource",
            f"struct({criteria_sql}, map_keys(pairs) AS names, {pattern_keys('pattern')} AS keys) AS asks",
            f"if(resource != '' AND pairs IS NOT NULL, md5(to_json(struct({criteria_sql}))), NULL) series",
        )
    )


def _collect_filter_values(
    star: Star, valid_df: DataFrame
) -> dict[str, list[str | None] | None]:
    """Collect each criterion's distinct values, or None if it has over `_MAX_FILTER_VALUES`."""
    resource_sql = f"if(resource = '{ALL}', NULL, nvl(string(resource_id), ''))"
    values_sql = f"""
        explode(map(
            'spans', array(format_string('%s %s', string(start_date), string(end_date))),
            'resources', array({resource_sql}),
            'countries', array_compact(array(string(country_id))),
            'names', names,
            'words', words,
            'patterns', array_compact(array(pattern)),
            'last_sizes', array_compact(array(string(element_at(keys, -1).size))),
            'key_sizes', cast(array_distinct(keys.size) AS array<string>))) AS (kind, values)
    """
    with_ids = valid_df.join(star.resources, expr("resource = resource_name"), "left")
    with_ids = with_ids.join(
        star.countries, expr("place = 'only ' || country_name"), "left"
    )
    distinct = (
        with_ids.selectExpr(values_sql)
        .selectExpr("kind", "explode(values) AS value")
        .distinct()
    )
    filters = defaultdict(list)
    for kind, value, _ in top_per_group(
        distinct, ["kind"], ["value"], _MAX_FILTER_VALUES + 1
    ).collect():
        filters[kind].append(value)
    return filters | {
        kind: None
        for kind, values in filters.items()
        if len(values) > _MAX_FILTER_VALUES
    }


def _filter_isin(df: DataFrame, column: str, values: list | None) -> DataFrame:
    """Apply an IN filter for predicate pushdown, unless `values` is None (too many to list)."""
    return df if values is None else df.filter(col(column).isin(values))


def _prune_star(star: Star, filters: dict) -> Star:
    """Filter out the dates, resources and parameter names that no search references.

    Unreferenced countries are set to null so that their requests are aggregated together.
    """
    if filters["spans"] is not None:
        date_ranges = [
            [
                None if bound == "null" else date.fromisoformat(bound)
                for bound in date_range.split()
            ]
            for date_range in filters["spans"]
        ]
        star = star.where_dated(in_date_ranges("request_date", date_ranges))
    ids = filters["resources"]
    ids = (
        None
        if ids is None or None in ids
        else [int(raw_id) for raw_id in ids if raw_id]
    )
    requests = _filter_isin(star.requests, "resource_id", ids)
    if filters["countries"] is not None:
        is_searched = col("country_id").isin(list(map(int, filters["countries"])))
        requests = requests.withColumn(
            "country_id", when(is_searched, col("country_id"))
        )
    params = _filter_isin(star.request_params, "param_name", filters["names"])
    return star.replace(requests=requests, request_params=params)


def _tagged_counts(
    star: Star, valid_df: DataFrame, filters: dict, separator: str
) -> DataFrame:
    """Aggregate daily counts (`days`) by resource, country, patterns, tokens and matched pairs."""
    star = _prune_star(star, filters)
    pairs = star.request_params.selectExpr(*PARENT_KEY, f"{_PAIR_TAG} AS pair")
    matched_pairs = (
        lookup(
            pairs,
            valid_df.selectExpr("explode(pairs) AS pair").distinct(),
            "pair",
            "left_semi",
        )
        .groupBy(*PARENT_KEY)
        .agg(expr("sort_array(collect_set(pair)) AS carried"))
    )
    group_cols = ["resource_id", "country_id", "carried"]
    tag_cols = ["patterns", "tokens"]
    counts = (
        join_on_request_key(star.requests, matched_pairs, "left")
        .groupBy(*group_cols, "request_date", "endpoint_id")
        .count()
        .join(_endpoint_tags(star, valid_df, filters, separator), "endpoint_id", "left")
        .groupBy(*group_cols, *tag_cols, "request_date")
        .agg(expr("sum(count) AS requests"))
        .groupBy(*group_cols, *tag_cols)
        .agg(expr("collect_list(struct(request_date, requests)) AS days"))
    )
    # Materialize because non-broadcast joins sample their input, which would rerun the fact join.
    if not all(map(fits_broadcast, (valid_df, star.resources, star.countries))):
        counts = Scratch(valid_df.sparkSession).save(counts)
    return star.with_country_name(star.with_resource_name(counts))


def _endpoint_tags(
    star: Star, valid_df: DataFrame, filters: dict, separator: str
) -> DataFrame:
    """Return the search `patterns` and `tokens` that each endpoint matches."""
    tokens = _filter_isin(star.tokens(separator), "token", filters["words"])
    if filters["words"] is None:
        search_tokens = valid_df.selectExpr("explode(words) AS token").distinct()
        tokens = lookup(tokens, search_tokens, "token", "left_semi")
    many_patterns = (
        filters["patterns"] is None or len(filters["patterns"]) > _SMALL_PATTERN_COUNT
    )
    key_sizes = sorted(
        map(int, filters["key_sizes" if many_patterns else "last_sizes"])
    )
    matching = like_join(
        star.paths,
        "endpoint_path",
        valid_df.filter("keys IS NOT NULL"),
        key_sizes,
        many_patterns,
    )
    return (
        matching.select("endpoint_id", "pattern")
        .unionByName(tokens, allowMissingColumns=True)
        .groupBy("endpoint_id")
        .agg(
            expr("sort_array(collect_list(pattern)) AS patterns"),
            expr("sort_array(collect_list(token)) AS tokens"),
        )
    )


def _join_counts_to_series(counts: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return each daily count once for every `series` whose criteria it matches.

    The join keys are `scope` (resource), `place` (country) and `hook` (the series' first path or
    parameter criterion). An ontology series has two `hook` values, but no count matches both.
    """
    series_keys_sql = """
        if(words IS NULL,
            array(coalesce('path ' || pattern, 'pair ' || get(pairs, 0), '')),
            array_compact(array('word ' || get(words, 0), 'pair ' || get(pairs, 0))))
    """
    series = valid_df.selectExpr(
        "series",
        "scope",
        "place",
        "words",
        "pairs",
        f"explode_outer({series_keys_sql}) AS hook",
    ).distinct()
    count_keys_sql = """
        concat(
            array(''),
            transform(nvl(patterns, array()), pattern -> 'path ' || pattern),
            transform(nvl(tokens, array()), token -> 'word ' || token),
            transform(nvl(carried, array()), pair -> 'pair ' || pair))
    """
    keyed_counts = (
        counts.selectExpr("*", f"explode_outer({count_keys_sql}) AS hook")
        .selectExpr("*", "explode(array('all', 'only ' || resource_name)) AS scope")
        .selectExpr("*", "explode(array('all', 'only ' || country_name)) AS place")
    )
    condition_sql = """
        if(words IS NULL,
            size(pairs) = 0 OR array_size(array_except(pairs, carried)) = 0,
            startswith(hook, 'word ')
                = (size(words) > 0 AND array_size(array_except(words, tokens)) <=> 0))
    """
    matching = lookup(keyed_counts, series, _JOIN_KEY, condition=expr(condition_sql))
    return matching.selectExpr("series", "inline(days)")


def searches_from_forms(forms: DataFrame, naming: OntologyNaming = NAMING) -> DataFrame:
    """Convert form inputs to the searches that the web form submits.

    An ontology id is lowercased and overrides the endpoint. Blank pairs are dropped, and
    duplicate parameter names keep their last value.
    """
    has_ontology = col("ontology_id").rlike(r"(?U)\S")
    is_ontology_search = (
        upper("resource_name") == naming.resource.upper()
    ) & has_ontology
    non_empty_pairs = expr(
        "transform(filter(pairs, p -> p.param_name != '' AND p.param_value != ''),"
        " p -> struct(p.param_name AS key, p.param_value AS value))"
    )
    deduped_params = first_value_map(reverse(non_empty_pairs))
    return forms.select(
        col("form_id").alias("search_id"),
        "resource_name",
        "start_date",
        "end_date",
        when(is_ontology_search, lower("ontology_id")).alias("ontology_id"),
        "country",
        when(is_ontology_search, None)
        .otherwise(expr("nullif(endpoint, '')"))
        .alias("endpoint"),
        when(size(non_empty_pairs) > 0, to_json(deduped_params)).alias("parameters"),
    )


def answer_forms(
    star: Star, forms: DataFrame, naming: OntologyNaming = NAMING
) -> DataFrame:
    """Run the search for each form and return the result with the submitted criteria."""
    return answer_searches(star, searches_from_forms(forms, naming), naming).selectExpr(
        "search_id AS form_id",
        "ontology_id AS sent_ontology",
        "endpoint AS sent_endpoint",
        "parameters AS sent_parameters",
        "resource",
        "status",
        "matching_requests",
    )
