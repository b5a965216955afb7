"""The store's star schema: table access, dimension lookups and incremental load transforms."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    explode_outer,
    expr,
    length,
    min_by,
    struct,
)

from accesslens import schemas
from accesslens.functions import urls
from accesslens.functions.json_text import parse_json_map
from accesslens.functions.times import on_dates
from accesslens.operators.entries import BAD_FILE
from accesslens.operators.joins import lookup
from accesslens.schemas import DAILY_KEY, PARENT_KEY, REQUEST_KEY
from accesslens.sources.scratch import leaves_only_result

# Deduplicates entries to one row per request: `first_in_files` or `first_in_index`.
Picker = Callable[[DataFrame], DataFrame]


class Star:
    """The five tables of a store as lazily opened DataFrames.

    `written_tokens` returns the persisted `path_tokens` index for a separator, or None.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        written_tokens: Callable[[str], DataFrame | None] = lambda separator: None,
    ):
        self.table = cache(open_table)
        self.written_tokens = cache(written_tokens)

    @property
    def resources(self) -> DataFrame:
        return self.table("resources")

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def endpoints(self) -> DataFrame:
        return self.table("endpoints")

    @property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @property
    def request_params(self) -> DataFrame:
        return self.table("request_params")

    @property
    def paths(self) -> DataFrame:
        """Endpoints without `resource_id`, since a request's own `resource_id` is authoritative."""
        return self.endpoints.select("endpoint_id", "endpoint_path")

    def tokens(self, separator: str) -> DataFrame:
        """Return `path_tokens` for all endpoints, computing them if no index is persisted."""
        token_index = self.written_tokens(separator)
        return (
            path_tokens(self.endpoints, separator)
            if token_index is None
            else token_index
        )

    def replace(self, **tables: DataFrame) -> "Star":
        """Return a copy with the given tables replaced."""
        token_args = [] if "endpoints" in tables else [self.written_tokens]
        return Star(
            lambda name: tables[name] if name in tables else self.table(name),
            *token_args
        )

    def where_dated(self, condition: Column) -> "Star":
        """Return a copy with a condition on `request_date` applied to both fact tables."""

        def open_filtered_table(name: str) -> DataFrame:
            table = self.table(name)
            return table.filter(condition) if name in schemas.FACT_TABLES else table

        return Star(open_filtered_table, self.written_tokens)

    def on_dates(self, dates: Iterable[date]) -> "Star":
        """Return a copy with the fact tables filtered to the given request dates."""
        return self.where_dated(on_dates("request_date", dates))

    def with_resource_name(self, rows: DataFrame) -> DataFrame:
        """Replace `resource_id` with `resource_name`."""
        joined = lookup(rows, self.resources, "resource_id")
        return joined.select(
            *({"resource_id": "resource_name"}.get(c, c) for c in rows.columns)
        )

    def with_country_name(self, rows: DataFrame) -> DataFrame:
        """Replace `country_id` with a nullable `country_name`."""
        joined = lookup(rows, self.countries, "country_id", "left")
        return joined.select(
            *({"country_id": "country_name"}.get(c, c) for c in rows.columns)
        )


def path_tokens(endpoints: DataFrame, separator: str) -> DataFrame:
    """Return one row of `token` and `endpoint_id` per distinct token in each path."""
    token = explode_outer(urls.tokens("endpoint_path", separator)).alias("token")
    return endpoints.select(token, "endpoint_id").filter("token IS NOT NULL")


def join_on_request_key(
    requests: DataFrame, child_df: DataFrame, how: str
) -> DataFrame:
    """Join on request id and date, using only the id as the partitioning key.

    This avoids a shuffle when the fact tables are bucketed by `request_id`.
    """
    renamed = child_df.withColumnsRenamed(
        {"request_id": "_id", "request_date": "_date"}
    )
    join_condition = expr("request_id = _id AND datediff(request_date, _date) = 0")
    return requests.join(renamed, join_condition, how).drop("_id", "_date")


def with_dimension_names(
    star: Star, country: bool = True, rows: DataFrame | None = None
) -> DataFrame:
    """Add the resource name, path and, optionally, nullable country name to every request.

    If given, `rows` replaces `star.requests` and must be the same requests with extra columns.
    """
    join_dimension = partial(lookup, keys_from=star.requests)
    rows = join_dimension(
        star.requests if rows is None else rows, star.paths, "endpoint_id"
    )
    rows = join_dimension(rows, star.resources, "resource_id")
    return (
        join_dimension(rows, star.countries, "country_id", "left") if country else rows
    )


def path_counts(star: Star, **measures: Column) -> DataFrame:
    """Aggregate additive `measures` (default `requests`) by `resource_id` and `endpoint_path`.

    Aggregating before the join reduces a hot endpoint to one row, which avoids skew.
    """
    measures = measures or {"requests": count("*")}
    return (
        star.requests.groupBy("resource_id", "endpoint_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(star.paths, "endpoint_id")
        .groupBy("resource_id", "endpoint_path")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def daily_counts(requests: DataFrame) -> DataFrame:
    """Count requests by `resource_id` and `request_date`."""
    return requests.groupBy("resource_id", "request_date").agg(
        count("*").alias("requests")
    )


def daily_request_stats(star: Star) -> DataFrame:
    """Build the daily view: `request_count` by date, resource, path and nullable country."""
    grouped = star.requests.groupBy(
        "request_date", "resource_id", "endpoint_id", "country_id"
    )
    counts = grouped.count().join(star.paths, "endpoint_id")
    enriched = star.with_country_name(star.with_resource_name(counts))
    return enriched.groupBy(*DAILY_KEY).agg(F.sum("count").alias("request_count"))


def table_extent(requests: DataFrame) -> DataFrame:
    """Return one row with the request count and the earliest and latest timestamps."""
    return requests.agg(
        count("*").alias("total_requests"),
        F.min("request_timestamp").alias("first_timestamp"),
        F.max("request_timestamp").alias("last_timestamp"),
    )


def find_new_resources(star: Star, entries: DataFrame) -> DataFrame:
    """Return new resources from non-corrupt files, including files with no valid entries."""
    has_valid_length = length("resource_name") <= schemas.MAX_RESOURCE_NAME
    names = (
        entries.filter(has_valid_length & (col("verdict") != BAD_FILE))
        .select("resource_name")
        .distinct()
    )
    return names.join(star.resources, "resource_name", "left").filter(
        "resource_id IS NULL"
    )


def find_new_countries(star: Star, sound: DataFrame) -> DataFrame:
    """Return countries in the valid entries that are missing from the dimension table."""
    names = sound.select("country_name").dropna().distinct()
    return names.join(star.countries, "country_name", "left").filter(
        "country_id IS NULL"
    )


def find_unmapped_endpoints(star: Star, sound: DataFrame) -> DataFrame:
    """Return (resource, path) pairs with no endpoint row, each with its count of `entries`."""
    counts = sound.groupBy("resource_name", "endpoint_path").agg(
        count("*").alias("entries")
    )
    keyed = lookup(counts, star.resources, "resource_name", "left")
    return keyed.join(star.endpoints, ["resource_id", "endpoint_path"], "left_anti")


def resolve_keys(star: Star, sound: DataFrame) -> DataFrame:
    """Add the three dimension ids, dropping unknown endpoints; unknown countries get a null id."""
    keyed = lookup(sound, star.resources, "resource_name")
    keyed = lookup(keyed, star.countries, "country_name", "left")
    return lookup(keyed, star.endpoints, ["resource_id", "endpoint_path"])


@leaves_only_result
def with_stored_request(star: Star, keyed: DataFrame) -> DataFrame:
    """Add `stored_request_id` to entries with resolved keys; null for those not stored yet."""
    join_keys = ["request_timestamp", "endpoint_id", "resource_id", "request_date"]
    stored = star.requests.selectExpr(*join_keys, "request_id AS stored_request_id")
    return lookup(keyed, stored, join_keys, "left", costly=True)


def first_in_files(sound: DataFrame) -> DataFrame:
    """Deduplicate requests, keeping the first entry by file and position.

    The `url` comes from the first entry in the same file that has parameters.
    """
    return _deduplicate_requests(sound, [col("origin")], [col("pos")])


def first_in_index(sound: DataFrame) -> DataFrame:
    """Deduplicate requests, keeping the hit with the highest id, which is fetched first.

    The `url` comes from the first hit that has parameters.
    """
    country = col("country_name")
    order_cols = [bitwise_not("pos"), col("url"), country.isNull(), country]
    return _deduplicate_requests(sound, [], order_cols)


def _deduplicate_requests(
    sound: DataFrame, scope_cols: list[Column], order_cols: list[Column]
) -> DataFrame:
    """Deduplicate with `min_by`, so partial aggregation removes duplicates before the shuffle."""
    value_cols = [
        name
        for name in sound.columns
        if name not in {*REQUEST_KEY, "origin", "pos", "url"}
    ]
    return (
        sound.groupBy(*reversed(REQUEST_KEY))
        .agg(
            min_by(struct(*value_cols), struct(*scope_cols, *order_cols)).alias(
                "first"
            ),
            min_by(
                "url", struct(*scope_cols, ~urls.has_parameters("url"), *order_cols)
            ).alias("url"),
        )
        .select(*REQUEST_KEY, "first.*", "url")
    )


def new_requests(star: Star, requests: DataFrame) -> DataFrame:
    """Return the `requests` whose natural key is not yet in the store."""
    stored = with_dimension_names(star, country=False).select(*REQUEST_KEY)
    return requests.join(stored, list(reversed(REQUEST_KEY)), "left_anti")


def request_parameters(requests: DataFrame) -> DataFrame:
    """Explode the `url` or JSON `parameters` of requests with ids into one row per parameter."""
    has_url = "url" in requests.columns
    pairs = (
        urls.query_parameters("url") if has_url else parse_json_map(col("parameters"))
    )
    return requests.select(
        *PARENT_KEY, explode(pairs).alias("param_name", "param_value")
    )


def delete_requests(star: Star, condition: Column) -> Star:
    """Return a copy of `star` without the requests matching `condition` or their parameters."""
    deleted_keys = star.requests.filter(condition).select(*PARENT_KEY)
    return star.replace(
        requests=star.requests.filter(~condition.eqNullSafe(True)),
        request_params=lookup(
            star.request_params, deleted_keys, PARENT_KEY, "left_anti"
        ),
    )
